"""Reclaim storage from purged, expired, rotated and superseded data.

A process deletes only files that it wrote itself. This covers streaming and catch-up jobs, which supersede their own
counters with every batch. Files left by other processes and inputs that the store no longer needs are only
reported, for external cleanup.
"""

import re
import time
from collections import Counter
from dataclasses import dataclass
from datetime import timedelta

from clickfold.sources.files import parent_of
from clickfold.sources.store import Store, open_store

_VERSIONED_FOLDER_PATTERN = re.compile(r"/v(\d+)-[0-9a-f]{32}$")


@dataclass(frozen=True)
class UnusedPaths:
    """Paths that no reader needs: version files and ``folders`` under the store root, and adopted ``inputs``."""

    versions: list[str]
    folders: list[str]
    inputs: list[str]


@dataclass(frozen=True)
class ReclaimResult:
    """The bytes ``freed`` per table, and the unused paths ``left`` in place because this process did not write them."""

    freed: Counter
    left: UnusedPaths


def find_unused_paths(store: Store, grace: timedelta) -> UnusedPaths:
    """Return paths not referenced by the latest version or by any version superseded less than ``grace`` ago.

    Folders written for the next version are excluded, since a run may be in progress.
    """
    latest = open_store(store.spark, store.root)
    retained = [latest]
    cutoff = time.time() - grace.total_seconds()
    while retained[-1].published_at > cutoff and store.files.exists(
        store.version_file(retained[-1].version - 1)
    ):
        retained.append(Store(store.spark, store.root, retained[-1].version - 1))
    referenced = {
        path
        for snapshot in retained
        for paths in snapshot.paths.values()
        for path in paths
    }
    referenced_parents = set(map(parent_of, referenced))

    folders = []
    for folder in store.files.matching(f"{store.root}/*/v*-*"):
        match = _VERSIONED_FOLDER_PATTERN.search(folder)
        if match and int(match[1]) <= latest.version:
            candidates = (
                store.files.matching(f"{folder}/*=*")
                if folder in referenced_parents
                else [folder]
            )
            folders += [
                candidate for candidate in candidates if candidate not in referenced
            ]
    oldest_retained_file = store.version_file(retained[-1].version)
    versions = [
        path
        for path in store.files.matching(f"{store.root}/versions/*/*.json")
        if path < oldest_retained_file
    ]
    return UnusedPaths(
        versions, folders, [path for path in latest.inputs if path not in referenced]
    )


def reclaim(store: Store, grace: timedelta) -> ReclaimResult:
    """Delete the paths from :func:`find_unused_paths` that this process wrote. Table contents are unchanged.

    ``grace`` should exceed the runtime of the longest report. Version files are deleted first, oldest to newest, so
    that none references a missing folder if the cleanup is interrupted.
    """
    unused = find_unused_paths(store, grace)
    fs = store.files
    freed_bytes = Counter()
    unowned_paths = (
        [path for path in paths if not fs.is_own(path)]
        for paths in (unused.versions, unused.folders)
    )
    skipped = UnusedPaths(*unowned_paths, unused.inputs)
    for path in filter(fs.is_own, [*unused.versions, *unused.folders]):
        freed_bytes[path.removeprefix(f"{store.root}/").partition("/")[0]] += fs.size(
            path
        )
        fs.remove_own(path)
    return ReclaimResult(freed_bytes, skipped)
