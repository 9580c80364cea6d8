"""Compaction job that merges the next batch of queued clicks into the counters, then purges raw rows.

A run publishes two versions. The first contains the merged counters, the archived batch and the new checkpoint, and
records which raw rows are due for purging. The second removes those rows from the queue. A run that fails before the
first publish changes nothing; one that fails between the two leaves a pending purge that the next run completes.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from clickfold.operators.batches import (
    IdRange,
    batch_bounds,
    covering_range,
    purge_bounds,
    scan_click_range,
)
from clickfold.operators.run_log import log_position, record_run
from clickfold.plans.fold import CompactionRun, StepCallback, no_hook
from clickfold.runtime import run_in_parallel
from clickfold.settings import SCHEDULED_POLICY, RunPolicy
from clickfold.sources.store import Store, StoreError, open_store

logger = logging.getLogger(__name__)

# Store metadata keys: the highest id due for purging, the highest id purged, and the checkpoint where a stream took over.
PURGE_DUE_KEY = "purge due up to"
PURGED_UP_TO_KEY = "purged up to"
STREAM_FLOOR_KEY = "stream counts above"


@dataclass(frozen=True)
class RunReport:
    """The click id ranges that a run found in the queue, counted and purged."""

    queued: IdRange
    counted: IdRange
    purged: IdRange

    @property
    def checkpoint(self) -> int:
        """The highest click id included in the counters."""
        return self.counted.hi

    @property
    def drained(self) -> bool:
        """Whether the run left the queue empty."""
        return self.purged.hi >= self.queued.hi


def compact(
    spark: SparkSession,
    root: str,
    run_at: datetime,
    policy: RunPolicy = SCHEDULED_POLICY,
    paused: bool = False,
    up_to: int | None = None,
    before_step: StepCallback = no_hook,
) -> RunReport | None:
    """Run one compaction on the store at ``root``. If ``paused`` for maintenance, nothing is changed or logged.

    Clicks above the id ``up_to`` stay queued, which is useful when lower ids may still arrive late.
    On error, the run stops, logs a failure at the last published checkpoint, and re-raises.
    """
    if paused:
        return None
    store = open_store(spark, root)
    if STREAM_FLOOR_KEY in store.marks:
        raise StoreError(
            f"a stream has taken over {root}; hand it back before scheduling runs"
        )
    try:
        finish_purge(store)
        report = _merge_and_log(
            CompactionRun(store, run_at, policy, before_step), up_to
        )
        before_step("purge")
        finish_purge(store)
    except StoreError:
        # A concurrent writer now owns the store, and logging this failure would make its run fail too.
        raise
    except Exception:
        _log_failure(spark, root, run_at)
        raise
    logger.info("compacted %s: %s", root, report)
    return report


def catch_up(
    spark: SparkSession,
    root: str,
    run_at: datetime,
    policy: RunPolicy = SCHEDULED_POLICY,
    after_run: Callable[[RunReport], None] | None = None,
) -> list[RunReport]:
    """Run compaction until the queue is empty, starting each run from the version the previous one published."""
    reports = []
    while not reports or not reports[-1].drained:
        reports.append(compact(spark, root, run_at, policy))
        if after_run:
            after_run(reports[-1])
    return reports


def finish_purge(store: Store) -> None:
    """Delete the queued rows that a published run has marked for purging.

    Directories entirely below the cutoff are dropped and those above it are kept, both without being read. Only
    directories that span the cutoff are rewritten.
    """
    if PURGE_DUE_KEY not in store.marks:
        return
    last_id = store.marks[PURGED_UP_TO_KEY] = store.marks.pop(PURGE_DUE_KEY)
    store.queued_ids()
    id_ranges = {path: store.id_ranges[path] for path in store.locations("click_queue")}
    paths_to_purge = [
        path for path, id_range in id_ranges.items() if id_range.lo <= last_id
    ]
    paths_to_rewrite = [path for path in paths_to_purge if id_ranges[path].hi > last_id]
    remaining_ids = IdRange(
        last_id + 1, covering_range(id_ranges[path] for path in paths_to_rewrite).hi
    )
    remaining_clicks = (
        scan_click_range(store.scan("click_queue", paths_to_rewrite), remaining_ids)
        if paths_to_rewrite
        else None
    )
    store.swap("click_queue", paths_to_purge, remaining_clicks, remaining_ids)
    store.publish()


def _merge_and_log(run: CompactionRun, up_to: int | None) -> RunReport:
    store, policy = run.store, run.policy
    position, queued_ids = run_in_parallel(
        store.spark, partial(log_position, store.read("run_log")), store.queued_ids
    )
    eligible_ids = (
        queued_ids
        if up_to is None
        else IdRange(queued_ids.lo, min(queued_ids.hi, up_to))
    )
    batch_ids = batch_bounds(eligible_ids, position.checkpoint, policy.span)
    purge_ids = purge_bounds(
        queued_ids, batch_ids.hi, policy.span if policy.bounded_purge else None
    )
    archive_ids = IdRange(max(purge_ids.lo, policy.archive_floor), purge_ids.hi)

    has_batch = batch_ids and store.folders("click_queue", ids=batch_ids)
    run_in_parallel(
        store.spark,
        (
            partial(run.count, store.read_ids("click_queue", batch_ids))
            if has_batch
            else run.expire
        ),
        partial(
            run.keep_copies,
            store.read_ids("click_queue", archive_ids) if archive_ids else None,
            archive_ids,
        ),
        partial(run.log, position, batch_ids.hi),
    )
    if purge_ids:
        store.marks[PURGE_DUE_KEY] = purge_ids.hi
    store.publish()
    return RunReport(queued_ids, batch_ids, purge_ids)


def _log_failure(spark: SparkSession, root: str, run_at: datetime) -> None:
    """Log a failed run on a best-effort basis. This may fail for the same reason and must not mask the original error."""
    try:
        store = open_store(spark, root)
        log = store.read("run_log")
        store.replace(
            "run_log",
            record_run(log, log_position(log), None, run_at, errors=1, keep_days=None),
        )
        store.publish()
    except Exception:
        logger.exception("could not log the failed run in %s", root)
