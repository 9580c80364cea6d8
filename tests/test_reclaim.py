"""Tests that reclaiming storage deletes only superseded data written by this process."""

import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from clickfold.plans.compaction import compact
from clickfold.plans.reclaim import find_unused_paths, reclaim
from clickfold.queries import jobs, jobs_sql
from clickfold.reports.storage import summarize_storage_usage
from clickfold.settings import SCHEDULED_POLICY
from clickfold.sources.files import Files
from clickfold.sources.store import Store, StoreError
from tests.comparison import assert_matches_sql
from tests.sites import (
    NOW,
    click,
    make_df,
    make_store,
    reopen_store,
    collect_row_counts,
)

NO_GRACE_PERIOD = timedelta(0)


def get_file_sizes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_size for path in folder.rglob("*") if path.is_file()}


def read_all_tables(store: Store) -> dict:
    store = reopen_store(store)
    return {table: collect_row_counts(store.read(table)) for table in store.paths}


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return a store after two bounded compaction runs; the second updates one link bucket and leaves clicks queued."""
    clicks = [
        *(click(n, url_id=n) for n in range(1, 6)),
        click(6, None),
        *(click(n) for n in range(7, 20)),
    ]
    store = make_store(spark, tmp_path, click_queue=clicks)
    for _ in range(2):
        compact(spark, store.root, NOW, replace(SCHEDULED_POLICY, span=6))
    return reopen_store(store)


def test_reclaim_preserves_tables_and_inputs_even_when_interrupted(
    spark, tmp_path, store, monkeypatch
):
    tables_before = read_all_tables(store)
    input_sizes = get_file_sizes(tmp_path / "given")
    stale_writer = Store(spark, store.root, 1)
    size_before = sum(get_file_sizes(tmp_path / "store").values())
    original_remove = Files.remove_own
    allowed_deletes = iter(range(5))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Files,
            "remove_own",
            lambda fs, path: (next(allowed_deletes), original_remove(fs, path)),
        )
        reclaim(store, NO_GRACE_PERIOD)
    assert read_all_tables(store) == tables_before

    result = reclaim(store, NO_GRACE_PERIOD)
    assert (
        read_all_tables(store) == tables_before
        and get_file_sizes(tmp_path / "given") == input_sizes
    )
    assert (
        sum(get_file_sizes(tmp_path / "store").values())
        < size_before - result.freed.total()
        < size_before
    )
    assert (result.left.folders, result.left.inputs) == (
        [],
        [f"file:{tmp_path}/given/click_queue.parquet"],
    )
    assert all(
        row.live_rows == row.disk_rows
        for row in summarize_storage_usage(store, list(store.paths)).collect()
    )
    assert not reclaim(store, NO_GRACE_PERIOD).freed
    with pytest.raises(StoreError, match="another job"):
        stale_writer.publish()


def test_reclaim_skips_files_within_grace_period_or_written_by_another_process(
    spark, tmp_path, store
):
    assert not reclaim(store, timedelta(hours=1)).freed

    foreign_store = Store(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "foreign"))
    )
    sizes_before = get_file_sizes(tmp_path / "foreign")
    result = reclaim(foreign_store, NO_GRACE_PERIOD)
    assert not result.freed and get_file_sizes(tmp_path / "foreign") == sizes_before
    assert (
        len(result.left.folders)
        == len(find_unused_paths(store, NO_GRACE_PERIOD).folders)
        > 0
    )
    with pytest.raises(PermissionError):
        foreign_store.files.remove_own(result.left.folders[0])


def test_unused_paths_exclude_folders_of_in_progress_run(spark, tmp_path):
    store = make_store(spark, tmp_path, click_queue=[])
    clicks_df = make_df(spark, "click_queue", [click(1)])
    store.replace("click_queue", clicks_df)
    superseded_paths = store.paths["click_queue"]
    store.replace("click_queue", clicks_df)
    store.publish()
    store.append("safety_copy", clicks_df)
    assert find_unused_paths(store, NO_GRACE_PERIOD).folders == superseded_paths


@pytest.mark.parametrize("site", ["sample_site", "awkward_site", "empty_site"])
def test_reclaim_job_leaves_only_live_rows_on_disk(spark, request, site):
    data_dir = request.getfixturevalue(site)
    result_df = jobs.reclaim_space(spark, data_dir)
    assert_matches_sql(
        result_df.select("table_name", "live_rows", "disk_rows"),
        data_dir,
        jobs_sql.RECLAIMED_ROWS,
    )
    for row in result_df.collect():
        assert (row.bytes_kept > 0) == (row.live_rows > 0)
        assert row.bytes_freed > 0 or site == "empty_site"
