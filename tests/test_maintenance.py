"""Test the state of the store after each maintenance job. The jobs' reports are compared with SQL elsewhere."""

from datetime import date, timedelta

import pytest

from clickfold.plans import maintenance
from clickfold.plans.compaction import compact
from clickfold.plans.consolidation import merge_store
from clickfold.plans.fold import CompactionRun
from clickfold.queries.dimensions import extend_dictionary
from clickfold.reports.audits import audit_time_counts
from clickfold.settings import SCHEDULED_POLICY
from clickfold.sources.store import StoreError
from tests.sites import (
    NOW,
    generate_edge_case_tables,
    click,
    read_click_counts,
    make_df,
    read_click_ids,
    make_store,
    reopen_store,
    collect_row_counts,
)

YEAR_PERIOD = (3, date(2024, 1, 1))


def read_published_rows(store, table, *columns) -> list[tuple]:
    return sorted(
        collect_row_counts(reopen_store(store).read(table), *columns).elements(),
        key=str,
    )


def test_merge_duplicate_keys_leaves_one_row_per_key(spark, tmp_path):
    time_rows = [
        (8, 1, *YEAR_PERIOD, 2),
        (8, 1, *YEAR_PERIOD, 2),
        (7, 1, *YEAR_PERIOD, 1),
    ]
    dimension_rows = [(8, 1, "os", 4, 3)] * 2
    store = make_store(
        spark, tmp_path, time_counts=time_rows, dimension_counts=dimension_rows
    )
    maintenance.merge_duplicate_keys(store)
    assert read_published_rows(store, "time_counts") == [(7, 1, *YEAR_PERIOD, 5)]
    assert read_published_rows(store, "dimension_counts") == [(8, 1, "os", 4, 6)]
    assert (
        spark.read.parquet(*store.paths["time_counts"]).columns
        == store.read("time_counts").columns
    )


def test_vacuum_preserves_referenced_entries_and_their_ids(spark, tmp_path):
    dimension_rows = [(8, 1, "browser", value_id, 1) for value_id in (2, 5, 6)]
    entries = [(1, "unused"), (2, "Otter "), (5, None)]
    store = make_store(
        spark,
        tmp_path,
        dimension_counts=dimension_rows,
        dict_browser=entries,
        dict_os=[(2, "unused")],
    )
    maintenance.vacuum_dictionaries(store)
    assert (
        read_published_rows(store, "dict_browser"),
        read_published_rows(store, "dict_os"),
    ) == ([(2, "Otter "), (5, None)], [])


def test_vacuumed_entry_id_is_not_reused(spark, tmp_path):
    store = make_store(
        spark,
        tmp_path,
        click_queue=[click(1, os="Gone"), click(2, url_id=2, os="Later")],
    )
    compact(spark, store.root, NOW, up_to=1)
    maintenance.drop_deleted_links(
        reopen_store(store), make_df(spark, "short_links", [(2, 10, None)])
    )
    maintenance.vacuum_dictionaries(reopen_store(store))
    assert read_published_rows(store, "dict_os") == []
    compact(spark, store.root, NOW)
    assert read_published_rows(store, "dict_os") == [(2, "Later")]


def test_later_runs_do_not_reuse_orphaned_counter_id(spark, tmp_path):
    tables = {"dict_os": [(1, "Plan")], "dimension_counts": [(8, 1, "os", 7, 4)]}
    store = make_store(
        spark, tmp_path, **tables, click_queue=[click(1, os=None), click(2, os="Later")]
    )
    for last_id in (1, 2):
        assert ("os", 8, "Later") in collect_row_counts(
            extend_dictionary(spark, store.root)
        )
        compact(spark, store.root, NOW, up_to=last_id)
    assert read_published_rows(store, "dict_os") == [(1, "Plan"), (8, "Later")]


def test_quarantined_click_is_released_exactly_once_after_link_gets_owner(
    spark, tmp_path
):
    clicks = [
        click(1),
        click(2, url_id=2),
        click(3, None),
        click(4, url_id=None),
        click(5, url_id=3),
    ]
    store = make_store(
        spark, tmp_path, click_queue=[{**row, "owner_id": None} for row in clicks]
    )
    compact(spark, store.root, NOW)
    store = reopen_store(store)

    for second_link_owner, expected in ((None, {(1, 7): 1}), (9, {(2, 9): 1}), (9, {})):
        # Simulate overlapping dumps, which quarantine the same clicks again.
        store.append("quarantine", store.read("quarantine"))
        links_df = make_df(
            spark, "short_links", [(1, 7, None), (2, second_link_owner, None)]
        )
        assert (
            collect_row_counts(
                maintenance.release_quarantine(store, links_df, NOW),
                "click_id",
                "owner_id",
            )
            == expected
        )
    assert (
        read_published_rows(store, "time_counts", "url_id", "owner_id", "clicks")
        == [(1, 7, 1)] * 3 + [(2, 9, 1)] * 3
    )
    assert (
        read_published_rows(store, "dimension_counts", "url_id", "owner_id", "clicks")
        == [(1, 7, 1)] * 4 + [(2, 9, 1)] * 4
    )
    assert read_published_rows(store, "run_log", "last_click_id") == [(5,)]


def test_reassign_owners_updates_only_links_with_known_owner_and_is_idempotent(
    spark, tmp_path
):
    time_rows = [
        (8, 1, *YEAR_PERIOD, 1),
        (7, 1, *YEAR_PERIOD, 2),
        (8, 2, *YEAR_PERIOD, 3),
        (8, 3, *YEAR_PERIOD, 4),
    ]
    store = make_store(
        spark, tmp_path, time_counts=time_rows, dimension_counts=[(8, 1, "os", 4, 3)]
    )
    links_df = make_df(spark, "short_links", [(1, 9, None), (2, None, None)])
    maintenance.reassign_owners(store, links_df)
    assert read_published_rows(store, "time_counts", "clicks", "owner_id") == [
        (1, 9),
        (2, 9),
        (3, 8),
        (4, 8),
    ]
    assert read_published_rows(store, "dimension_counts") == [(9, 1, "os", 4, 3)]
    assert maintenance.reassign_owners(store, links_df).isEmpty()


def test_drop_deleted_links_purges_all_tables_but_keeps_expired_and_null_links(
    spark, tmp_path
):
    clicks = [click(1), click(2, url_id=2), click(3, url_id=None)]
    store = make_store(
        spark,
        tmp_path,
        time_counts=[(8, url_id, *YEAR_PERIOD, 1) for url_id in (1, 1, 2)],
        dimension_counts=[(8, url_id, "os", 4, 1) for url_id in (1, 2)],
        click_queue=clicks,
        click_archive=[{**row, "archive_week": 2827, "slot": "odd"} for row in clicks],
    )
    maintenance.drop_deleted_links(store, make_df(spark, "short_links", [(1, 8, NOW)]))
    assert (
        read_click_ids(store, "click_queue")
        == read_click_ids(store, "click_archive")
        == [1, 3]
    )
    assert read_published_rows(store, "time_counts", "url_id") == [(1,), (1,)]
    assert read_published_rows(store, "dimension_counts", "url_id") == [(1,)]


def test_drop_deleted_links_preserves_week_partitions_and_skips_unaffected_tables(
    spark, tmp_path
):
    archive_rows = [
        {**click(n, url_id=n % 2), "archive_week": 2827 + n // 2, "slot": "any"}
        for n in range(4)
    ]
    store = make_store(
        spark, tmp_path, click_archive=archive_rows, click_queue=[click(9)]
    )
    queue_paths = store.paths["click_queue"]
    maintenance.drop_deleted_links(store, make_df(spark, "short_links", [(1, 8, None)]))
    rows_per_partition = [
        collect_row_counts(spark.read.parquet(path), "archive_week", "click_id")
        for path in store.paths["click_archive"]
    ]
    assert rows_per_partition == [{(2827, 1): 1}, {(2828, 3): 1}]
    assert store.paths["click_queue"] == queue_paths


def test_retract_week_reverts_counts_and_rejects_second_retraction(spark, tmp_path):
    store = make_store(
        spark,
        tmp_path,
        click_queue=[click(1, browser="OTTÉR"), click(2, url_id=2), click(3, None)],
        time_counts=[(8, 1, *YEAR_PERIOD, 4)],
        dimension_counts=[(8, 1, "browser", 1, 4)],
        dict_browser=[(1, "Otter")],
    )
    counts_before = read_click_counts(store)
    compact(spark, store.root, NOW)
    maintenance.retract_week(reopen_store(store))
    assert read_click_counts(store) == counts_before
    with pytest.raises(StoreError, match="already"):
        maintenance.retract_week(reopen_store(store), 2828)


def test_restored_clicks_are_not_double_counted_or_duplicated(spark, tmp_path):
    store = make_store(
        spark, tmp_path, click_queue=[click(1), click(2, None), click(9)]
    )
    compact(spark, store.root, NOW, up_to=2)
    for _ in range(2):
        maintenance.restore_raw_clicks(reopen_store(store))
        assert collect_row_counts(
            reopen_store(store).read("click_queue")
        ) == collect_row_counts(store.read("click_queue"))
    compact(spark, store.root, NOW)
    assert read_click_counts(store)[1, "year", "2024-01-01"] == 2
    assert (
        read_click_ids(store, "click_archive")
        == read_click_ids(store, "safety_copy")
        == [1, 2, 9]
    )

    maintenance.restore_raw_clicks(reopen_store(store))
    compact(spark, store.root, NOW + timedelta(weeks=1))
    assert collect_row_counts(
        reopen_store(store).read("click_archive"), "archive_week"
    ) == {(2828,): 3, (2829,): 3}
    assert read_click_ids(store, "safety_copy") == [1, 2, 9]


def test_compact_small_files_writes_one_file_with_same_rows(spark, tmp_path):
    store = make_store(spark, tmp_path, click_queue=[])
    for click_id in (1, 2, 2):
        store.append("safety_copy", make_df(spark, "safety_copy", [click(click_id)]))
    maintenance.compact_small_files(store, ["safety_copy"])
    assert len(reopen_store(store).read("safety_copy").inputFiles()) == 1
    assert read_click_ids(store, "safety_copy") == [1, 2, 2]


def test_compact_small_files_preserves_week_partitions_and_skips_large_files(
    spark, tmp_path
):
    store = make_store(spark, tmp_path, click_queue=[])
    for week_offset in (0, 0, 1, 1):
        CompactionRun(
            store, NOW + timedelta(weeks=week_offset), SCHEDULED_POLICY
        ).keep_copies(make_df(spark, "click_queue", [click(1)]))
    maintenance.compact_small_files(store, ["click_archive"])
    compacted_paths = store.paths["click_archive"]
    assert [
        collect_row_counts(spark.read.parquet(path), "archive_week")
        for path in compacted_paths
    ] == [{(2828,): 2}, {(2829,): 2}]
    maintenance.compact_small_files(store, ["click_archive"], target_bytes=100)
    assert store.paths["click_archive"] == compacted_paths


def test_repair_undercounted_periods_resolves_all_audit_findings(spark, tmp_path):
    store = make_store(
        spark, tmp_path, time_counts=generate_edge_case_tables()["time_counts"]
    )
    daily_rows_before = collect_row_counts(
        store.read("time_counts").filter("grain = 1")
    )
    assert not audit_time_counts(store.read("time_counts")).isEmpty()
    maintenance.repair_undercounted_periods(store)
    assert audit_time_counts(reopen_store(store).read("time_counts")).isEmpty()
    assert (
        collect_row_counts(reopen_store(store).read("time_counts").filter("grain = 1"))
        == daily_rows_before
    )


@pytest.fixture
def ours(spark, tmp_path):
    tables = {
        "dict_os": [(1, "Plan")],
        "dimension_counts": [(8, 1, "os", 1, 4)],
        "time_counts": [(8, 1, *YEAR_PERIOD, 4)],
    }
    return make_store(spark, tmp_path / "ours", **tables)


def test_merge_store_remaps_ids_and_rejects_second_merge(spark, tmp_path, ours):
    source_store = make_store(
        spark,
        tmp_path / "theirs",
        dict_os=[(1, "Haiku"), (2, "PLÁN "), (3, "plan")],
        dimension_counts=[(5, 1, "os", value_id, 10) for value_id in (1, 2, 3)],
        time_counts=[(5, 1, *YEAR_PERIOD, 30)],
    )
    merge_store(ours, source_store)
    assert read_click_counts(ours) == {
        (1, "os", "Plan"): 24,
        (1, "os", "Haiku"): 10,
        (1, "year", "2024-01-01"): 34,
    }
    assert read_published_rows(ours, "dict_os") == [(1, "Plan"), (2, "Haiku")]
    assert read_published_rows(ours, "imported_ids", "source_id", "value_id") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]
    with pytest.raises(StoreError, match="already"):
        merge_store(reopen_store(ours), source_store)


def test_merge_store_returns_report_without_rereading_stores(spark, tmp_path):
    target_rows = [
        (10, 1, "os", 1, 2),
        (9, 1, "os", 1, 3),
        (10, None, "os", 1, 4),
        (10, 1, "os", None, 5),
    ]
    source_rows = [
        (5, 1, "os", 7, 10),
        (5, 1, "os", 7, 10),
        (5, None, "os", 7, 1),
        (None, 2, "os", 8, 6),
    ]
    target_store = make_store(
        spark,
        tmp_path / "ours",
        dict_os=[(1, "Plan"), (2, None)],
        dimension_counts=target_rows,
    )
    source_store = make_store(
        spark,
        tmp_path / "theirs",
        dict_os=[(7, "plan "), (8, "")],
        dimension_counts=source_rows,
    )
    report_df = merge_store(target_store, source_store)
    assert report_df.inputFiles() == []

    written_df = reopen_store(target_store).read("dimension_counts")
    assert collect_row_counts(written_df) == collect_row_counts(
        report_df, *written_df.columns
    )
    expected = [
        (9, 1, 1, 25, 20),
        (10, None, 1, 5, 1),
        (10, 1, None, 5, 0),
        (None, 2, 3, 6, 6),
    ]
    assert collect_row_counts(
        report_df, "owner_id", "url_id", "value_id", "clicks", "added"
    ) == dict.fromkeys(expected, 1)


def test_merge_store_fails_on_unmapped_id_and_leaves_target_unchanged(
    spark, tmp_path, ours
):
    source_store = make_store(
        spark, tmp_path / "theirs", dimension_counts=[(5, 1, "os", 7, 10)]
    )
    counts_before = read_click_counts(ours)
    with pytest.raises(Exception, match="os id 7"):
        merge_store(ours, source_store)
    assert read_click_counts(ours) == counts_before
