"""Tests that exported changes sync a replica of the counters and that standalone merges write complete tables."""

from dataclasses import replace

import pytest

from clickfold.operators.rollups import sum_counts
from clickfold.plans import maintenance
from clickfold.plans.changes import apply_changes, diff_counters, export_changes
from clickfold.plans.compaction import compact
from clickfold.plans.single_merges import merge_time_grains, merge_dimension_values
from clickfold.queries.inputs import pending, working_store
from clickfold.schemas import COUNTER_KEYS, DAY, STORE_TABLES, get_table_schema
from clickfold.settings import SCHEDULED_POLICY
from clickfold.sources.store import open_tables
from tests.sites import (
    CHECKPOINT,
    FIRST_QUEUED,
    NOW,
    click,
    make_df,
    make_store,
    reopen_store,
    collect_row_counts,
)


def test_apply_changes_is_idempotent_and_matches_compacted_counts(
    spark, tmp_path, awkward_site
):
    before = working_store(spark, awkward_site, STORE_TABLES)
    compact(spark, before.root, NOW)
    after = reopen_store(before)
    changes = export_changes(before, after, str(tmp_path / "changes"))

    for table, key in COUNTER_KEYS.items():
        replica_df = before.read(table)
        for _ in range(2):
            replica_df = apply_changes(
                replica_df,
                spark.read.parquet(f"{tmp_path}/changes/{table}.parquet"),
                key,
            )
            assert collect_row_counts(
                sum_counts(replica_df, key), *replica_df.columns
            ) == collect_row_counts(after.read(table))
    assert collect_row_counts(before.dictionary()) + collect_row_counts(
        changes.new_entries
    ) == collect_row_counts(after.dictionary())
    assert list(collect_row_counts(changes.progress)) == [
        (CHECKPOINT + 200_000, FIRST_QUEUED, FIRST_QUEUED + 200_000)
    ]


@pytest.mark.parametrize("append_increments", [False, True])
def test_diff_reads_only_changed_buckets_and_detects_owner_changes(
    spark, tmp_path, append_increments
):
    store = make_store(
        spark, tmp_path, click_queue=[click(n, url_id=n % 20) for n in range(1, 22)]
    )
    policy = replace(SCHEDULED_POLICY, span=20, append_increments=append_increments)
    compact(spark, store.root, NOW, policy)
    before = reopen_store(store)
    compact(spark, store.root, NOW, policy)
    after = reopen_store(store)
    changes = diff_counters(before, after, "time_counts")
    assert collect_row_counts(
        changes, "url_id", "action", "old_clicks", "new_clicks"
    ) == {(1, "update", 1, 2): 3}
    assert len(changes.inputFiles()) == 2

    maintenance.reassign_owners(
        reopen_store(store), make_df(spark, "short_links", [(2, 77, None)])
    )
    assert collect_row_counts(
        diff_counters(after, reopen_store(store), "time_counts"), "url_id", "owner_id"
    ) == {(2, 77): 3}


def test_single_merges_write_declared_schema_and_preserve_other_rows(
    spark, tmp_path, awkward_site
):
    source = open_tables(spark, awkward_site)
    target = open_tables(spark, str(tmp_path))
    day_counts_df = merge_time_grains(
        source, pending(source), [DAY], NOW.date(), str(tmp_path)
    )
    os_counts_df = merge_dimension_values(
        source, pending(source), ["os"], str(tmp_path)
    )

    for table, merged_df, predicate in zip(
        COUNTER_KEYS, (day_counts_df, os_counts_df), ("grain = 1", "dimension = 'os'")
    ):
        target_df = target.read(table)
        assert collect_row_counts(
            target_df.filter(f"NOT {predicate}")
        ) == collect_row_counts(source.read(table).filter(f"NOT {predicate}"))
        assert collect_row_counts(target_df.filter(predicate)) == collect_row_counts(
            merged_df, *target_df.columns
        )
    for table in (*COUNTER_KEYS, "dict_os"):
        assert target.checked_schema(table) == get_table_schema(table)
    assert collect_row_counts(source.read("dict_os")) < collect_row_counts(
        target.read("dict_os")
    )
