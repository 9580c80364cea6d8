"""End-to-end queries for the backfill and compaction jobs."""

import math
from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.functions.counts import has_grain
from clickfold.functions.periods import date_to_epoch_week
from clickfold.operators.batches import id_range
from clickfold.operators.rollups import count_clicks, sum_counts
from clickfold.plans import backfill as installation
from clickfold.plans import ingest, maintenance
from clickfold.plans.changes import export_changes
from clickfold.plans.compaction import catch_up, compact
from clickfold.plans.fold import JobInterrupted, no_hook, stop_before
from clickfold.plans.reclaim import reclaim
from clickfold.queries.inputs import (
    COUNTER_TABLE_NAMES,
    DICTIONARY_TABLE_NAMES,
    RUN_AT,
    checkpoint,
    pending,
    read,
    working_store,
)
from clickfold.reports.audits import link_totals
from clickfold.reports.counters import (
    list_counter_changes,
    list_counters,
    summarize_counters,
    look_up_counters,
)
from clickfold.reports.storage import summarize_storage_usage
from clickfold.runtime import run_in_parallel, new_scratch_folder
from clickfold.schemas import DIMENSIONS, STORE_TABLES, TIME_KEY, YEAR
from clickfold.settings import MANUAL_POLICY, SCHEDULED_POLICY, RunPolicy
from clickfold.sources.store import Store, open_store, open_tables

UNBOUNDED = replace(SCHEDULED_POLICY, span=None)
WITHOUT_ARCHIVE = (
    "click_queue",
    "run_log",
    *COUNTER_TABLE_NAMES,
    *DICTIONARY_TABLE_NAMES,
)
# Tables that a scheduled run deletes rows from.
SHRINKING_TABLES = ("click_queue", "click_archive", "run_log", "time_counts")

# Each stage is (cumulative fraction of the history's id range processed, days before the final run).
MIGRATION_STAGES = ((Fraction(90, 100), 41), (Fraction(95, 100), 19), (Fraction(1), 0))


def _run_full_compaction(
    before: Store, run_at: datetime, policy: RunPolicy = SCHEDULED_POLICY
) -> Store:
    compact(before.spark, before.root, run_at, replace(policy, span=None))
    return open_store(before.spark, before.root)


def _list_counters_after_run(
    before: Store, run_at: datetime, policy: RunPolicy
) -> DataFrame:
    after = _run_full_compaction(before, run_at, policy)
    current_df = after.read("dimension_counts")
    previous_df = before.read("dimension_counts")
    return list_counters(
        after.read("time_counts"), current_df, after.dictionary(), previous_df
    )


def migrate_raw_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the click history with 64-bit ids and length-limited text, flagging truncated rows."""
    history_df = open_tables(spark, data_dir).read_whole("click_history")
    return ingest.migrate_raw_clicks(history_df, new_scratch_folder(spark, "migrated"))


def backfill(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Backfill a new store from the click history and return all of its counters."""
    history_paths = open_tables(spark, data_dir).locations("click_history")
    store = installation.backfill(
        spark, history_paths, new_scratch_folder(spark, "store"), run_at
    )
    return list_counters(
        store.read("time_counts"), store.read("dimension_counts"), store.dictionary()
    )


def compact_incremental(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return all counters after a scheduled run over the full backlog, including expiry, archiving and purging."""
    return _list_counters_after_run(
        working_store(spark, data_dir, STORE_TABLES), run_at, SCHEDULED_POLICY
    )


def compact_manual(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return all counters after a manual run over the full backlog, which skips expiry and archiving."""
    return _list_counters_after_run(
        working_store(spark, data_dir, WITHOUT_ARCHIVE), run_at, MANUAL_POLICY
    )


def _read_archive_week(store: Store, run_at: datetime) -> DataFrame:
    return store.read("click_archive").filter(
        F.col("archive_week") == date_to_epoch_week(run_at.date())
    )


def compact_bounded_run(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return each queued click's outcome and location after one scheduled run with the default span."""
    before = working_store(spark, data_dir, STORE_TABLES)
    batch_range = compact(spark, before.root, run_at).counted
    after = open_store(spark, before.root)

    sources = {
        "given": before.read("click_queue"),
        "queue": after.read("click_queue"),
        "archive": _read_archive_week(after, run_at),
        "quarantine": after.read("quarantine"),
    }
    tagged_dfs = (
        df.select("click_id", F.lit(source).alias("place"))
        for source, df in sources.items()
    )
    by_click = reduce(DataFrame.union, tagged_dfs).groupBy("click_id")
    source_flags_df = by_click.agg(
        *(F.bool_or(F.col("place") == source).alias(source) for source in sources)
    )
    outcome = (
        F.when(F.col("click_id") < batch_range.lo, "earlier")
        .when(F.col("click_id") > batch_range.hi, "waiting")
        .when(F.col("quarantine"), "quarantined")
        .otherwise("counted")
    )
    return source_flags_df.filter("given").select(
        "click_id",
        outcome.alias("outcome"),
        F.when(F.col("queue"), "queue")
        .when(F.col("archive"), "archive")
        .alias("found_in"),
        F.lit(checkpoint(after)).cast("long").alias("new_checkpoint"),
    )


def compact_catch_up(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    runs: int = 3,
    policy: RunPolicy = SCHEDULED_POLICY,
) -> DataFrame:
    """Drain the queue in bounded runs over equally sized id ranges, then summarize the counters."""
    store = working_store(spark, data_dir, STORE_TABLES)
    queue_range = store.queued_ids()
    total_span = queue_range.hi - min(queue_range.lo - 1, checkpoint(store))
    catch_up(
        spark,
        store.root,
        run_at,
        replace(policy, span=max(1, math.ceil(Fraction(total_span, runs)))),
    )
    store = open_store(spark, store.root)
    return summarize_counters(store.read("time_counts"), store.read("dimension_counts"))


def compact_in_increments(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the catch-up in append mode: the day's first run rewrites the counters and later runs append deltas."""
    return compact_catch_up(
        spark,
        data_dir,
        run_at,
        policy=replace(SCHEDULED_POLICY, append_increments=True),
    )


def compact_restart(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return per-link totals and archived row counts after a run is interrupted twice, completed and rerun."""
    before = working_store(spark, data_dir, STORE_TABLES)
    for hook in (
        stop_before("dimension_counts"),
        stop_before("purge"),
        no_hook,
        no_hook,
    ):
        with suppress(JobInterrupted):
            compact(spark, before.root, run_at, UNBOUNDED, before_step=hook)
    after = open_store(spark, before.root)

    # Zero-fill so that links whose counters have all expired still appear in the result.
    zero_counts_df = before.read("time_counts").withColumn("clicks", F.lit(0))
    totals_df = link_totals(
        after.read("time_counts").union(zero_counts_df), after.read("dimension_counts")
    )
    renamed_df = totals_df.withColumnsRenamed(
        {counter: f"{counter}_clicks" for counter in ("year", *DIMENSIONS)}
    )
    after_df, before_df = (
        _read_archive_week(store, run_at).filter("url_id IS NOT NULL").select("url_id")
        for store in (after, before)
    )
    deltas_df = after_df.selectExpr("url_id", "1 AS change").union(
        before_df.selectExpr("url_id", "-1")
    )
    archived_df = (
        deltas_df.groupBy("url_id")
        .agg(F.sum("change").alias("archived"))
        .filter("archived > 0")
    )
    return renamed_df.join(archived_df, "url_id", "full").fillna(0)


def backfill_then_compact(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Backfill most of the history, process the rest in two scheduled runs and return the time counters."""
    tables = open_tables(spark, data_dir)
    root = new_scratch_folder(spark, "store")
    ids = id_range(tables.read("click_history"))
    (backfill_last_id, backfill_at), *later_runs = (
        (
            ids.lo + math.floor(fraction * (ids.hi - ids.lo)),
            run_at - timedelta(days=days_before),
        )
        for fraction, days_before in MIGRATION_STAGES
    )
    installation.backfill(
        spark,
        tables.locations("click_history"),
        root,
        backfill_at,
        up_to=backfill_last_id,
    )
    for last_id, stage_run_at in later_runs:
        compact(spark, root, stage_run_at, UNBOUNDED, up_to=last_id)
    return sum_counts(open_store(spark, root).read("time_counts"), TIME_KEY)


def release_quarantine(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Release quarantined ownerless clicks to each link's current owner; return released and total clicks per link."""
    store = _run_full_compaction(
        working_store(spark, data_dir, WITHOUT_ARCHIVE), run_at, MANUAL_POLICY
    )
    released_df = maintenance.release_quarantine(
        store, read(spark, data_dir, "short_links"), run_at
    )
    yearly_df = store.read("time_counts").filter(has_grain(YEAR))
    totals_df = yearly_df.groupBy("url_id").agg(F.sum("clicks").alias("total_clicks"))
    return (
        count_clicks(released_df, ["url_id"])
        .withColumnRenamed("clicks", "released")
        .join(totals_df, "url_id")
    )


def reclaim_space(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Reclaim space in a copy of the tables after a run, and report the rows and bytes retained and the bytes freed."""
    store = _run_full_compaction(
        working_store(spark, data_dir, STORE_TABLES, copy=True), run_at
    )
    bytes_freed = reclaim(store, grace=timedelta(0)).freed
    freed_by_table = F.create_map(
        *(
            F.lit(value)
            for table in SHRINKING_TABLES
            for value in (table, bytes_freed[table])
        )
    )
    return summarize_storage_usage(store, SHRINKING_TABLES).withColumn(
        "bytes_freed", freed_by_table[F.col("table_name")].cast("long")
    )


def _get_top_id(clicks: DataFrame, column: str, measure: Column) -> int | None:
    top_row = (
        clicks.groupBy(column)
        .agg(measure.alias("measure"))
        .orderBy(F.desc("measure"), column)
        .first()
    )
    return top_row and top_row[column]


def lookup_live_counters(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return post-run counters for the batch's top link (by clicks) and top owner (by distinct links clicked)."""
    before = working_store(spark, data_dir, STORE_TABLES)
    pending_df = pending(before)
    store, top_url_id, top_owner_id = run_in_parallel(
        spark,
        partial(_run_full_compaction, before, run_at),
        partial(_get_top_id, pending_df, "url_id", F.count("*")),
        partial(_get_top_id, pending_df, "owner_id", F.count_distinct("url_id")),
    )
    lookups = {
        "link": look_up_counters(store, url_id=top_url_id),
        "owner": look_up_counters(store, owner_id=top_owner_id),
    }
    combined_df = reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias("lookup"), "*") for name, df in lookups.items()),
    )
    # An empty batch has no top link or owner, so return no rows.
    return combined_df.filter(F.lit(top_url_id is not None))


def export_counter_changes(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Export and return the inserts, updates and deletes that sync the application's counters after a run."""
    before = working_store(spark, data_dir, WITHOUT_ARCHIVE)
    after = _run_full_compaction(before, run_at)
    changes = export_changes(before, after, new_scratch_folder(spark, "changes"))
    return list_counter_changes(
        changes.time_counts, changes.dimension_counts, after.dictionary()
    )
