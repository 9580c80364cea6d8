"""Housekeeping queries for batching, the run log, archiving, purging, file layout and repairs."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.operators import archive, batches, clicks, run_log
from clickfold.plans import maintenance
from clickfold.queries.inputs import (
    COUNTER_TABLE_NAMES,
    DICTIONARY_TABLE_NAMES,
    RUN_AT,
    checkpoint,
    read,
    working_store,
)
from clickfold.reports.counters import normalize_time_counts, normalize_dimension_counts
from clickfold.runtime import run_in_parallel, new_scratch_folder
from clickfold.schemas import LABEL_DIMENSIONS
from clickfold.settings import SCHEDULED_POLICY
from clickfold.sources import layout
from clickfold.sources.store import open_tables


def conform_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform queued clicks to the schema's types and length limits, flagging rows with truncated text."""
    return clicks.conform_clicks(open_tables(spark, data_dir).read_whole("click_queue"))


def _summarize_id_range(queue: DataFrame, ids: batches.IdRange) -> DataFrame:
    bound_cols = (
        F.lit(ids.lo).cast("long").alias("lo"),
        F.lit(ids.hi).cast("long").alias("hi"),
    )
    return batches.scan_click_range(queue, ids).agg(
        *bound_cols, F.count("*").alias("raw_rows")
    )


def batch_bounds(
    spark: SparkSession, data_dir: str, span: int = SCHEDULED_POLICY.span
) -> DataFrame:
    """Return the id range that the next scheduled run would process, with its raw row count."""
    tables = open_tables(spark, data_dir)
    queue = tables.read("click_queue")
    return _summarize_id_range(
        queue, batches.batch_bounds(batches.id_range(queue), checkpoint(tables), span)
    )


def purge_bounds(
    spark: SparkSession, data_dir: str, span: int = SCHEDULED_POLICY.span
) -> DataFrame:
    """Return the id range that the next scheduled run would archive and purge, with its raw row count."""
    tables = open_tables(spark, data_dir)
    queue = tables.read("click_queue")
    queue_range = batches.id_range(queue)
    batch_range = batches.batch_bounds(queue_range, checkpoint(tables), span)
    return _summarize_id_range(
        queue, batches.purge_bounds(queue_range, batch_range.hi, span)
    )


def plan_batches(
    spark: SparkSession, data_dir: str, span: int = SCHEDULED_POLICY.span
) -> DataFrame:
    """Split the backlog after the checkpoint into bounded batches, with each batch's size and time range."""
    tables = open_tables(spark, data_dir)
    return batches.plan_batches(tables.read("click_queue"), checkpoint(tables), span)


def scan_click_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that a run over the full backlog would read, labeling invalid rows with their defect."""
    tables = open_tables(spark, data_dir)
    queue = tables.read("click_queue")
    backlog_range = batches.batch_bounds(
        batches.id_range(queue), checkpoint(tables), span=None
    )
    return batches.scan_click_range(queue, backlog_range).withColumn(
        "defect", clicks.defect()
    )


def scan_click_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that a backfill would read, with the high-water mark that it would log."""
    snapshot_df, last_id = batches.scan_click_snapshot(
        read(spark, data_dir, "click_history")
    )
    return snapshot_df.withColumn("snapshot_id", F.lit(last_id).cast("long"))


def record_run(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Write the run log after a successful run over the full queue, dropping entries older than 30 days."""
    tables = open_tables(spark, data_dir)
    log_df = tables.read("run_log")
    last_id = batches.id_range(tables.read("click_queue")).hi
    updated_log_df = run_log.record_run(
        log_df, run_log.log_position(log_df), last_id, run_at
    )
    return layout.write_table(updated_log_df, new_scratch_folder(spark, "run_log"))


def rotate_archive(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return the archive rows retained after rotating to the week of ``run_at``."""
    return archive.rotate_archive(
        open_tables(spark, data_dir).read_whole("click_archive"), run_at.date()
    )


def archive_weekly(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Rotate the archive, append the processed raw clicks and write the result partitioned by week."""
    tables = open_tables(spark, data_dir)
    processed_df = batches.filter_processed(
        tables.read_whole("click_queue"), checkpoint(tables)
    )
    archive_df = archive.archive_weekly(
        tables.read_whole("click_archive"), processed_df, run_at.date()
    )
    return layout.write_table(
        archive_df, new_scratch_folder(spark, "click_archive"), ["archive_week"]
    )


def archive_safety_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed raw clicks to a backup that is never rotated, and return them."""
    tables = open_tables(spark, data_dir)
    return _write_safety_copy(tables.read_whole("click_queue"), checkpoint(tables))


def _write_safety_copy(queue: DataFrame, last_id: int) -> DataFrame:
    return layout.write_table(
        batches.filter_processed(queue, last_id),
        new_scratch_folder(queue.sparkSession, "safety_copy"),
    )


def purge_raw_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up all processed clicks, then write and return the queue without them."""
    tables = open_tables(spark, data_dir)
    queue = tables.read_whole("click_queue")
    last_id = checkpoint(tables)
    _write_safety_copy(queue, last_id)
    return layout.write_table(
        batches.purge_raw_processed(queue, last_id),
        new_scratch_folder(spark, "click_queue"),
    )


def purge_raw_bounded(
    spark: SparkSession, data_dir: str, span: int = SCHEDULED_POLICY.span
) -> DataFrame:
    """Return the queue after purging its oldest processed clicks, limited to an id range of ``span``."""
    tables = open_tables(spark, data_dir)
    queue = tables.read_whole("click_queue")
    return batches.purge_raw_bounded(
        queue, batches.purge_bounds(batches.id_range(queue), checkpoint(tables), span)
    )


def restore_raw_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw click table from the weekly archive and the current queue."""
    return maintenance.restore_raw_clicks(
        working_store(spark, data_dir, ["click_queue", "click_archive"])
    )


def compact_table(
    spark: SparkSession, data_dir: str, table: str = "click_queue"
) -> DataFrame:
    """Compact a table into a few large files and return its unchanged rows."""
    store = working_store(spark, data_dir, [table])
    maintenance.compact_small_files(store, [table])
    return store.read(table)


def cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the queue for lookups by browser, OS, country or link, and return its unchanged rows."""
    queue = open_tables(spark, data_dir).read_whole("click_queue")
    sort_cols = [*LABEL_DIMENSIONS, "click_id"]
    return layout.write_clustered_table(
        queue,
        new_scratch_folder(spark, "click_queue"),
        sort_by=sort_cols,
        bloom=["url_id"],
    )


def cluster_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster both counter tables for lookups by grain, date, owner or link, and return their unchanged rows."""
    tables = open_tables(spark, data_dir)
    output_dir = new_scratch_folder(spark, "counters")
    time_df, dimension_df = run_in_parallel(
        spark,
        *(
            partial(
                layout.cluster_counter_table, tables.read(t), t, f"{output_dir}/{t}"
            )
            for t in COUNTER_TABLE_NAMES
        ),
    )
    counters_df = time_df.unionByName(dimension_df, allowMissingColumns=True)
    return counters_df.select(
        "owner_id", "url_id", "grain", "bucket", "dimension", "value_id", "clicks"
    )


def repair_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate keys in both counter tables and return one row per key, with its source row count."""
    repaired_tables = maintenance.merge_duplicate_keys(
        working_store(spark, data_dir, COUNTER_TABLE_NAMES)
    )
    dimension_df = normalize_dimension_counts(
        repaired_tables["dimension_counts"], "value_id", "source_rows"
    )
    return normalize_time_counts(repaired_tables["time_counts"], "source_rows").union(
        dimension_df
    )


def raise_short_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and return the monthly and yearly counters that were below the sum of their days or months."""
    return maintenance.repair_undercounted_periods(
        working_store(spark, data_dir, ["time_counts"])
    )


def vacuum_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove unused dictionary entries and report every id as used, unused or orphaned."""
    return maintenance.vacuum_dictionaries(
        working_store(spark, data_dir, ["dimension_counts", *DICTIONARY_TABLE_NAMES])
    )


def reassign_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign counter rows to each link's current owner and report the changes per link and previous owner."""
    return maintenance.reassign_owners(
        working_store(spark, data_dir, COUNTER_TABLE_NAMES),
        read(spark, data_dir, "short_links"),
    )


def drop_deleted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the counter rows and raw clicks of deleted links and report the removed row counts per link."""
    store = working_store(spark, data_dir, list(maintenance.LINK_TABLES))
    return maintenance.drop_deleted_links(store, read(spark, data_dir, "short_links"))


def retract_archived_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the latest archive week's clicks from all counters and return the updated time counters."""
    return maintenance.retract_week(
        working_store(
            spark,
            data_dir,
            ["click_archive", *COUNTER_TABLE_NAMES, *DICTIONARY_TABLE_NAMES],
        )
    )
