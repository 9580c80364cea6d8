"""Raw click ingestion: migrate a raw table, or load files into a store's queue."""

import hashlib
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickfold.operators.batches import IdRange
from clickfold.operators.clicks import NO_ID_DEFECT, conform_clicks, defect, cast_clicks
from clickfold.operators.joins import bloom_anti_join
from clickfold.operators.run_log import log_position
from clickfold.runtime import cached, run_in_parallel
from clickfold.schemas import VISITOR_CLICK_SCHEMA
from clickfold.sources.dumps import parse_dump
from clickfold.sources.files import Files
from clickfold.sources.layout import write_clustered_table
from clickfold.sources.store import Store
from clickfold.streaming.runner import (
    create_file_stream_reader,
    write_stream_to_store,
    read_click_stream,
)

# A load commits after this many bytes of text, which bounds both its cache size and the work lost on failure.
DUMP_BYTES_PER_BATCH = 256 << 30


def migrate_raw_clicks(
    raw: DataFrame, folder: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Write the raw table with 64-bit ids and length-limited text, sorted for lookups by link. No rows are dropped."""
    return write_clustered_table(
        conform_clicks(raw, renames), folder, sort_by=["url_id", "click_id"]
    )


def enqueue(store: Store, clicks: DataFrame, rejected: Column | None = None) -> None:
    """Append ``clicks`` to the queue, deduplicated by id and skipping ids already queued. The caller must publish.

    Clicks with a null id or an id at or below the checkpoint would never be counted, so they are quarantined instead,
    as are rows for which ``rejected`` gives a reason. Rows already in the quarantine are skipped too.
    """
    store.accept_columns(clicks.drop("raw_line").schema)
    is_behind_checkpoint = (
        F.col("click_id") <= log_position(store.read("run_log")).checkpoint
    )
    reason = F.coalesce(
        F.lit(rejected),
        F.when(F.isnull("click_id"), NO_ID_DEFECT).when(
            is_behind_checkpoint, "behind_checkpoint"
        ),
    )

    with cached(cast_clicks(clicks).withColumn("defect", reason)) as rows:
        run_in_parallel(
            store.spark,
            partial(_enqueue_new_clicks, store, rows.filter("defect IS NULL")),
            partial(_quarantine_new_rows, store, rows.filter("defect IS NOT NULL")),
        )


def _enqueue_new_clicks(store: Store, clicks: DataFrame) -> None:
    """Queue clicks, dropping duplicates from overlapping exports. Usually there are none and only ids are shuffled."""
    id_counts = clicks.groupBy("click_id").count()
    min_id, max_id, max_count = id_counts.agg(
        F.min("click_id"), F.max("click_id"), F.max("count")
    ).first()
    if not max_count:
        return
    id_range = IdRange(min_id, max_id)
    if max_count > 1:
        clicks = clicks.dropDuplicates(["click_id"])
    if store.folders("click_queue", ids=id_range):
        clicks = bloom_anti_join(
            clicks, store.read_ids("click_queue", id_range), ["click_id"]
        )
    store.append("click_queue", clicks, id_range)


def _quarantine_new_rows(store: Store, rows: DataFrame) -> None:
    """Quarantine new rows, deduplicating malformed lines by text and others by id, or all click columns if it is null."""
    row_json = F.when(
        F.isnull("click_id"), F.to_json(F.struct(*store.click_schema.names))
    )
    dedup_key = F.struct(
        "click_id", F.coalesce("raw_line", row_json).alias("text")
    ).alias("_identity")
    rows = (
        rows.to(store.checked_schema("quarantine"))
        .select("*", dedup_key)
        .dropDuplicates(["_identity"])
    )
    store.append(
        "quarantine",
        rows.join(store.read("quarantine").select(dedup_key), "_identity", "left_anti"),
    )


def load_parquet(
    spark: SparkSession,
    folder: str,
    root: str,
    schema: StructType = VISITOR_CLICK_SCHEMA,
) -> Store:
    """Queue clicks from the Parquet files in ``folder`` that the store at ``root`` has not loaded yet."""
    return _load_new_files(
        read_click_stream(spark, folder, schema), folder, root, enqueue
    )


def load_dump(
    spark: SparkSession,
    folder: str,
    root: str,
    schema: StructType = VISITOR_CLICK_SCHEMA,
) -> Store:
    """Queue valid clicks from the dump files in ``folder`` that the store has not loaded yet.

    Invalid rows are quarantined with their defect. Unparseable lines also keep their raw text.
    """
    lines = (
        create_file_stream_reader(spark)
        .option("maxBytesPerTrigger", DUMP_BYTES_PER_BATCH)
        .text(folder)
    )
    reason = F.when(F.isnotnull("raw_line"), "unreadable").otherwise(defect())
    return _load_new_files(
        lines,
        folder,
        root,
        lambda store, batch: enqueue(store, parse_dump(batch, schema), reason),
    )


def _load_new_files(
    file_stream: DataFrame,
    folder: str,
    root: str,
    process_batch: Callable[[Store, DataFrame], None],
) -> Store:
    """Load unprocessed files. A stream's checkpoint tracks the files it has read, so each source folder gets its own."""
    spark = file_stream.sparkSession
    source_id = hashlib.sha256(Files(spark).qualified(folder).encode()).hexdigest()[:16]
    write_stream_to_store(
        file_stream, root, f"load-{source_id}", process_batch
    ).awaitTermination()
    return Store(spark, root)
