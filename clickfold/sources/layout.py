"""Parquet partitioning, clustering and small-file compaction. All writers require a new output directory."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickfold.operators.batches import IdRange
from clickfold.schemas import COUNTER_KEYS
from clickfold.sources.files import Files

TARGET_FILE_BYTES = 256 << 20

# Partition columns of a store's counter, archive and queue tables, respectively.
LINK_BUCKET = "link_bucket"
WEEK_NUMBER = "week_number"
ID_BLOCK = "id_block"
# Default link bucket count for a new store. Large sites should use about one bucket per gigabyte of counters.
LINK_BUCKETS = 16
# Maximum block count and minimum ids per block for queued clicks. A purge splits only the block containing its
# upper bound, so draining a backlog rewrites each click a logarithmic number of times.
ID_BLOCKS, MIN_BLOCK_IDS = 32, 200_000

# Sort keys of the counter tables. The first column is also the partition column.
COUNTER_ORDERS = {
    "time_counts": ("grain", "bucket", "owner_id", "url_id"),
    "dimension_counts": ("dimension", "owner_id", "url_id", "value_id"),
}


def write_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write ``rows`` to ``folder`` as Parquet and return a DataFrame over the written files."""
    rows.write.options(**options).partitionBy(*partition_by).parquet(folder)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )


def link_bucket(num_buckets: int) -> Column:
    """Return the hash bucket of each row's ``url_id``."""
    return F.pmod(F.xxhash64(F.col("url_id").cast("long")), F.lit(num_buckets)).alias(
        LINK_BUCKET
    )


def add_partition_column(
    rows: DataFrame, table: str, num_buckets: int, ids: IdRange | None
) -> tuple[DataFrame, list[str]]:
    """Prepare ``rows`` for writing to a store's ``table`` and return them with the partition columns, if any."""
    if key_columns := COUNTER_KEYS.get(table):
        # Rebalancing splits a large bucket across tasks. Sorting lets filters on grain or owner skip Parquet pages.
        bucketed_df = rows.select("*", link_bucket(num_buckets)).hint(
            "rebalance", LINK_BUCKET
        )
        return bucketed_df.sortWithinPartitions(
            LINK_BUCKET, key_columns[1], "owner_id", "url_id"
        ), [LINK_BUCKET]
    if table == "click_archive":
        return rows.withColumn(WEEK_NUMBER, F.zeroifnull("archive_week")), [WEEK_NUMBER]
    if ids:
        block_size = max(MIN_BLOCK_IDS, (ids.hi - ids.lo) // ID_BLOCKS + 1)
        return rows.withColumn(
            ID_BLOCK, F.expr(f"(click_id - {ids.lo}L) DIV {block_size}L")
        ), [ID_BLOCK]
    return rows, []


def write_clustered_table(
    rows: DataFrame,
    folder: str,
    sort_by: Sequence[str],
    partition_by: Sequence[str] = (),
    bloom: Sequence[str] = (),
) -> DataFrame:
    """Write ``rows`` so filters can prune partitions (``partition_by``), files (``sort_by``) and row groups (``bloom``).

    Rows are range-partitioned on the full sort key, so a skewed value in its first column is spread across tasks.
    """
    bloom_options = {
        f"parquet.bloom.filter.enabled#{column}": "true" for column in bloom
    }
    sorted_df = rows.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    return write_table(
        sorted_df,
        folder,
        partition_by,
        **bloom_options,
        **{"parquet.bloom.filter.adaptive.enabled": "true"},
    )


def cluster_counter_table(rows: DataFrame, table: str, folder: str) -> DataFrame:
    """Write a counter table clustered for lookups by grain or dimension, date, owner and link."""
    sort_columns = COUNTER_ORDERS[table]
    return write_clustered_table(
        rows,
        folder,
        sort_by=sort_columns,
        partition_by=sort_columns[:1],
        bloom=("owner_id", "url_id"),
    )


def pack(
    rows: DataFrame, size_bytes: int, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Coalesce a scan's partitions, without a shuffle, so each produces a file of about ``target_bytes``."""
    return rows.coalesce(max(1, math.ceil(size_bytes / target_bytes)))


def compact_table(
    spark: SparkSession,
    source: str,
    target: str,
    schema: StructType,
    partition: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the small files in ``source`` into larger files in ``target``, preserving the ``partition`` layout.

    ``source`` is not modified, so it stays readable during compaction.
    """
    fs = Files(spark)
    reader = spark.read.schema(schema).option("basePath", source)
    partition_paths = fs.matching(f"{source}/{partition}=*") if partition else []
    partition_dfs = (
        pack(reader.parquet(path), fs.size(path), target_bytes)
        for path in partition_paths or [source]
    )
    compacted_df = reduce(DataFrame.unionByName, partition_dfs).select(*schema.names)
    return write_table(compacted_df, target, [partition] if partition else [])
