"""Prefix matching implemented as a sort-merge range join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfold.runtime import stage_to_parquet

# Change in stack depth for each event type. Events with equal keys are processed in this order.
OPEN, PROBE, CLOSE = 1, 0, -1
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
MAX_KEY_SENTINEL = b"\xff"


def join_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each row of ``probes`` (key, row) to all ``prefixes`` (key, value) that its key starts with.

    Returns (row, stack), where ``stack`` holds the matching values, shortest prefix first. Keys must be non-null
    strings, and prefixes must be unique.

    The keys that start with a prefix form an interval, and any two such intervals are nested or disjoint. A sweep line
    visits probes and interval endpoints in key order, pushing at each start and popping at each end, so the stack at
    each probe holds its prefixes. Neither side is broadcast, and skewed probe keys are spread across several tasks.
    """
    key = F.col("key").cast("binary")
    bounds = F.array(
        F.struct(key.alias("key"), F.lit(OPEN).alias("step")),
        F.struct(
            F.concat(key, F.lit(MAX_KEY_SENTINEL)).alias("key"),
            F.lit(CLOSE).alias("step"),
        ),
    )
    events = prefixes.select(
        key.alias("prefix"), "value", F.inline(bounds)
    ).unionByName(
        probes.select(key.alias("key"), F.lit(PROBE).alias("step"), "row"),
        allowMissingColumns=True,
    )
    sort_keys = ["key", F.desc("step")]
    # Range boundaries come from sampling, so materialise the partition ids to keep them consistent downstream.
    events = stage_to_parquet(
        events.repartitionByRange(*sort_keys, F.xxhash64("row")).withColumn(
            "range", F.spark_partition_id()
        )
    )
    events = events.unionByName(
        _replicate_open_intervals(events), allowMissingColumns=True
    )

    window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depth = F.sum("step").over(window).cast("int")
    max_depth = (
        events.filter(F.col("step") != PROBE)
        .select(depth.alias("depth"))
        .agg(F.max("depth"))
        .first()[0]
        or 1
    )

    # Each level of the stack holds the interval that was last opened at that depth.
    pushed_values = (
        F.expr(f"if(step = {OPEN} AND depth = {level + 1}, value, NULL)")
        for level in range(max_depth)
    )
    levels = F.array(
        *(F.last(value, ignorenulls=True).over(window) for value in pushed_values)
    )
    stacks_df = events.withColumn("depth", depth).withColumn(
        "stack", F.slice(levels, 1, F.col("depth"))
    )
    return stacks_df.filter(F.col("step") == PROBE).select("row", "stack")


def _replicate_open_intervals(events: DataFrame) -> DataFrame:
    """Copy each interval's OPEN event into every later partition it spans, so partitions can be swept independently."""
    endpoints_df = events.filter(F.col("step") != PROBE)
    spans_df = endpoints_df.groupBy("prefix", "value").agg(
        F.min("range").alias("first"), F.max("range").alias("last")
    )
    later_ranges = F.explode(F.sequence(F.col("first") + 1, "last")).alias("range")
    return spans_df.filter("last > first").select(
        F.col("prefix").alias("key"), F.lit(OPEN).alias("step"), "value", later_ranges
    )
