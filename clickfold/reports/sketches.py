"""Approximate reports from mergeable sketches of bounded size."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.functions.periods import day_bucket, month_bucket, year_bucket
from clickfold.functions.text import normalized_origin
from clickfold.operators.rollups import sum_counts
from clickfold.schemas import MONTH, TIME_KEY, YEAR

# HyperLogLog precision (log2 of the register count), giving standard errors of 1.6% and 0.8%.
VISITOR_PRECISION = 12
LINK_PRECISION = 14
# Frequency sketches are first merged into this many groups, so that no task receives a sketch from every partition.
SKETCH_GROUPS = 256
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _estimate_distinct_count(sketch: Column | str, row_count: Column | str) -> Column:
    """Return the HyperLogLog estimate, capped at ``row_count``, which a distinct count cannot exceed."""
    return F.least(F.hll_sketch_estimate(sketch), row_count)


def visitor_sketches(clicks: DataFrame) -> DataFrame:
    """Build a visitor ``sketch`` (a few kilobytes at most) and a ``clicks`` count per link and month."""
    # Hash the visitor token first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("visitor"), VISITOR_PRECISION)
    by_month = clicks.filter("visitor IS NOT NULL").groupBy(
        "url_id", month_bucket("clicked_at").alias("bucket")
    )
    return by_month.agg(F.count("*").alias("clicks"), sketch.alias("sketch"))


def unique_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate visitors per link by month and year. ``sketches`` may hold several rows per month, from several runs."""
    periods = F.array(
        F.struct(F.lit(MONTH).alias("grain"), F.col("bucket")),
        F.struct(F.lit(YEAR).alias("grain"), year_bucket("bucket").alias("bucket")),
    )
    by_period = sketches.select(
        "url_id", F.inline(periods), "clicks", "sketch"
    ).groupBy(*TIME_KEY)
    visitors = _estimate_distinct_count(F.hll_union_agg("sketch"), F.sum("clicks"))
    return by_period.agg(F.sum("clicks").alias("clicks"), visitors.alias("visitors"))


def active_links(clicks: DataFrame, days: int = 30) -> DataFrame:
    """For each day with clicks, return exact clicks and approximate distinct links over the trailing ``days`` days."""
    daily = clicks.groupBy(day_bucket("clicked_at").alias("day")).agg(
        F.count("*").alias("clicks"),
        F.hll_sketch_agg("url_id", LINK_PRECISION).alias("sketch"),
    )
    exploded = daily.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    windows = exploded.groupBy(F.date_add("day", "ahead").alias("bucket")).agg(
        F.sum("clicks").alias("clicks"),
        F.hll_union_agg("sketch").alias("sketch"),
        F.min("ahead").alias("idle_days"),
    )
    return windows.filter("idle_days = 0").select(
        "bucket", "clicks", _estimate_distinct_count("sketch", "clicks").alias("links")
    )


def heavy_referrers(
    clicks: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find in one pass every origin with at least ``share`` of the referred clicks, and none below ``share - error``.

    The estimated ``clicks`` is off by less than ``error / 2`` times the total referred clicks: a frequent-items
    sketch that tracks m items has an error of at most 3.5/m of its input rows, regardless of their order. Origins
    are lowercased and stripped of accents.
    """
    max_items_tracked = math.ceil(8 / error)
    cutoff = share - error / 2
    origins = clicks.filter("referrer IS NOT NULL").select(
        normalized_origin().alias("origin"),
        (F.spark_partition_id() % SKETCH_GROUPS).alias("group"),
    )
    partial_sketches = origins.groupBy("group").agg(
        F.expr(f"approx_top_k_accumulate(origin, {max_items_tracked})").alias("sketch"),
        F.count("*").alias("total"),
    )
    # Group by a constant: a global aggregate would also combine sketches of empty partitions, which Spark cannot do.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(1 / (share - error))})")
    candidates = merged.select("total", F.inline(top_k).alias("origin", "clicks"))
    return candidates.filter(F.col("clicks") >= F.col("total") * cutoff).drop("total")


def link_click_quantiles(
    time_counts: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of clicks per link in each stored period, with a relative rank error of ``1 / accuracy``."""
    estimates = F.percentile_approx("clicks", list(quantiles.values()), accuracy)
    by_period = sum_counts(time_counts, TIME_KEY).groupBy("grain", "bucket")
    return by_period.agg(
        F.count("*").alias("links"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )
