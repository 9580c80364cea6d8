"""Reports that require raw clicks and must run before compaction purges them."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfold.functions.counts import (
    click_and_link_counts,
    sum_clicks_where,
    has_grain,
)
from clickfold.functions.periods import (
    MICROS_PER_DAY,
    day_bucket,
    epoch_micros,
    month_bucket,
    month_index,
)
from clickfold.functions.text import (
    dimension_text,
    length_limit,
    match_key,
    untruncated_text,
)
from clickfold.operators import dictionaries
from clickfold.operators.joins import MAX_HOT_KEYS, lookup, weighted_row_count
from clickfold.operators.ordering import top_k_per_group
from clickfold.operators.rollups import time_rollup
from clickfold.runtime import checkpointed, stage_to_parquet
from clickfold.schemas import DIMENSIONS, LABEL_DIMENSIONS, YEAR
from clickfold.settings import DEFAULT_RETENTION, Retention

# A link is pre-filtered before sampling if its click count exceeds this multiple of the sample size.
BUSY_FACTOR = 100


def profile_raw_clicks(clicks: DataFrame) -> DataFrame:
    """Profile each dimension: null, blank and overlong values, distinct spellings and resulting dictionary entries."""
    raw_values = clicks.select(
        *(untruncated_text(name).alias(name) for name in DIMENSIONS)
    )
    unpivoted = raw_values.unpivot(
        [], list(DIMENSIONS), "dimension", "text"
    ).withColumn("clicks", F.lit(1))
    # Add a zero-click row per dimension so that every dimension appears even when the input is empty.
    placeholders = clicks.sparkSession.range(1).select(
        F.explode(F.lit(list(DIMENSIONS))), F.lit(None), F.lit(0)
    )
    spellings = (
        unpivoted.union(placeholders)
        .groupBy("dimension", "text")
        .agg(F.sum("clicks").alias("clicks"))
    )

    max_length = length_limit("dimension")
    return spellings.groupBy("dimension").agg(
        sum_clicks_where(F.isnull("text")).alias("null_rows"),
        sum_clicks_where(F.rtrim("text") == "").alias("empty_rows"),
        sum_clicks_where(F.length("text") > max_length).alias("overlong_rows"),
        F.max(F.zeroifnull(F.length("text"))).alias("longest"),
        F.count("text").alias("spellings"),
        F.count_distinct(match_key(F.left("text", max_length))).alias("entries"),
    )


def spelling_variants(clicks: DataFrame) -> DataFrame:
    """Return raw spellings that share a dictionary ``value``, with click counts per spelling and per value."""
    value_counts = (
        dictionaries.spellings(clicks)
        .groupBy("dimension", "value")
        .agg(F.sum("clicks").alias("clicks"))
    )
    spellings = checkpointed(
        dictionaries.with_match_key(value_counts).withColumnRenamed("value", "spelling")
    )
    variant_groups = (
        spellings.groupBy(*dictionaries.VALUE_KEY)
        .agg(
            F.min(F.rtrim("spelling")).alias("value"),
            F.sum("clicks").alias("group_clicks"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    variants = lookup(spellings, variant_groups, dictionaries.VALUE_KEY).filter(
        "value IS NOT NULL"
    )
    return variants.select("dimension", "spelling", "value", "clicks", "group_clicks")


def compaction_ratio(clicks: DataFrame, as_of: date) -> DataFrame:
    """Return each link's ratio of countable ``clicks`` to the counter rows a backfill on ``as_of`` would produce."""
    time_rows = time_rollup(clicks, as_of).select("url_id", "grain", "clicks")
    dimension_rows = dictionaries.clicks_by_key(
        dictionaries.count_spellings_by_link(clicks)
    ).selectExpr("url_id", "NULL", "0L")
    row_counts = (
        time_rows.union(dimension_rows)
        .groupBy("url_id")
        .agg(
            sum_clicks_where(has_grain(YEAR)).alias("raw_rows"),
            F.count("grain").alias("time_rows"),
            F.count_if(F.isnull("grain")).alias("dimension_rows"),
        )
    )
    return row_counts.selectExpr(
        "*", "raw_rows / (time_rows + dimension_rows) AS ratio"
    )


def link_cohorts(clicks: DataFrame) -> DataFrame:
    """Group links into cohorts by month of first click and count the active links at each age in months."""
    monthly = clicks.groupBy("url_id", month_bucket("clicked_at").alias("month")).agg(
        F.count("*").alias("clicks")
    )
    with_cohort = monthly.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("url_id"))
    )
    age = (month_index("month") - month_index("cohort")).alias("age_months")
    counts = with_cohort.groupBy("cohort", age).agg(
        F.count("*").alias("links"), F.sum("clicks").alias("clicks")
    )
    # Every link in a cohort is active at age 0, so the maximum count is the cohort size.
    return counts.withColumn(
        "active_share",
        F.col("links") / F.max("links").over(Window.partitionBy("cohort")),
    )


def late_clicks(
    clicks: DataFrame, arrivals: DataFrame, retention: Retention = DEFAULT_RETENTION
) -> DataFrame:
    """Count, per arrival month, the clicks that arrived after the daily counters' admission or retention window.

    A click's arrival time is its earliest entry in ``arrivals`` (click_id, arrived_at). Clicks with no entry are
    counted under a null month, with a null delay.
    """
    event_dates = clicks.select("click_id", day_bucket("clicked_at").alias("day"))
    arrival_dates = arrivals.select(
        "click_id", day_bucket("arrived_at").alias("arrival")
    )
    by_click = event_dates.unionByName(arrival_dates, allowMissingColumns=True).groupBy(
        "click_id"
    )
    click_dates = by_click.agg(
        F.min("day").alias("day"), F.min("arrival").alias("arrival")
    ).filter("day IS NOT NULL")

    delay = F.datediff("arrival", "day")
    return click_dates.groupBy(month_bucket("arrival").alias("bucket")).agg(
        F.count("*").alias("clicks"),
        F.count_if(delay > retention.admit_days).alias("past_admission"),
        F.count_if(delay > retention.keep_days).alias("past_retention"),
        F.max(delay).alias("longest_delay_days"),
    )


def dimension_crosstab(clicks: DataFrame) -> DataFrame:
    """Count clicks and links over a cube of browser, os and country. Null dimension values mark subtotals."""
    complete_clicks = clicks.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in LABEL_DIMENSIONS)
    )
    # Pre-aggregate so the clicks are scanned once and only one row per link and combination is normalized and cubed.
    counts = complete_clicks.groupBy("url_id", *LABEL_DIMENSIONS).agg(
        F.count("*").alias("clicks")
    )
    per_link = stage_to_parquet(
        counts.withColumns({name: dimension_text(name) for name in LABEL_DIMENSIONS})
    )
    keys = {f"{name}_key": match_key(name) for name in LABEL_DIMENSIONS}
    cube = per_link.withColumns(keys).cube(*keys).agg(*click_and_link_counts())

    values = checkpointed(dictionaries.distinct_values(per_link, LABEL_DIMENSIONS))
    value_row_count = values.agg(weighted_row_count(values)).first()[0]
    for name, key in zip(LABEL_DIMENSIONS, keys):
        labels = values.filter(F.col("dimension") == name).selectExpr(
            f"match_key AS {key}", f"value AS {name}"
        )
        cube = lookup(cube, labels, [key], value_row_count)
    return cube.select(*LABEL_DIMENSIONS, "clicks", "links")


def net_clicks(clicks: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """Count monthly clicks per link, with and without repeats within ``gap_seconds`` of the visitor's previous click.

    To avoid sorting each visitor's clicks, time is split into tumbling windows the length of the gap. Every click
    after the first in a window is a repeat. The first is a repeat only if it is within the gap of the last click
    in the previous window.
    """
    gap_micros = gap_seconds * 1_000_000
    if gap_micros <= 0 or MICROS_PER_DAY % gap_micros:
        raise ValueError("the gap must divide a day, so that no cell spans two months")
    events = clicks.select("url_id", "visitor", epoch_micros("clicked_at").alias("at"))
    # Assign each click to its own window and, as a possible predecessor, to the next one.
    exploded = events.withColumn("own", F.explode(F.lit([True, False])))
    windows = exploded.groupBy(
        "url_id",
        "visitor",
        F.expr(f"at - pmod(at, {gap_micros}L) + if(own, 0, {gap_micros}L) AS start"),
    ).agg(
        F.expr("count_if(own) AS clicks"),
        F.expr(
            f"min(if(own, at, NULL)) - max(if(own, NULL, at)) <= {gap_micros}L AS continued"
        ),
    )
    day = F.date_from_unix_date(
        F.expr(f"int((start - pmod(start, {MICROS_PER_DAY}L)) DIV {MICROS_PER_DAY}L)")
    )
    by_month = windows.filter("clicks > 0").groupBy(
        "url_id", month_bucket(day).alias("bucket")
    )
    net_count = (
        F.when(F.isnull("visitor"), F.col("clicks"))
        .when(F.col("continued"), 0)
        .otherwise(1)
    )
    return by_month.agg(
        F.sum("clicks").alias("clicks"), F.sum(net_count).alias("net_clicks")
    )


def sample_raw_clicks(clicks: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` clicks per link, each with a ``weight``: the number of clicks it represents.

    The clicks with the smallest hash of seed and id are selected, so the sample is the same regardless of row
    order or task retries, and when samples of parts of a table are combined and resampled.

    Hot links have clicks in every file, and even ``size`` rows per file would overload the task that ranks them.
    Their clicks are therefore pre-filtered with a hash cutoff that no sampled click can exceed.
    """
    sample_hash = F.xxhash64(F.lit(seed), "click_id")
    totals = checkpointed(clicks.groupBy("url_id").agg(F.count("*").alias("total")))
    hot_links = (
        totals.filter(F.col("total") > BUSY_FACTOR * size)
        .orderBy(F.desc("total"))
        .limit(MAX_HOT_KEYS)
    )
    cutoffs = compute_sampling_cutoffs(
        clicks.join(F.broadcast(hot_links), "url_id", "left_semi"), sample_hash, size
    )
    candidates = clicks.join(F.broadcast(cutoffs), "url_id", "left").filter(
        sample_hash <= F.coalesce("cutoff", sample_hash)
    )
    sampled = top_k_per_group(
        candidates, ["url_id"], [sample_hash, "click_id"], size
    ).join(totals, "url_id")
    return sampled.select(
        *clicks.columns,
        (F.col("total") / F.least("total", F.lit(size))).alias("weight"),
    )


def compute_sampling_cutoffs(
    clicks: DataFrame, sample_hash: Column, size: int
) -> DataFrame:
    """Compute, without sorting, an inclusive upper bound (``cutoff``) on each link's ``size`` smallest hashes.

    Clicks are hashed into ``size`` buckets. If no bucket is empty, the largest per-bucket minimum has at least
    ``size`` clicks at or below it, and about ``size * log(size)`` on average. Otherwise the cutoff is null.
    """
    bucket_minimums = clicks.groupBy("url_id", F.pmod(sample_hash, size)).agg(
        F.min(sample_hash).alias("least")
    )
    return bucket_minimums.groupBy("url_id").agg(
        F.when(F.count("*") == size, F.max("least")).alias("cutoff")
    )
