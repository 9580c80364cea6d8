"""Audits that detect inconsistencies caused by failed or overlapping runs."""

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfold.functions.counts import sum_clicks_where, has_grain
from clickfold.functions.periods import day_bucket
from clickfold.operators.batches import filter_processed
from clickfold.operators.clicks import countable
from clickfold.operators.joins import lookup
from clickfold.reports.links import with_finer_clicks
from clickfold.schemas import DAY, DIMENSIONS, YEAR

# Maximum number of id ranges sorted in one window partition during gap detection.
RANGES_PER_WINDOW = 1 << 17
# Number of id bins used to join clicks to runs. Each bin holds about 1/RUN_BINS of the runs.
RUN_BINS = 256


def audit_time_counts(time_counts: DataFrame) -> DataFrame:
    """Find months and years whose stored count is less than the sum of their days or months.

    A higher stored count is expected, because finer-grained rows expire first.
    """
    return with_finer_clicks(time_counts).filter("finer_clicks > stored_clicks")


def link_totals(time_counts: DataFrame, dimension_counts: DataFrame) -> DataFrame:
    """Sum each link's all-time clicks, with a ``year`` column for the yearly counters and one column per dimension."""
    time_rows = time_counts.select(
        "url_id", F.when(has_grain(YEAR), "year").alias("counter"), "clicks"
    )
    counts = time_rows.union(dimension_counts.select("url_id", "dimension", "clicks"))
    return counts.groupBy("url_id").agg(
        *(
            sum_clicks_where(F.col("counter") == c).alias(c)
            for c in ("year", *DIMENSIONS)
        )
    )


def audit_dimension_totals(
    time_counts: DataFrame, dimension_counts: DataFrame
) -> DataFrame:
    """Count ``unattributed`` clicks per link and dimension. A negative count indicates a corrupt counter."""
    totals = link_totals(time_counts, dimension_counts).withColumnRenamed(
        "year", "total_clicks"
    )
    unpivoted = totals.unpivot(
        ["url_id", "total_clicks"], list(DIMENSIONS), "dimension", "dimension_clicks"
    )
    return unpivoted.selectExpr(
        "url_id",
        "dimension",
        "total_clicks",
        "dimension_clicks",
        "total_clicks - dimension_clicks AS unattributed",
    )


def reconcile_archive(
    archive: DataFrame, queue: DataFrame, checkpoint: int, time_counts: DataFrame
) -> DataFrame:
    """Reconcile the daily counters with the processed raw clicks that are still retained.

    The ``status`` of each counter is 'missing', 'short', 'equal' or 'more'.
    """
    dedup_cols = ["click_id", "url_id", "clicked_at"]
    processed = (
        countable(archive)
        .select(dedup_cols)
        .union(countable(filter_processed(queue, checkpoint)).select(dedup_cols))
    )
    raw_clicks = processed.distinct().select(
        "url_id", day_bucket("clicked_at"), F.lit(None)
    )
    stored_counts = time_counts.filter(has_grain(DAY)).select(
        "url_id", "bucket", "clicks"
    )
    daily_counts = (
        stored_counts.union(raw_clicks)
        .groupBy("url_id", "bucket")
        .agg(
            F.count_if(F.isnull("clicks")).alias("raw_clicks"),
            F.sum("clicks").alias("stored_clicks"),
        )
    )
    status = (
        F.when(F.isnull("stored_clicks"), "missing")
        .when(F.col("stored_clicks") < F.col("raw_clicks"), "short")
        .when(F.col("stored_clicks") == F.col("raw_clicks"), "equal")
        .otherwise("more")
    )
    return daily_counts.filter("raw_clicks > 0").withColumn("status", status)


def clicks_per_run(
    archive: DataFrame, queue: DataFrame, run_log: DataFrame, admit_days: int = 30
) -> DataFrame:
    """Count the retained clicks first covered by each logged run, and how many were too late for a daily counter.

    A click is assigned to the smallest checkpoint at or above its id. This range join is rewritten as an equi-join
    by binning ids at checkpoint boundaries, so each click is compared only with the few runs in its bin.
    """
    quantiles = [(i + 1) / RUN_BINS for i in range(RUN_BINS)]
    upper_bounds = sorted(
        set(run_log.approxQuantile("last_click_id", quantiles, 0.1 / RUN_BINS))
    )
    runs = run_log.groupBy("last_click_id").agg(F.min("run_id").alias("run_id"))
    runs_by_bin = (
        _with_id_bin(runs, "last_click_id", upper_bounds)
        # Also add each run to the adjacent bin: binning uses floating point, so a very large id just above
        # a bin's upper bound can be rounded into that bin.
        .withColumn("bin", F.explode(F.array("bin", F.col("bin") + 1)))
        .groupBy("bin")
        .agg(
            F.array_sort(F.collect_list(F.struct("last_click_id", "run_id"))).alias(
                "runs"
            )
        )
    )
    dedup_cols = ["click_id", "clicked_at"]
    clicks = (
        archive.select(dedup_cols)
        .union(queue.select(dedup_cols))
        .filter("clicked_at IS NOT NULL")
        .distinct()
    )
    matched_run_id = F.get(
        F.filter("runs", lambda run: run["last_click_id"] >= F.col("click_id")), 0
    )["run_id"]
    daily_counts = (
        lookup(
            _with_id_bin(clicks, "click_id", upper_bounds),
            runs_by_bin,
            ["bin"],
            run_log.count(),
        )
        .groupBy(matched_run_id.alias("run_id"), day_bucket("clicked_at").alias("day"))
        .agg(
            F.count("*").alias("clicks"),
            F.min("clicked_at").alias("oldest"),
            F.max("clicked_at").alias("newest"),
        )
    )
    return (
        run_log.join(daily_counts, "run_id", "left")
        .groupBy("run_id", "run_at")
        .agg(
            F.sum(F.zeroifnull("clicks")).alias("clicks"),
            sum_clicks_where(
                F.datediff(day_bucket("run_at"), "day") > admit_days
            ).alias("too_late"),
            F.min("oldest").alias("oldest_click"),
            F.max("newest").alias("newest_click"),
        )
    )


def _with_id_bin(df: DataFrame, id_col: str, upper_bounds: list[float]) -> DataFrame:
    """Add a ``bin`` column with inclusive upper bounds. Ids are negated because Bucketizer includes lower bounds."""
    splits = [
        float("-inf"),
        *(-bound for bound in reversed(upper_bounds or [0.0])),
        float("inf"),
    ]
    negated = df.withColumn("_negated", -F.col(id_col).cast("double"))
    binned = Bucketizer(splits=splits, inputCol="_negated", outputCol="bin").transform(
        negated
    )
    return binned.select(*df.columns, F.col("bin").cast("int"))


def click_id_gaps(clicks: DataFrame, min_gap_size: int = 10_000) -> DataFrame:
    """Find gaps of at least ``min_gap_size`` missing ids between consecutive ids in ``clicks``.

    Such a gap cannot fit inside a block of ``min_gap_size`` ids, so each block is reduced to its min and max id.
    Adjacent blocks are then compared within progressively larger blocks, until one block covers all 64-bit ids.
    No window partition sorts more than ``RANGES_PER_WINDOW`` rows.
    """
    block = F.expr(
        f"(click_id - pmod(click_id, {min_gap_size}L)) DIV {min_gap_size}L AS block"
    )
    ranges = clicks.groupBy(block).agg(
        F.min("click_id").alias("lo"), F.max("click_id").alias("hi")
    )
    block_window = Window.partitionBy("block").orderBy("lo")
    gaps_by_level, block_size = [], min_gap_size
    while block_size < 1 << 63:
        ranges = ranges.withColumn("block", F.expr(f"block DIV {RANGES_PER_WINDOW}"))
        gaps_by_level.append(
            ranges.select(
                F.lag("hi").over(block_window).alias("before"),
                F.col("lo").alias("after"),
            )
        )
        ranges = ranges.groupBy("block").agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi")
        )
        block_size *= RANGES_PER_WINDOW
    gaps = reduce(DataFrame.union, gaps_by_level).selectExpr(
        "before + 1 AS first_missing",
        "after - 1 AS last_missing",
        "after - before - 1 AS missing_ids",
    )
    return gaps.filter(F.col("missing_ids") >= min_gap_size)
