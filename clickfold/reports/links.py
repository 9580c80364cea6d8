"""Per-link reports built from the counter tables. Counter rows with duplicate keys are summed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfold.functions.counts import sum_clicks_where, has_grain, in_last_days
from clickfold.functions.periods import day_bucket, month_bucket, year_bucket
from clickfold.operators.dictionaries import decode
from clickfold.operators.joins import lookup
from clickfold.operators.ordering import number_rows, top_k_per_group_with_total
from clickfold.operators.rollups import sum_counts
from clickfold.schemas import DAY, DIMENSION_KEY, DIMENSIONS, MONTH, TIME_KEY, YEAR


def link_stats_page(
    time_counts: DataFrame,
    dimension_counts: DataFrame,
    dictionary: DataFrame,
    month: date,
) -> DataFrame:
    """Return each link's all-time clicks, clicks in the month starting on ``month``, and top value per dimension.

    Ties are broken by the lowest id. Ids with no dictionary value are excluded from the ranking.
    """
    decoded = decode(sum_counts(dimension_counts, DIMENSION_KEY), dictionary)
    sort_key = F.struct((-F.col("clicks")).alias("behind"), "value_id", "value")
    candidates = decoded.select(
        "url_id", "dimension", F.when(F.isnotnull("value"), sort_key).alias("standing")
    )
    top_values = candidates.groupBy("url_id").agg(
        *(
            F.min(F.when(F.col("dimension") == d, F.col("standing")))["value"].alias(
                f"top_{d}"
            )
            for d in DIMENSIONS
        )
    )
    totals = time_counts.groupBy("url_id").agg(
        sum_clicks_where(has_grain(YEAR)).alias("total_clicks"),
        sum_clicks_where(has_grain(MONTH) & (F.col("bucket") == month)).alias(
            "month_clicks"
        ),
    )
    return totals.join(top_values, "url_id", "full").fillna(
        0, ["total_clicks", "month_clicks"]
    )


def live_link_totals(
    time_counts: DataFrame, pending: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Sum each link's stored and ``pending`` clicks, all-time and for the last ``days`` days, without needing a run."""
    stored_counts = time_counts.select(
        *TIME_KEY, "clicks", F.lit(False).alias("pending")
    )
    pending_counts = pending.select(
        "url_id", F.lit(DAY), day_bucket("clicked_at"), F.lit(1), F.lit(True)
    )
    return (
        stored_counts.union(pending_counts)
        .groupBy("url_id")
        .agg(
            sum_clicks_where(has_grain(YEAR)).alias("stored_clicks"),
            sum_clicks_where(F.col("pending")).alias("pending_clicks"),
            sum_clicks_where(has_grain(YEAR) | F.col("pending")).alias("total_clicks"),
            sum_clicks_where(in_last_days(as_of, days)).alias("recent_clicks"),
        )
    )


def link_daily_chart(
    time_counts: DataFrame, last_day: date, days: int = 30
) -> DataFrame:
    """Return a zero-filled daily series with a running total for every link clicked in the last ``days`` days."""
    first_day = F.lit(last_day - timedelta(days=days - 1))
    recent_counts = time_counts.filter(in_last_days(last_day, days)).withColumn(
        "day", F.datediff("bucket", first_day)
    )
    daily_clicks = F.array(
        *(F.expr(f"sum(if(day = {day}, clicks, 0))") for day in range(days))
    )
    series = recent_counts.groupBy("url_id").agg(daily_clicks.alias("daily"))
    chart = series.select("url_id", F.posexplode("daily").alias("day", "clicks"))
    running_window = (
        Window.partitionBy("url_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bucket = F.date_add(first_day, "day")
    running_total = F.sum("clicks").over(running_window)
    return chart.select(
        "url_id",
        bucket.alias("bucket"),
        "clicks",
        running_total.alias("running_clicks"),
    )


def with_finer_clicks(time_counts: DataFrame) -> DataFrame:
    """Compute each period's ``stored_clicks`` and ``finer_clicks`` (the sum of its days or months) in one shuffle."""
    parent_bucket = F.when(has_grain(DAY), month_bucket("bucket")).otherwise(
        year_bucket("bucket")
    )
    stored_counts = time_counts.select(
        *TIME_KEY, F.col("clicks").alias("stored"), F.lit(0).alias("finer")
    )
    finer_counts = time_counts.filter(~has_grain(YEAR)).select(
        "url_id", F.col("grain") + 1, parent_bucket, F.lit(0), "clicks"
    )
    by_period = stored_counts.union(finer_counts).groupBy(*TIME_KEY)
    return by_period.agg(
        F.sum("stored").alias("stored_clicks"), F.sum("finer").alias("finer_clicks")
    )


def link_timeline(time_counts: DataFrame) -> DataFrame:
    """Return each link's history, with each period excluding the clicks already counted at the next finer grain."""
    periods = with_finer_clicks(time_counts)
    return periods.selectExpr(
        *TIME_KEY, "stored_clicks - finer_clicks AS clicks"
    ).filter("clicks > 0")


def trending_links(time_counts: DataFrame, last_day: date, days: int = 31) -> DataFrame:
    """Rank links by their click gain in the last ``days`` days compared with the previous period of equal length."""
    is_recent = in_last_days(last_day, days)
    gains = (
        time_counts.filter(in_last_days(last_day, 2 * days))
        .groupBy("url_id")
        .agg(
            sum_clicks_where(is_recent).alias("recent"),
            sum_clicks_where(~is_recent).alias("earlier"),
        )
        .selectExpr(
            "*", "recent - earlier AS gain", "try_divide(recent, earlier) AS ratio"
        )
    )
    return number_rows(gains, [F.desc("gain"), "url_id"])


def link_referrers(dimension_counts: DataFrame) -> DataFrame:
    """Sum clicks per link and referrer id."""
    referrer_counts = dimension_counts.filter("dimension = 'referrer'")
    return referrer_counts.groupBy("url_id", "value_id").agg(
        F.sum("clicks").alias("clicks")
    )


def link_top_referrers(
    dimension_counts: DataFrame, referrer_dictionary: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return each link's ``top_k`` referrers, plus one row that aggregates all other referrers."""
    order_by = [F.desc("clicks"), "value_id"]
    # Keep one extra row for the "other" referrers; its count is the link's total minus the top-k sum.
    ranked = top_k_per_group_with_total(
        link_referrers(dimension_counts),
        ["url_id"],
        order_by,
        top_k + 1,
        F.sum("clicks"),
    )
    is_top_k = F.col("place") <= top_k
    other_clicks = F.col("total") - sum_clicks_where(is_top_k).over(
        Window.partitionBy("url_id")
    )
    top_with_other = ranked.withColumns(
        {
            "value_id": F.when(is_top_k, F.col("value_id")),
            "clicks": F.when(is_top_k, F.col("clicks")).otherwise(other_clicks),
        }
    )
    return lookup(top_with_other, referrer_dictionary, ["value_id"]).selectExpr(
        "url_id",
        "place",
        "value_id",
        "value AS origin",
        "clicks",
        "clicks / total AS share",
    )
