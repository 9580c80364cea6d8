"""Site-wide reports for the admin panel, computed from the counter tables instead of raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.functions.counts import (
    click_and_link_counts,
    sum_clicks_where,
    has_grain,
)
from clickfold.functions.text import origin_host
from clickfold.operators.dictionaries import ENTRY_COLUMNS, ENTRY_KEY
from clickfold.operators.joins import lookup
from clickfold.operators.ordering import with_running_totals, top_k_per_group_with_total
from clickfold.operators.rollups import sum_counts
from clickfold.schemas import DAY, TIME_KEY, YEAR


def site_daily_series(time_counts: DataFrame) -> DataFrame:
    """Return clicks, active links and a 7-day moving average of clicks for every day in the stored date range."""
    daily_counts = time_counts.filter(has_grain(DAY))
    date_spine = daily_counts.agg(
        F.sequence(F.min("bucket"), F.max("bucket")).alias("days")
    ).select(F.posexplode("days").alias("days_before", "bucket"))
    # Explode each day into the seven sliding windows that contain it, to avoid a window function over the whole series.
    exploded = (
        daily_counts.groupBy("bucket")
        .agg(*click_and_link_counts())
        .withColumn("ahead", F.explode(F.lit(list(range(7)))))
    )
    is_same_day = F.col("ahead") == 0
    daily_totals = exploded.groupBy(F.date_add("bucket", "ahead").alias("bucket")).agg(
        sum_clicks_where(is_same_day).alias("clicks"),
        F.max(F.when(is_same_day, F.col("links"))).alias("links"),
        F.sum("clicks").alias("week_clicks"),
    )
    series = date_spine.join(daily_totals, "bucket", "left").fillna(0)
    return series.selectExpr(
        "bucket",
        "clicks",
        "links",
        "week_clicks / least(days_before + 1, 7) AS week_mean",
    )


def site_dimension_shares(
    dimension_counts: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Rank all values of each dimension by clicks, with their share of the dimension's total."""
    totals = (
        dimension_counts.groupBy(*ENTRY_KEY)
        .agg(*click_and_link_counts())
        .join(dictionary, list(ENTRY_KEY), "left")
    )
    ranked = with_running_totals(
        totals, [F.desc("clicks"), "value_id"], F.col("clicks"), within=["dimension"]
    )
    return ranked.selectExpr(
        *ENTRY_COLUMNS, "clicks", "links", "clicks / total AS share", "place"
    )


def top_links_by_period(time_counts: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` most clicked links of each stored day, month and year, with their share of its clicks."""
    counts = sum_counts(time_counts, TIME_KEY)
    order_by = [F.desc("clicks"), "url_id"]
    top_links = top_k_per_group_with_total(
        counts, ["grain", "bucket"], order_by, top, F.sum("clicks")
    )
    return top_links.selectExpr(
        "grain",
        "bucket",
        "place",
        "url_id",
        "owner_id",
        "clicks",
        "clicks / total AS share",
    )


def referrer_hosts(dimension_counts: DataFrame, referrers: DataFrame) -> DataFrame:
    """Aggregate traffic by referring host, merging origins that differ only in scheme, port or 'www.'."""
    hosts = referrers.select("value_id", origin_host("value").alias("host"))
    with_host = lookup(
        dimension_counts.filter("dimension = 'referrer'"), hosts, ["value_id"]
    ).filter("host IS NOT NULL")
    click_count, link_count = click_and_link_counts()
    return with_host.groupBy("host").agg(
        F.count_distinct("value_id").alias("origins"), link_count, click_count
    )


def traffic_concentration(time_counts: DataFrame) -> DataFrame:
    """Rank all links by descending clicks, with the cumulative share of site-wide clicks."""
    totals = (
        time_counts.filter(has_grain(YEAR))
        .groupBy("url_id")
        .agg(F.sum("clicks").alias("clicks"))
    )
    ranked = with_running_totals(totals, [F.desc("clicks"), "url_id"], F.col("clicks"))
    return ranked.selectExpr(
        "url_id", "clicks", "place", "running_total / total AS running_share"
    )
