"""Reports for link owners. Rows are pre-aggregated before the shuffle by owner, so large owners do not cause skew."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfold.functions.counts import (
    click_and_link_counts,
    sum_clicks_where,
    has_grain,
    in_last_days,
)
from clickfold.functions.periods import month_index
from clickfold.operators.joins import lookup, weighted_row_count
from clickfold.runtime import checkpointed
from clickfold.schemas import MONTH, YEAR


def owner_dashboard(
    links: DataFrame,
    time_counts: DataFrame,
    now: datetime,
    last_day: date,
    days: int = 30,
) -> DataFrame:
    """Return each current owner's link counts, total and recent clicks, and most clicked link.

    Recent clicks are those in the ``days`` days ending on ``last_day``.
    """
    is_recent = in_last_days(last_day, days)
    per_link = (
        time_counts.filter(has_grain(YEAR) | is_recent)
        .groupBy("url_id")
        .agg(
            F.sum(F.when(has_grain(YEAR), F.col("clicks"))).alias("total"),
            sum_clicks_where(is_recent).alias("recent"),
        )
    )
    rank_key = F.when(
        F.isnotnull("total"), F.struct((-F.col("total")).alias("behind"), "url_id")
    )
    return (
        links.filter("owner_id IS NOT NULL")
        .join(per_link, "url_id", "left")
        .groupBy("owner_id")
        .agg(
            F.count("*").alias("links"),
            F.count_if(F.isnull("total")).alias("unclicked"),
            F.count_if(
                F.col("expires_at") <= F.lit(now.isoformat()).cast("timestamp_ntz")
            ).alias("expired"),
            F.sum(F.zeroifnull("total")).alias("total_clicks"),
            F.sum(F.zeroifnull("recent")).alias("recent_clicks"),
            F.min(rank_key)["url_id"].alias("best_url_id"),
        )
    )


def owner_monthly_growth(time_counts: DataFrame) -> DataFrame:
    """Compare each owner's monthly clicks with the previous calendar month and the same month a year earlier."""
    monthly_counts = (
        time_counts.filter(has_grain(MONTH))
        .groupBy("owner_id", "bucket")
        .agg(*click_and_link_counts())
    )
    month_window = Window.partitionBy("owner_id").orderBy(month_index("bucket"))

    def lag_clicks(months_back: int) -> Column:
        return F.coalesce(
            F.sum("clicks").over(month_window.rangeBetween(-months_back, -months_back)),
            F.lit(0),
        )

    with_lags = monthly_counts.withColumns(
        {"previous_month": lag_clicks(1), "previous_year": lag_clicks(12)}
    )
    return with_lags.withColumn("yearly_ratio", F.try_divide("clicks", "previous_year"))


def owner_country_shares(
    dimension_counts: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return each country's ``share`` of an owner's clicks and its ``lift`` over the country's site-wide share."""
    country_counts = dimension_counts.filter("dimension = 'country'")
    site_counts = checkpointed(
        country_counts.groupBy("value_id")
        .agg(F.sum("clicks").alias("site_clicks"))
        .join(countries, "value_id", "left")
    )
    site_row_count, site_total = site_counts.agg(
        weighted_row_count(site_counts), F.sum("site_clicks")
    ).first()

    owner_counts = country_counts.groupBy("owner_id", "value_id").agg(
        F.sum("clicks").alias("clicks")
    )
    shares = owner_counts.withColumn(
        "share", F.col("clicks") / F.sum("clicks").over(Window.partitionBy("owner_id"))
    )
    lift = F.col("share") / (F.col("site_clicks") / F.lit(site_total))
    return lookup(shares, site_counts, ["value_id"], site_row_count).select(
        "owner_id",
        "value_id",
        F.col("value").alias("country"),
        "clicks",
        "share",
        lift.alias("lift"),
    )
