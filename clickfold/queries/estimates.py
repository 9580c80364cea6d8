"""Sketch, sampling and model queries. They have no exact SQL equivalent, so they are tested for accuracy instead."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from clickfold.models import audiences, bots, forecast
from clickfold.operators.clicks import countable
from clickfold.queries.inputs import LAST_DAY, read_valid_history, read
from clickfold.reports import raw, sketches
from clickfold.runtime import new_scratch_folder
from clickfold.sources.layout import write_table
from clickfold.sources.store import open_tables


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per link by month and year, from persisted monthly sketches that outlive raw clicks."""
    monthly_sketches = sketches.visitor_sketches(read_valid_history(spark, data_dir))
    return sketches.unique_visitors(
        write_table(monthly_sketches, new_scratch_folder(spark, "visitor_sketches"))
    )


def approx_active_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct links clicked in the trailing 30-day window ending on each day."""
    return sketches.active_links(read_valid_history(spark, data_dir))


def approx_heavy_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the referrers with at least 0.5% of referred clicks (heavy hitters), using bounded memory."""
    return sketches.heavy_referrers(read(spark, data_dir, "click_history"))


def approx_link_click_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of clicks per link for each stored period."""
    return sketches.link_click_quantiles(read(spark, data_dir, "time_counts"))


def sample_raw_clicks(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Write and return a weighted sample of each link's raw clicks, for analyses that the counters cannot support."""
    clicks = countable(open_tables(spark, data_dir).read_whole("click_history"))
    return write_table(
        raw.sample_raw_clicks(clicks, size, seed),
        new_scratch_folder(spark, "click_sample"),
    )


def forecast_link_clicks(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Forecast each link's clicks in the last stored week from earlier weeks, alongside the actual counts."""
    return forecast.forecast_link_clicks(
        read(spark, data_dir, "time_counts"), last_day - timedelta(days=7)
    )


def predict_dormant_links(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Predict from earlier weeks which active links get no clicks in the last two stored weeks, alongside actuals."""
    return forecast.predict_dormant_links(
        read(spark, data_dir, "time_counts"), last_day - timedelta(days=14)
    )


def cluster_link_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster links into five segments by the operating system distribution of their clicks."""
    return audiences.cluster_link_audiences(read(spark, data_dir, "dimension_counts"))


def score_bot_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score links and referrers by how much of their traffic looks automated."""
    return bots.score_bot_traffic(read_valid_history(spark, data_dir))
