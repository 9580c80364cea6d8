"""Queries that aggregate, roll up, merge and expire the time counters."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from clickfold.functions import periods
from clickfold.operators import merges, retention, rollups
from clickfold.plans.single_merges import merge_time_grains
from clickfold.queries.inputs import RUN_AT, read_valid_history, pending, read
from clickfold.runtime import new_scratch_folder
from clickfold.schemas import DAY, MONTH, TIME_KEY, YEAR
from clickfold.sources.layout import write_table
from clickfold.sources.store import open_tables


def _read_history_with_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        read(spark, data_dir, "click_history")
        .select("click_id", "clicked_at")
        .withColumns(columns)
    )


def day_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day bucket of each click in the history."""
    return _read_history_with_columns(
        spark, data_dir, bucket=periods.day_bucket("clicked_at")
    )


def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month bucket of each click in the history."""
    return _read_history_with_columns(
        spark, data_dir, bucket=periods.month_bucket("clicked_at")
    )


def year_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year bucket of each click in the history."""
    return _read_history_with_columns(
        spark, data_dir, bucket=periods.year_bucket("clicked_at")
    )


def epoch_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive week and slot for the timestamp of each click in the history."""
    week = periods.epoch_week("clicked_at")
    return _read_history_with_columns(
        spark, data_dir, week=week, slot=periods.week_slot(week)
    )


def time_rollup(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Count historical clicks per link by year, month and recent day, in one table with a grain column."""
    return rollups.time_rollup(read_valid_history(spark, data_dir), run_at.date())


def clicks_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical clicks per link and day, with no date cutoff."""
    return rollups.clicks_by_period(read_valid_history(spark, data_dir), [DAY]).drop(
        "grain"
    )


def clicks_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical clicks per link and month."""
    return rollups.clicks_by_period(read_valid_history(spark, data_dir), [MONTH]).drop(
        "grain"
    )


def clicks_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical clicks per link and year."""
    return rollups.clicks_by_period(read_valid_history(spark, data_dir), [YEAR]).drop(
        "grain"
    )


def pending_time_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pending clicks into daily, monthly and yearly deltas, ready to merge into any counter store."""
    return rollups.clicks_by_period(pending(open_tables(spark, data_dir)))


def _get_pending_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.clicks_by_period(pending(open_tables(spark, data_dir)), [DAY])


def rollup_day_to_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the pending daily deltas into monthly deltas instead of re-aggregating raw rows."""
    return rollups.rollup_day_to_month(_get_pending_daily_counts(spark, data_dir))


def rollup_month_to_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the pending monthly deltas into yearly deltas."""
    return rollups.rollup_month_to_year(rollup_day_to_month(spark, data_dir))


def admit_recent_days(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return the pending daily deltas that are recent enough to be inserted as new rows."""
    return retention.admit_recent_days(
        _get_pending_daily_counts(spark, data_dir), run_at.date()
    )


def increment_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add pending clicks to the matching stored time counters without inserting new rows."""
    tables = open_tables(spark, data_dir)
    return merges.increment_matched(
        tables.read("time_counts"), rollups.clicks_by_period(pending(tables)), TIME_KEY
    )


def insert_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a time counter for each unmatched pending period, leaving existing rows unchanged."""
    tables = open_tables(spark, data_dir)
    return merges.insert_unmatched(
        tables.read("time_counts"), rollups.clicks_by_period(pending(tables)), TIME_KEY
    )


def _merge_grains(
    spark: SparkSession, data_dir: str, grains: Sequence[int], run_at: datetime
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return merge_time_grains(
        tables,
        pending(tables),
        grains,
        run_at.date(),
        new_scratch_folder(spark, "tables"),
    )


def merge_daily(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Upsert pending clicks into the daily counters, always updating existing days but inserting only recent ones."""
    return _merge_grains(spark, data_dir, [DAY], run_at).drop("grain")


def merge_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending clicks into the monthly counters, with no late-data cutoff."""
    return _merge_grains(spark, data_dir, [MONTH], RUN_AT).drop("grain")


def merge_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending clicks into the yearly counters, with no late-data cutoff."""
    return _merge_grains(spark, data_dir, [YEAR], RUN_AT).drop("grain")


def merge_monthly_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending clicks into the monthly and yearly counters in a single pass."""
    return _merge_grains(spark, data_dir, [MONTH, YEAR], RUN_AT)


def expire_daily(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return the time counters after dropping daily rows outside the retention window."""
    return retention.expire_daily(read(spark, data_dir, "time_counts"), run_at.date())


def expire_monthly(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return the time counters after dropping monthly rows outside the retention window."""
    return retention.expire_monthly(read(spark, data_dir, "time_counts"), run_at.date())


def expire_time_counts(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Write the time counters, retaining daily rows for 62 days, monthly rows for 25 months and all yearly rows."""
    counts_df = read(spark, data_dir, "time_counts").select(
        *TIME_KEY, "owner_id", "clicks"
    )
    return write_table(
        retention.expire_time_counts(counts_df, run_at.date()),
        new_scratch_folder(spark, "time_counts"),
    )
