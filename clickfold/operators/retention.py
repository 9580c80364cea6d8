"""Retention filters for inserting and expiring time counters. All are pushed down to the Parquet scan."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.schemas import DAY, MONTH
from clickfold.settings import DEFAULT_RETENTION, Retention


def _is_retained(grain: int, cutoff: Column | date) -> Column:
    return (F.col("grain") != grain) | (F.col("bucket") >= cutoff)


def is_insertable(as_of: date, retention: Retention = DEFAULT_RETENTION) -> Column:
    """Return the insert condition for a counter row: any month or year, but only a recent or future day."""
    return _is_retained(DAY, as_of - timedelta(days=retention.admit_days))


def admit_recent_days(
    counts: DataFrame, as_of: date, retention: Retention = DEFAULT_RETENTION
) -> DataFrame:
    """Drop daily rows that are too old to be inserted."""
    return counts.filter(is_insertable(as_of, retention))


def expire_daily(
    counts: DataFrame, as_of: date, retention: Retention = DEFAULT_RETENTION
) -> DataFrame:
    """Drop daily rows more than ``keep_days`` old."""
    return counts.filter(_is_retained(DAY, as_of - timedelta(days=retention.keep_days)))


def expire_monthly(
    counts: DataFrame, as_of: date, retention: Retention = DEFAULT_RETENTION
) -> DataFrame:
    """Drop monthly rows whose first day is more than ``keep_months`` old, so they expire on the 2nd, not the 1st."""
    return counts.filter(
        _is_retained(MONTH, F.add_months(F.lit(as_of), -retention.keep_months))
    )


def expire_time_counts(
    counts: DataFrame, as_of: date, retention: Retention = DEFAULT_RETENTION
) -> DataFrame:
    """Drop expired daily and monthly rows. Yearly rows never expire."""
    return expire_monthly(expire_daily(counts, as_of, retention), as_of, retention)
