"""Click count rollups by link and period.

The functions take countable clicks and return (url_id, grain, bucket, owner_id, clicks). The owner is an attribute
of the link, not a grouping key: if a link's owner changed, the lowest ``owner_id`` is used.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.functions.periods import period_start, day_bucket
from clickfold.operators.retention import admit_recent_days
from clickfold.schemas import DAY, GRAINS, MONTH, TIME_KEY, YEAR
from clickfold.settings import DEFAULT_RETENTION, Retention


def count_clicks(clicks: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Count raw clicks by ``keys``. Partial aggregation reduces a hot key to one row per task."""
    return clicks.groupBy(*keys).agg(
        F.min("owner_id").alias("owner_id"), F.count("*").alias("clicks")
    )


def sum_counts(
    counts: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Sum counter rows by ``keys``, also computing any ``extra_aggs``."""
    return counts.groupBy(*keys).agg(
        F.min("owner_id").alias("owner_id"),
        F.sum("clicks").alias("clicks"),
        *extra_aggs
    )


def _period_columns(grain: int, date_col: str) -> list[Column]:
    return [F.lit(grain).alias("grain"), period_start(grain, date_col).alias("bucket")]


def _explode_by_grain(clicks: DataFrame, grains: Sequence[int]) -> DataFrame:
    """Return one row per click and grain, with the corresponding time bucket."""
    dated_clicks = clicks.select(
        "url_id", "owner_id", day_bucket("clicked_at").alias("day")
    )
    if len(grains) == 1:
        return dated_clicks.select(
            "url_id", "owner_id", *_period_columns(grains[0], "day")
        )
    return dated_clicks.select(
        "url_id",
        "owner_id",
        F.inline(F.array(*(F.struct(*_period_columns(g, "day")) for g in grains))),
    )


def clicks_by_period(clicks: DataFrame, grains: Sequence[int] = GRAINS) -> DataFrame:
    """Count clicks at several grains in one scan and one shuffle, without applying retention."""
    return count_clicks(_explode_by_grain(clicks, grains), TIME_KEY)


def time_rollup(
    clicks: DataFrame, as_of: date, retention: Retention = DEFAULT_RETENTION
) -> DataFrame:
    """Build a site's initial time counters from its click history: all years, all months and recent days."""
    return count_clicks(
        admit_recent_days(_explode_by_grain(clicks, GRAINS), as_of, retention), TIME_KEY
    )


def _roll_up(counts: DataFrame, source_grain: int, target_grain: int) -> DataFrame:
    source_counts = counts.filter(F.col("grain") == source_grain)
    return sum_counts(
        source_counts.select(
            "url_id", "owner_id", "clicks", *_period_columns(target_grain, "bucket")
        ),
        TIME_KEY,
    )


def rollup_day_to_month(counts: DataFrame) -> DataFrame:
    """Sum daily rows into months. Stored daily rows expire, and totals are only correct if no days are missing."""
    return _roll_up(counts, DAY, MONTH)


def rollup_month_to_year(counts: DataFrame) -> DataFrame:
    """Sum monthly rows into years. Totals are only correct if no months are missing."""
    return _roll_up(counts, MONTH, YEAR)
