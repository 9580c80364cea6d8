"""Filter predicates and aggregate expressions for counter tables."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickfold.schemas import DAY


def has_grain(grain: int) -> Column:
    """Return a predicate matching time counter rows at the given ``grain``."""
    return F.col("grain") == grain


def in_last_days(last_day: date, num_days: int) -> Column:
    """Return a predicate matching daily counter rows in the ``num_days`` days up to and including ``last_day``."""
    return has_grain(DAY) & F.col("bucket").between(
        last_day - timedelta(days=num_days - 1), last_day
    )


def sum_clicks_where(condition: Column) -> Column:
    """Sum ``clicks`` over the rows in a group that match ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, F.col("clicks")).otherwise(0))


def click_and_link_counts() -> tuple[Column, Column]:
    """Return aggregate expressions for total ``clicks`` and the distinct count of ``links``."""
    return F.sum("clicks").alias("clicks"), F.count_distinct("url_id").alias("links")
