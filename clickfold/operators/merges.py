"""Additive upserts into counter tables.

A merge is a single aggregation over the union of the stored rows and the delta. Unlike an outer join, it needs only
one shuffle, pre-aggregates hot keys before that shuffle, and stays correct when either side has duplicate keys.
Results have the key columns, ``owner_id``, ``clicks`` and ``added``, the part of ``clicks`` that came from the delta.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.operators.retention import is_insertable
from clickfold.schemas import DIMENSION_KEY, TIME_KEY
from clickfold.settings import DEFAULT_RETENTION, Retention


def merge_counts(
    stored: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    opens: Column | None = None,
) -> DataFrame:
    """Add ``delta`` to ``stored``.

    Existing keys are always updated and keep their owner. New keys must satisfy the insert condition ``opens``, if any.
    """
    old = stored.selectExpr(
        *keys,
        "owner_id AS stored_owner",
        "clicks AS stored",
        "NULL AS owner_id",
        "0L AS added"
    )
    new = delta.selectExpr(
        *keys, "NULL AS stored_owner", "NULL AS stored", "owner_id", "clicks AS added"
    )
    merged = (
        old.union(new)
        .groupBy(*keys)
        .agg(
            F.coalesce(F.min("stored_owner"), F.min("owner_id")).alias("owner_id"),
            F.sum("stored").alias("stored"),
            F.sum("added").alias("added"),
        )
    )
    if opens is not None:
        merged = merged.filter(F.isnotnull("stored") | opens)
    return merged.selectExpr(
        *keys, "owner_id", "coalesce(stored, 0) + added AS clicks", "added"
    )


def merge_time_counts(
    stored: DataFrame,
    delta: DataFrame,
    as_of: date,
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Upsert the time counters. A click too late to insert a daily row still counts toward its month and year."""
    return merge_counts(stored, delta, TIME_KEY, opens=is_insertable(as_of, retention))


def merge_dimension_counts(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert the all-time dimension counters."""
    return merge_counts(stored, delta, DIMENSION_KEY)


def increment_matched(
    stored: DataFrame, delta: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``delta`` to existing keys without inserting new ones (the update half of an upsert)."""
    return merge_counts(stored, delta, keys, opens=F.lit(False))


def insert_unmatched(
    stored: DataFrame, delta: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the ``delta`` rows with new keys, leaving stored rows unchanged (the insert half of an upsert)."""
    unmatched = delta.join(stored.select(*keys).distinct(), list(keys), "left_anti")
    return mark_unchanged(stored).unionByName(
        unmatched.withColumn("added", F.col("clicks"))
    )


def mark_unchanged(stored: DataFrame) -> DataFrame:
    """Set ``added`` to 0 so that stored rows that skip the merge match the schema of its result."""
    return stored.selectExpr("*", "0L AS added")


def subtract_counts(
    stored: DataFrame, delta: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Subtract ``delta`` from existing keys, drop non-positive counts, and report the decrease as ``removed``."""
    merged = increment_matched(
        stored, delta.withColumn("clicks", -F.col("clicks")), keys
    )
    return merged.filter("clicks > 0").selectExpr(
        *keys, "owner_id", "clicks", "-added AS removed"
    )


def raise_counts_to_floor(
    stored: DataFrame, floor: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Raise each count to at least its ``floor``, inserting missing keys, and report the increase as ``raised``."""
    merged = merge_counts(stored, floor, keys).withColumn(
        "stored", F.expr("clicks - added")
    )
    raised = merged.withColumn("raised", F.expr("greatest(added - stored, 0)"))
    return raised.selectExpr(*keys, "owner_id", "stored + raised AS clicks", "raised")
