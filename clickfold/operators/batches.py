"""Click id ranges that determine which rows a run counts and purges.

Bounds are plain integers rather than joined rows, so they are pushed down to the Parquet scan and can skip whole
files. Both bounds are always inclusive.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.operators.clicks import countable, is_countable
from clickfold.operators.run_log import log_position


@dataclass(frozen=True)
class IdRange:
    """An inclusive range of click ids from ``lo`` to ``hi``. Falsy when empty."""

    lo: int
    hi: int

    def __bool__(self) -> bool:
        return self.lo <= self.hi

    def __and__(self, other: "IdRange") -> "IdRange":
        return IdRange(max(self.lo, other.lo), min(self.hi, other.hi))


EMPTY_ID_RANGE = IdRange(1, 0)


def covering_range(ranges: Iterable[IdRange]) -> IdRange:
    """Return the smallest range that contains all of ``ranges``."""
    non_empty = [bounds for bounds in ranges if bounds]
    return (
        IdRange(
            min(bounds.lo for bounds in non_empty),
            max(bounds.hi for bounds in non_empty),
        )
        if non_empty
        else EMPTY_ID_RANGE
    )


def id_range(clicks: DataFrame) -> IdRange:
    """Return the range from the minimum to the maximum click id in ``clicks``."""
    lo, hi = clicks.agg(F.min("click_id"), F.max("click_id")).first()
    return EMPTY_ID_RANGE if lo is None else IdRange(lo, hi)


def batch_bounds(queue_range: IdRange, checkpoint: int, span: int | None) -> IdRange:
    """Return up to ``span`` ids after the checkpoint. ``hi`` is the new checkpoint and never moves backwards."""
    hi = queue_range.hi if span is None else min(checkpoint + span, queue_range.hi)
    return IdRange(checkpoint + 1, max(hi, checkpoint))


def purge_bounds(queue_range: IdRange, checkpoint: int, span: int | None) -> IdRange:
    """Return the range to purge: the oldest queued id and up to ``span`` more, capped at the checkpoint.

    This is one id more than a batch covers, so a backlog of processed rows drains instead of growing.
    """
    hi = queue_range.hi if span is None else min(queue_range.lo + span, queue_range.hi)
    return IdRange(queue_range.lo, min(hi, checkpoint))


def scan_click_range(clicks: DataFrame, bounds: IdRange) -> DataFrame:
    """Filter clicks to an id range."""
    return clicks.filter(F.col("click_id").between(bounds.lo, bounds.hi))


def scan_click_snapshot(
    clicks: DataFrame, high_water_mark: int | None = None
) -> tuple[DataFrame, int]:
    """Return the clicks up to a high-water mark (by default the maximum id), along with that mark.

    Pinning the mark gives multiple outputs a consistent snapshot while new clicks keep arriving.
    """
    high_water_mark = (
        id_range(clicks).hi if high_water_mark is None else high_water_mark
    )
    return filter_processed(clicks, high_water_mark), high_water_mark


def filter_processed(queue: DataFrame, checkpoint: int) -> DataFrame:
    """Return the raw rows at or below the checkpoint, which have already been processed."""
    return queue.filter(F.col("click_id") <= checkpoint)


def purge_raw_processed(queue: DataFrame, checkpoint: int) -> DataFrame:
    """Return the raw rows that remain after purging all processed rows."""
    return queue.filter(F.col("click_id") > checkpoint)


def purge_raw_bounded(queue: DataFrame, bounds: IdRange) -> DataFrame:
    """Return the raw rows that remain after purging an id range."""
    return queue.filter(~F.col("click_id").between(bounds.lo, bounds.hi))


def pending_clicks(queue: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return the countable clicks after the run log's checkpoint."""
    return countable(purge_raw_processed(queue, log_position(run_log).checkpoint))


def plan_batches(queue: DataFrame, checkpoint: int, span: int) -> DataFrame:
    """Split the backlog into batches of ``span`` ids and return each non-empty batch's bounds, size and time range."""
    backlog = purge_raw_processed(queue, checkpoint)
    max_id = id_range(backlog).hi
    batches = backlog.groupBy(
        F.expr(f"(click_id - {checkpoint}L - 1) DIV {span}L + 1").alias("batch_no")
    ).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(is_countable()).alias("countable"),
        F.min("clicked_at").alias("first_click"),
        F.max("clicked_at").alias("last_click"),
    )
    lo = (F.col("batch_no") - 1) * span + checkpoint + 1
    hi = lo + F.least(F.lit(span - 1), max_id - lo)
    return batches.select(
        "batch_no", lo.alias("lo"), hi.alias("hi"), *batches.columns[1:]
    )
