"""The weekly archive, which retains purged raw clicks until the end of the week after they were archived."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.functions.periods import epoch_week, date_to_epoch_week, week_slot
from clickfold.operators.ordering import top_k_per_group


def with_archive_week(clicks: DataFrame, as_of: date) -> DataFrame:
    """Add ``archive_week`` and ``slot`` to raw clicks, based on the run date rather than the click time."""
    week = epoch_week(F.lit(as_of))
    return clicks.withColumns({"archive_week": week, "slot": week_slot(week)})


def first_retained_week(as_of: date) -> int:
    """Return the previous week. Unlike clearing one of two slots, a retention cutoff tolerates a skipped week."""
    return date_to_epoch_week(as_of) - 1


def rotate_archive(archive: DataFrame, as_of: date) -> DataFrame:
    """Return the archive rows still within the retention period on ``as_of``."""
    return archive.filter(F.col("archive_week") >= first_retained_week(as_of))


def archive_weekly(archive: DataFrame, clicks: DataFrame, as_of: date) -> DataFrame:
    """Rotate the archive and append the ``clicks`` not yet archived in the current week."""
    new_clicks = exclude_archived(
        clicks, archive.filter(F.col("archive_week") == date_to_epoch_week(as_of))
    )
    return with_archive_week(new_clicks, as_of).unionByName(
        rotate_archive(archive, as_of), allowMissingColumns=True
    )


def exclude_archived(clicks: DataFrame, archive: DataFrame) -> DataFrame:
    """Anti-join ``clicks`` against ``archive`` on click id. Only the archive's id column is read."""
    return clicks.join(archive.select("click_id").distinct(), "click_id", "left_anti")


def get_latest_archived_clicks(archive: DataFrame) -> DataFrame:
    """Deduplicate the archive by click id, keeping the latest week's row, and drop the archive metadata columns."""
    return top_k_per_group(archive, ["click_id"], [F.desc("archive_week")], 1).drop(
        "place", "archive_week", "slot"
    )


def get_purged_clicks(archive: DataFrame, queue: DataFrame) -> DataFrame:
    """Return the archived clicks that are no longer in the queue. Only the queue's id column is read."""
    return get_latest_archived_clicks(archive).join(
        queue.select("click_id"), "click_id", "left_anti"
    )
