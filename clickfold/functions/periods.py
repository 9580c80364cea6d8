"""Calendar buckets and archive weeks. Click timestamps are timezone-naive, and the session time zone has no effect."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickfold.schemas import DAY, GRAIN_NAMES, MONTH, YEAR

EPOCH = date(1970, 1, 1)
MICROS_PER_DAY = 86_400_000_000


def day_bucket(moment: Column | str) -> Column:
    """Truncate a timestamp or date to its calendar day."""
    return (F.col(moment) if isinstance(moment, str) else moment).cast("date")


def month_bucket(moment: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(day_bucket(moment), "month")


def year_bucket(moment: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its year."""
    return F.trunc(day_bucket(moment), "year")


def period_start(grain: int, moment: Column | str) -> Column:
    """Truncate ``moment`` to the first day of its period at the given ``grain``."""
    return {DAY: day_bucket, MONTH: month_bucket, YEAR: year_bucket}[grain](moment)


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(day) * 12 + F.month(day)


def grain_name(grain: Column) -> Column:
    """Map a grain code to 'day', 'month' or 'year'."""
    return F.element_at(F.lit(list(GRAIN_NAMES.values())), grain)


def date_to_epoch_week(day: date) -> int:
    """Return the number of whole weeks from 1970-01-01 to ``day``. Unlike ISO weeks, these start on Thursday."""
    return (day - EPOCH).days // 7


def epoch_week(moment: Column | str) -> Column:
    """Return the epoch week of a column, as defined by :func:`date_to_epoch_week`."""
    return F.floor(F.unix_date(day_bucket(moment)) / 7)


def week_slot(week: Column) -> Column:
    """Map a week number to its archive slot, 'even' or 'odd'."""
    return F.when(week % 2 == 0, "even").when(week.isNotNull(), "odd")


def epoch_minutes(moment: str) -> Column:
    """Convert a timezone-naive timestamp to whole wall-clock minutes since 1970-01-01 00:00."""
    return (
        F.unix_date(day_bucket(moment)).cast("long") * 1440
        + F.hour(moment) * 60
        + F.minute(moment)
    )


def from_epoch_minutes(minutes: Column) -> Column:
    """Convert the result of :func:`epoch_minutes` back to a timezone-naive timestamp."""
    return F.lit(EPOCH).cast("timestamp_ntz") + minutes * F.expr("INTERVAL 1 MINUTE")


def epoch_micros(moment: str) -> Column:
    """Convert a timestamp like :func:`epoch_minutes` does, but to microseconds."""
    return epoch_minutes(moment) * 60_000_000 + (
        F.extract(F.lit("SECOND"), moment) * 1_000_000
    ).cast("long")


def hour_start(moment: str) -> Column:
    """Truncate a timestamp to the hour. Unlike ``date_trunc``, this avoids converting through the session time zone."""
    return day_bucket(moment).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )
