"""Training examples built from daily counters: four weeks of a link's click history and the clicks that followed."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.functions.counts import has_grain
from clickfold.schemas import DAY

HISTORY_DAYS = 28

# Aggregates over a link's daily rows, where ``ago`` is days before the cutoff. Only ``following`` uses later data.
HISTORY_AGGREGATES = {
    "recent_clicks": "sum(if(ago >= 0, clicks, 0))",
    "last_two_days": "sum(if(ago BETWEEN 0 AND 1, clicks, 0))",
    "week_1": "sum(if(ago BETWEEN 0 AND 6, clicks, 0))",
    "week_2": "sum(if(ago BETWEEN 7 AND 13, clicks, 0))",
    "week_3": "sum(if(ago BETWEEN 14 AND 20, clicks, 0))",
    "week_4": "sum(if(ago BETWEEN 21 AND 27, clicks, 0))",
    "active_days": "bit_count(bit_or(if(ago >= 0, shiftleft(1L, ago), 0L)))",
    "idle_days": "min(if(ago >= 0, ago, NULL))",
    "age_days": "max(ago)",
    "following": "sum(if(ago < 0, clicks, 0))",
}


def build_link_histories(
    time_counts: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Compute ``HISTORY_AGGREGATES`` for each cutoff date and each link clicked in the four weeks up to it."""
    start_date = min(cutoffs) - timedelta(days=HISTORY_DAYS - 1)
    end_date = max(cutoffs) + timedelta(days=horizon_days)
    return (
        time_counts.filter(
            has_grain(DAY) & F.col("bucket").between(start_date, end_date)
        )
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .withColumn("ago", F.datediff("cutoff", "bucket"))
        .filter(F.col("ago").between(-horizon_days, HISTORY_DAYS - 1))
        .groupBy("url_id", "cutoff")
        .agg(*(F.expr(expr).alias(name) for name, expr in HISTORY_AGGREGATES.items()))
        .filter("active_days > 0")
    )


def training_cutoffs(cutoff: date, horizon_days: int, num_cutoffs: int) -> list[date]:
    """Return earlier cutoffs, one week apart, whose horizons end on or before ``cutoff``."""
    return [
        cutoff - timedelta(days=horizon_days + 7 * weeks)
        for weeks in range(num_cutoffs)
    ]
