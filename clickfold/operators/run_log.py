"""The run log, which serves as both the audit trail and the checkpoint for compaction."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.functions.periods import day_bucket
from clickfold.runtime import create_local_dataframe
from clickfold.schemas import get_table_schema
from clickfold.settings import DEFAULT_RETENTION


@dataclass(frozen=True)
class LogPosition:
    """The highest run id and the highest click id in a run log. Both are 0 if the log is empty."""

    run_id: int = 0
    checkpoint: int = 0


def log_position(log: DataFrame) -> LogPosition:
    """Return the maximum run id and click id. Overlapping runs can log an older id, so the latest row is unreliable."""
    run_id, checkpoint = log.agg(F.max("run_id"), F.max("last_click_id")).first()
    return LogPosition(run_id or 0, checkpoint or 0)


def record_run(
    log: DataFrame,
    position: LogPosition,
    last_click_id: int | None,
    run_at: datetime,
    errors: int = 0,
    keep_days: int | None = DEFAULT_RETENTION.log_days,
) -> DataFrame:
    """Append a run to the log and drop rows more than ``keep_days`` old (None keeps all rows).

    The new row's checkpoint is never lower than the previous one, so expiring old rows cannot lose the checkpoint.
    """
    if keep_days is not None:
        log = log.filter(
            day_bucket("run_at") >= run_at.date() - timedelta(days=keep_days)
        )
    checkpoint = max(position.checkpoint, last_click_id or 0)
    run = {
        "run_id": position.run_id + 1,
        "last_click_id": checkpoint,
        "run_at": run_at,
        "errors": errors,
    }
    return log.unionByName(
        create_local_dataframe(log.sparkSession, [run], get_table_schema("run_log"))
    )
