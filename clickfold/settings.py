"""Retention periods and compaction run options."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Retention:
    """How far back from the run date rows are created and retained. Yearly and dimension counters never expire."""

    admit_days: int = 30
    keep_days: int = 62
    keep_months: int = 25
    log_days: int = 30


DEFAULT_RETENTION = Retention()


@dataclass(frozen=True)
class RunPolicy:
    """Options that control what a compaction run does in addition to merging.

    Attributes:
        span: Size of the click id range (not a row count) that one run processes. None processes the whole backlog.
        expire: Drop daily counters, monthly counters and log rows that are past retention.
        archive: Copy raw rows to the weekly archive before they are purged.
        safety_copy: Also copy them to a table that is never rotated.
        archive_floor: Raw rows with an id below this are purged without being copied.
        bounded_purge: Purge one span of the oldest processed rows per run instead of all of them.
        append_increments: Rewrite the counters only on the first run of each day, and append deltas on later runs.
            This suits frequent runs on very large counter tables, but creates duplicate keys that readers must sum.
    """

    span: int | None = 200_000
    expire: bool = True
    archive: bool = True
    safety_copy: bool = True
    archive_floor: int = 0
    bounded_purge: bool = True
    append_increments: bool = False
    retention: Retention = DEFAULT_RETENTION

    def __post_init__(self) -> None:
        if self.span is not None and self.span < 1:
            raise ValueError(f"span must be positive or None, not {self.span}")


SCHEDULED_POLICY = RunPolicy()
MANUAL_POLICY = RunPolicy(
    span=400_000, expire=False, archive=False, safety_copy=False, bounded_purge=False
)
# Streaming leaves its source files in place, so it needs no archive or safety copy.
STREAMING_POLICY = RunPolicy(span=None, archive=False, safety_copy=False)
