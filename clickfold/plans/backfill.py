"""Backfill job that initializes a statistics store from raw click history."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickfold.functions.periods import grain_name
from clickfold.operators.batches import EMPTY_ID_RANGE, IdRange, scan_click_snapshot
from clickfold.operators.clicks import is_countable
from clickfold.operators.run_log import LogPosition, record_run
from clickfold.plans.compaction import PURGE_DUE_KEY, finish_purge
from clickfold.plans.fold import CompactionRun
from clickfold.runtime import run_in_parallel
from clickfold.schemas import DAY, DIMENSIONS
from clickfold.settings import DEFAULT_RETENTION, Retention, RunPolicy
from clickfold.sources.layout import LINK_BUCKETS
from clickfold.sources.store import Store
from clickfold.sources.tables import Tables


class TotalsMismatchError(RuntimeError):
    """Raised when the written counter totals do not reconcile with the raw row counts."""


def backfill(
    spark: SparkSession,
    history: str | list[str],
    root: str,
    run_at: datetime,
    up_to: int | None = None,
    retention: Retention = DEFAULT_RETENTION,
    link_buckets: int = LINK_BUCKETS,
) -> Store:
    """Build a new store at ``root`` from the raw clicks in the Parquet ``history``, which is left unchanged.

    Clicks up to the id ``up_to`` (by default all) are counted; later ones stay in the store's queue for the
    scheduled runs. Daily rows are created only for recent days, and monthly rows are not expired. Nothing is
    published or purged unless the written counters reconcile with the raw row counts.

    The history is scanned three times: for the quarantine (which also collects the id range and totals), for the time
    counters and for the dimension counters. Purging needs a fourth scan only if ``up_to`` leaves clicks in the queue.
    """
    store = Store(spark, root)
    store.link_buckets = link_buckets
    store.adopt(
        Tables(
            spark, {"click_queue": [history] if isinstance(history, str) else history}
        ),
        ["click_queue"],
    )
    raw_clicks = store.read("click_queue")
    run = CompactionRun(store, run_at, RunPolicy(expire=False, retention=retention))
    queued_ids, expected_totals = _observe_ids_and_totals(
        raw_clicks, up_to, run.quarantine
    )
    store.id_ranges = dict.fromkeys(store.locations("click_queue"), queued_ids)
    clicks, last_id = scan_click_snapshot(
        raw_clicks, queued_ids.hi if up_to is None else up_to
    )

    initial_log = record_run(store.read("run_log"), LogPosition(), 0, run_at)
    run_in_parallel(
        spark,
        partial(run.count, clicks, quarantined=True),
        partial(
            store.replace,
            "run_log",
            record_run(initial_log, LogPosition(run_id=1), last_id, run_at),
        ),
    )
    if (written_totals := _read_written_totals(store)) != expected_totals:
        raise TotalsMismatchError(
            f"the counters hold {written_totals}, but the raw rows give {expected_totals}"
        )

    store.marks[PURGE_DUE_KEY] = last_id
    store.publish()
    finish_purge(store)
    return store


def _observe_ids_and_totals(
    raw_clicks: DataFrame, up_to: int | None, write: Callable[[DataFrame], None]
) -> tuple[IdRange, dict[str, int]]:
    """Return the id range of ``raw_clicks`` and the expected totals for the non-daily counters and the quarantine.

    The metrics are observed while ``write`` consumes the rows to be counted. ``write`` must not shuffle them, because
    Spark counts a retried task only once in a job's final stage, but may double-count it in earlier stages.
    """
    in_range = F.isnotnull("click_id") if up_to is None else F.col("click_id") <= up_to
    is_counted = in_range & is_countable()
    conditions = {
        "month": is_counted,
        "year": is_counted,
        "quarantine": in_range & ~is_countable(),
    }
    conditions.update({name: is_counted & F.isnotnull(name) for name in DIMENSIONS})
    observation = Observation()
    totals = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    observed = raw_clicks.observe(
        observation,
        F.min("click_id").alias("lo"),
        F.max("click_id").alias("hi"),
        *totals,
    )
    write(observed.filter(in_range))
    metrics = observation.get
    id_range = (
        EMPTY_ID_RANGE
        if metrics["lo"] is None
        else IdRange(metrics["lo"], metrics["hi"])
    )
    return id_range, {name: metrics[name] for name in conditions if metrics[name]}


def _read_written_totals(store: Store) -> dict[str, int]:
    period_counts = store.read("time_counts").filter(F.col("grain") != DAY)
    all_counts = (
        period_counts.select(grain_name(F.col("grain")).alias("counter"), "clicks")
        .union(store.read("dimension_counts").select("dimension", "clicks"))
        .union(store.read("quarantine").selectExpr("'quarantine'", "1L"))
    )
    return dict(all_counts.groupBy("counter").sum("clicks").collect())
