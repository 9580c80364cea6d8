"""Streaming compaction and archiving. All state is in the store's tables, so late clicks are never dropped."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickfold.operators.batches import id_range
from clickfold.operators.clicks import trim_countable
from clickfold.operators.run_log import log_position
from clickfold.plans.compaction import STREAM_FLOOR_KEY
from clickfold.plans.fold import CompactionRun
from clickfold.runtime import cached, run_in_parallel
from clickfold.settings import STREAMING_POLICY, RunPolicy
from clickfold.sources.store import Store, StoreError
from clickfold.streaming.runner import write_stream_to_store

Clock = Callable[[], datetime]


def start_compaction(
    clicks: DataFrame,
    root: str,
    clock: Clock = datetime.now,
    policy: RunPolicy = STREAMING_POLICY,
    interval: str | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of ``clicks`` into the counters and dictionaries at ``root`` and update the run log.

    The store may be new or populated by scheduled runs. Clicks at or below its checkpoint when it switches to
    streaming are skipped. Later checkpoints are not used as filters, because clicks may arrive out of id order.
    Clicks with a null id are quarantined, as in file ingestion.
    """
    store = Store(clicks.sparkSession, root)
    store.accept_columns(clicks.schema)
    if STREAM_FLOOR_KEY not in store.marks:
        checkpoint = log_position(store.read("run_log")).checkpoint
        if store.queued_ids().hi > checkpoint:
            raise StoreError(
                f"{root} has queued clicks that the stream would pass over; catch up first"
            )
        store.marks[STREAM_FLOOR_KEY] = checkpoint
    store.publish()

    def compact_batch(current_store: Store, batch_df: DataFrame) -> None:
        run = CompactionRun(current_store, clock(), policy)
        if not (policy.archive or policy.safety_copy):
            batch_df = trim_countable(batch_df)
        with cached(batch_df):
            run_log_df = current_store.read("run_log")
            position, ids = run_in_parallel(
                current_store.spark,
                partial(log_position, run_log_df),
                partial(id_range, batch_df),
            )
            has_rows = ids or not batch_df.isEmpty()
            run_in_parallel(
                current_store.spark,
                partial(run.count, batch_df) if has_rows else run.expire,
                partial(run.keep_copies, batch_df if has_rows else None),
                partial(run.log, position, ids.hi),
            )

    new_clicks_df = clicks.filter(
        f"click_id > {store.marks[STREAM_FLOOR_KEY]}L OR click_id IS NULL"
    )
    return write_stream_to_store(
        new_clicks_df, root, "compaction", compact_batch, interval, after_batch
    )


def hand_back(store: Store) -> None:
    """Re-enable scheduled runs. Call only after the stream has read every click below the checkpoint and stopped."""
    store.marks.pop(STREAM_FLOOR_KEY, None)
    store.publish()


def start_archiving(
    clicks: DataFrame,
    root: str,
    clock: Clock = datetime.now,
    interval: str | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Write each row of ``clicks`` exactly once to the weekly archive at ``root``, which rotates based on ``clock``.

    Counters are not updated. To count and archive in one store, pass :func:`start_compaction` a policy that archives.
    """

    def archive_batch(store: Store, batch_df: DataFrame) -> None:
        store.accept_columns(batch_df.schema)
        CompactionRun(store, clock(), RunPolicy(safety_copy=False)).keep_copies(
            batch_df
        )

    return write_stream_to_store(
        clicks, root, "archive", archive_batch, interval, after_batch
    )
