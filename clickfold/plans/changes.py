"""Change data capture between two versions of a store, for a database that updates its counters in place.

Each change holds a key's new count rather than an increment, so applying it is idempotent.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickfold.operators.dictionaries import ENTRY_KEY
from clickfold.operators.run_log import log_position
from clickfold.plans.compaction import PURGED_UP_TO_KEY
from clickfold.runtime import run_in_parallel, create_local_dataframe
from clickfold.schemas import COUNTER_KEYS
from clickfold.sources.layout import write_table
from clickfold.sources.store import Store, partition_of

PROGRESS_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("checkpoint", "purge_lo", "purge_hi")]
)


@dataclass(frozen=True)
class ChangeSet:
    """The tables written by :func:`export_changes`.

    Attributes:
        time_counts: Changes to the time counters, as returned by :func:`diff_counters`.
        dimension_counts: Changes to the dimension counters, keyed by dictionary id.
        new_entries: The (dimension, value_id, value) rows added to the dictionaries.
        progress: One row with the new checkpoint and the raw id range to purge (null if there is nothing to purge).
    """

    time_counts: DataFrame
    dimension_counts: DataFrame
    new_entries: DataFrame
    progress: DataFrame


def export_changes(before: Store, after: Store, output_dir: str) -> ChangeSet:
    """Write the diff from ``before`` to ``after`` to a new ``output_dir`` as ``<name>.parquet``, and read it back."""
    tables = {table: diff_counters(before, after, table) for table in COUNTER_KEYS}
    tables["new_entries"] = after.dictionary().join(
        before.dictionary(), list(ENTRY_KEY), "left_anti"
    )
    tables["progress"] = _build_progress_table(before, after)
    writes = (
        partial(write_table, df, f"{output_dir}/{name}.parquet")
        for name, df in tables.items()
    )
    return ChangeSet(**dict(zip(tables, run_in_parallel(after.spark, *writes))))


def diff_counters(before: Store, after: Store, table: str) -> DataFrame:
    """Return each key whose count or owner changed, with ``action``, ``owner_id``, ``old_clicks`` and ``new_clicks``.

    The action is 'insert' if the old count is null, 'delete' if the new count is null, and 'update' otherwise. Link
    buckets with the same directories in both versions are not read.
    """
    changed_partitions = set(
        map(partition_of, set(before.locations(table)) ^ set(after.locations(table)))
    )
    buckets = None if None in changed_partitions else changed_partitions
    keys = COUNTER_KEYS[table]
    old, new = (
        store.scan(table, store.folders(table, buckets)).withColumnsRenamed(
            {"owner_id": f"{side}_owner", "clicks": side}
        )
        for store, side in ((before, "old"), (after, "new"))
    )
    grouped = old.unionByName(new, allowMissingColumns=True).groupBy(*keys)
    compared = grouped.agg(
        F.coalesce(F.min("new_owner"), F.min("old_owner")).alias("owner_id"),
        (F.min("new_owner") != F.min("old_owner")).alias("moved"),
        F.sum("old").alias("old_clicks"),
        F.sum("new").alias("new_clicks"),
    )
    action = (
        F.when(F.isnull("old_clicks"), "insert")
        .when(F.isnull("new_clicks"), "delete")
        .otherwise("update")
    )
    changes = compared.filter("moved OR NOT old_clicks <=> new_clicks")
    return changes.select(
        *keys, action.alias("action"), "owner_id", "old_clicks", "new_clicks"
    )


def apply_changes(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``changes`` to a counter table, replacing all rows of a changed key with one row, or none for a delete."""
    upserts = (
        changes.filter("action <> 'delete'")
        .withColumnRenamed("new_clicks", "clicks")
        .select(*stored.columns)
    )
    return upserts.unionByName(
        stored.join(changes.select(*keys), list(keys), "left_anti")
    )


def _build_progress_table(before: Store, after: Store) -> DataFrame:
    old_checkpoint, new_checkpoint = (
        log_position(store.read("run_log")).checkpoint for store in (before, after)
    )
    queued_ids = before.queued_ids()
    lo = queued_ids.lo if queued_ids else old_checkpoint + 1
    hi = after.marks.get(PURGED_UP_TO_KEY, 0)
    purge_range = {"purge_lo": lo, "purge_hi": hi} if lo <= hi else {}
    return create_local_dataframe(
        after.spark, [{"checkpoint": new_checkpoint, **purge_range}], PROGRESS_SCHEMA
    )
