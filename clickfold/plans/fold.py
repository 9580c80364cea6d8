"""Compaction steps shared by the backfill, scheduled and streaming jobs. They modify a store without publishing it."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.functions.periods import date_to_epoch_week
from clickfold.operators import archive, dictionaries, merges
from clickfold.operators.batches import IdRange
from clickfold.operators.clicks import countable, get_uncountable_clicks
from clickfold.operators.joins import fits_broadcast, bloom_prefilter
from clickfold.operators.retention import admit_recent_days, expire_time_counts
from clickfold.operators.rollups import clicks_by_period, sum_counts
from clickfold.operators.run_log import LogPosition, record_run
from clickfold.runtime import (
    checkpointed,
    run_in_parallel,
    create_local_dataframe,
    staging,
)
from clickfold.schemas import (
    COUNTER_KEYS,
    DICTIONARY_TABLES,
    TIME_KEY,
    get_table_schema,
)
from clickfold.settings import RunPolicy
from clickfold.sources.store import Store, partition_of
from clickfold.sources.tables import Tables

# Key in ``Store.marks`` for the highest value id assigned in each dimension.
HIGHEST_IDS = "highest value ids"
# Stamp prefix for a table that a run has fully merged.
_MERGED = "one row per key"

# Called with the step name just before each step starts. Raising an exception aborts the job at that step.
StepCallback = Callable[[str], None]
# Takes the stored counters and a delta.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def no_hook(step: str) -> None:
    """No-op step callback."""


class JobInterrupted(Exception):
    """Raised when a job is interrupted deliberately."""


def stop_before(last_step: str) -> StepCallback:
    """Return a callback that aborts before 'time_counts', 'dimension_counts' or 'purge', to test failure recovery."""

    def callback(step: str) -> None:
        if step == last_step:
            raise JobInterrupted(f"stopped before {step}")

    return callback


def get_reserved_ids(tables: Tables) -> DataFrame:
    """Return the (dimension, value_id) pairs that new ids must exceed, in addition to the dictionary ids.

    A store publishes its id high-water marks with its tables, so only its first run scans the counters for them, and
    an assigned id is never reused for another value, even after its entry has been vacuumed.
    """
    if not isinstance(tables, Store) or HIGHEST_IDS not in tables.marks:
        return tables.read("dimension_counts")
    max_id_rows = [
        {"dimension": name, "value_id": last_id}
        for name, last_id in tables.marks[HIGHEST_IDS].items()
    ]
    return create_local_dataframe(
        tables.spark, max_id_rows, get_table_schema("dimension_counts")
    )


def reserve_ids(store: Store, values: DataFrame) -> dictionaries.IdAssignment:
    """Look up or assign ids for ``values`` in the store's dictionaries. The caller must write the new entries."""
    max_ids = store.marks.get(HIGHEST_IDS, {})
    # A stamped dictionary was last written by a run, which recorded its highest id.
    known_max_ids = {
        name: max_ids[name]
        for name, table in DICTIONARY_TABLES.items()
        if name in max_ids and table in store.stamps
    }
    prefilter = not fits_broadcast(sum(max_ids.values()))
    assignment = dictionaries.assign_ids(
        values, store.dictionary(), get_reserved_ids(store), prefilter, known_max_ids
    )
    store.marks[HIGHEST_IDS] = assignment.highest_ids
    return assignment


def has_unique_keys(store: Store) -> bool:
    """Return whether a run merged both counter tables to one row per key, with no writes to them since."""
    return all(
        store.stamps.get(table, "").startswith(_MERGED) for table in COUNTER_KEYS
    )


class CompactionRun:
    """Applies a single run's changes to a store, using one run timestamp and policy throughout."""

    def __init__(
        self,
        store: Store,
        run_at: datetime,
        policy: RunPolicy,
        before_step: StepCallback = no_hook,
    ) -> None:
        self.store = store
        self.run_at = run_at
        self.as_of: date = run_at.date()
        self.policy = policy
        self.before_step = before_step
        # Retention cutoffs only advance with the date, so a table with either stamp has nothing left to expire.
        retention_tag = (
            f"{self.as_of} {policy.retention if policy.expire else 'without expiry'}"
        )
        self._merged = f"{_MERGED}, {retention_tag}"
        self._appended = f"with increments, {retention_tag}"

    def count(self, batch: DataFrame, quarantined: bool = False) -> None:
        """Aggregate a batch of raw rows into all counters and dictionaries.

        Invalid rows are passed to :meth:`quarantine`, unless ``quarantined`` says the caller has already done so.
        """
        clicks = countable(batch).filter("click_id IS NOT NULL")
        can_prune = not self.policy.append_increments and self._merged in map(
            self.store.stamps.get, COUNTER_KEYS
        )
        buckets = self.store.buckets_of(clicks) if can_prune else None
        steps = [
            partial(self._count_dimensions, clicks, buckets),
            partial(self._count_periods, clicks, buckets),
        ]
        if not quarantined:
            steps.append(partial(self.quarantine, batch))
        run_in_parallel(self.store.spark, *steps)

    def quarantine(self, batch: DataFrame) -> None:
        """Append the raw rows that cannot be counted to the quarantine table."""
        self.store.append("quarantine", get_uncountable_clicks(batch))

    def expire(self) -> None:
        """Apply retention in a run that has no clicks to count."""
        if self.policy.expire and not self._is_fresh("time_counts"):
            retained = expire_time_counts(
                self.store.read("time_counts"), self.as_of, self.policy.retention
            )
            self.store.replace("time_counts", sum_counts(retained, TIME_KEY))
            self.store.stamps["time_counts"] = self._merged

    def keep_copies(self, rows: DataFrame | None, ids: IdRange | None = None) -> None:
        """Copy raw rows, if any, to the weekly archive and the safety copy, where the policy enables them.

        Queued rows may have been restored from those tables. If ``ids`` is given, rows already in a target are skipped.
        """
        steps = [partial(self._archive, rows, ids)] if self.policy.archive else []
        if self.policy.safety_copy and rows is not None:
            steps.append(
                partial(
                    self.store.append,
                    "safety_copy",
                    self._lacking("safety_copy", rows, ids),
                )
            )
        run_in_parallel(self.store.spark, *steps)

    def log(self, position: LogPosition, last_click_id: int) -> None:
        """Record a successful run and its checkpoint in the run log."""
        retention_days = self.policy.retention.log_days if self.policy.expire else None
        run_log = record_run(
            self.store.read("run_log"),
            position,
            last_click_id,
            self.run_at,
            keep_days=retention_days,
        )
        # Each run adds one row; coalesce so that the log does not gain a file per run.
        self.store.replace("run_log", run_log.coalesce(1))

    def _archive(self, rows: DataFrame | None, ids: IdRange | None) -> None:
        """Rotate the archive and add ``rows``. Expired partitions are dropped; only adopted folders are rewritten."""
        weeks = {
            folder: partition_of(folder)
            for folder in self.store.locations("click_archive")
        }
        unpartitioned = [folder for folder, week in weeks.items() if week is None]
        to_remove = [
            folder
            for folder in weeks
            if folder in unpartitioned
            or weeks[folder] < archive.first_retained_week(self.as_of)
        ]
        to_add = (
            [
                archive.rotate_archive(
                    self.store.scan("click_archive", unpartitioned), self.as_of
                )
            ]
            if unpartitioned
            else []
        )
        if rows is not None:
            new_rows = self._lacking(
                "click_archive", rows, ids, [date_to_epoch_week(self.as_of)]
            )
            to_add.append(archive.with_archive_week(new_rows, self.as_of))
        combined = (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), to_add)
            if to_add
            else None
        )
        self.store.swap("click_archive", to_remove, combined)

    def _lacking(
        self,
        table: str,
        rows: DataFrame,
        ids: IdRange | None,
        weeks: list[int] | None = None,
    ) -> DataFrame:
        """Return the rows not yet in ``table``. Usually no folder overlaps ``ids``, so the join is skipped."""
        if not ids or not self.store.folders(table, weeks, ids):
            return rows
        existing = self.store.read_ids(table, ids, weeks)
        return archive.exclude_archived(
            rows,
            existing.filter(F.col("archive_week").isin(weeks)) if weeks else existing,
        )

    def _count_periods(self, clicks: DataFrame, buckets: set[int] | None) -> None:
        def merge(stored: DataFrame, delta: DataFrame) -> DataFrame:
            merged = merges.merge_time_counts(
                stored, delta, self.as_of, self.policy.retention
            )
            return (
                expire_time_counts(merged, self.as_of, self.policy.retention)
                if self.policy.expire
                else merged
            )

        delta = clicks_by_period(clicks)
        if not self.store.locations("time_counts"):
            # There are no stored days to update, so drop days too old to insert before aggregating and shuffling.
            delta = admit_recent_days(delta, self.as_of, self.policy.retention)
        self._upsert("time_counts", delta, merge, buckets)

    def _count_dimensions(self, clicks: DataFrame, buckets: set[int] | None) -> None:
        with staging(dictionaries.count_spellings_by_link(clicks)) as spelling_counts:
            assignment = reserve_ids(
                self.store, dictionaries.sum_across_links(spelling_counts)
            )
            delta = dictionaries.dimension_deltas(
                spelling_counts, assignment.ids, assignment.sizes
            )
            run_in_parallel(
                self.store.spark,
                partial(
                    self._upsert,
                    "dimension_counts",
                    delta,
                    merges.merge_dimension_counts,
                    buckets,
                ),
                *(
                    partial(self._extend, dimension, assignment.new_entries)
                    for dimension in assignment.grown
                ),
            )

    def _extend(self, dimension: str, entries: DataFrame) -> None:
        """Append new dictionary entries. The first run to do so each day also compacts the table into one folder."""
        table = DICTIONARY_TABLES[dimension]
        new_entries = dictionaries.of_dimensions(entries, [dimension]).drop("dimension")
        if self._is_fresh(table):
            self.store.append(table, new_entries)
        else:
            self.store.replace(table, self.store.read(table).unionByName(new_entries))
        self.store.stamps[table] = self._merged

    def _upsert(
        self,
        table: str,
        delta: DataFrame,
        merge_fn: MergeFunction,
        buckets: set[int] | None,
    ) -> None:
        """Upsert ``delta`` into a counter table using ``merge_fn``, which returns one row per key with retention applied.

        If the table is already in that state, only the link ``buckets`` that the delta touches can change, so the
        others are neither read nor written.
        """
        self.before_step(table)
        if self.policy.append_increments and self._is_fresh(table):
            self.store.append(
                table,
                _compute_increments(
                    self.store.read(table), delta, COUNTER_KEYS[table], merge_fn
                ),
            )
            self.store.stamps[table] = self._appended
        else:
            folders = self.store.folders(
                table, buckets if self.store.stamps.get(table) == self._merged else None
            )
            self.store.swap(
                table, folders, merge_fn(self.store.scan(table, folders), delta)
            )
            self.store.stamps[table] = self._merged

    def _is_fresh(self, table: str) -> bool:
        return self.store.stamps.get(table) in (self._merged, self._appended)


def _compute_increments(
    stored: DataFrame, delta: DataFrame, key: Sequence[str], merge_fn: MergeFunction
) -> DataFrame:
    """Return the increment per key. Only stored rows that pass the Bloom filters are shuffled, with their owners."""
    delta = checkpointed(delta)
    # In a very large run the Bloom filter on the full key saturates, but the one on url_id stays selective.
    candidates = bloom_prefilter(stored, delta, ["url_id"])
    merged = merge_fn(bloom_prefilter(candidates, delta, key), delta)
    return merged.filter("added > 0").withColumn("clicks", F.col("added"))
