"""Repair and cleanup jobs for a store. Each job publishes its changes atomically and returns a report of them.

Published files are immutable, so a report can be evaluated lazily at any time after its job, or not at all.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.functions.counts import sum_clicks_where, has_grain
from clickfold.operators import archive, dictionaries, merges
from clickfold.operators.clicks import countable
from clickfold.operators.joins import KEY_LOAD, anti_lookup, lookup
from clickfold.operators.rollups import (
    clicks_by_period,
    rollup_day_to_month,
    rollup_month_to_year,
    sum_counts,
)
from clickfold.plans.compaction import finish_purge
from clickfold.plans.fold import CompactionRun
from clickfold.runtime import checkpointed, run_in_parallel
from clickfold.schemas import (
    CLICK_SCHEMA,
    COUNTER_KEYS,
    DAY,
    DICTIONARY_TABLES,
    MONTH,
    TIME_KEY,
    YEAR,
)
from clickfold.settings import DEFAULT_RETENTION, Retention, RunPolicy
from clickfold.sources.layout import TARGET_FILE_BYTES
from clickfold.sources.store import Store, StoreError

# Maps each table with per-link rows to the report column that counts the rows removed from it.
LINK_TABLES = {
    "time_counts": "time_rows",
    "dimension_counts": "dimension_rows",
    "click_queue": "queue_rows",
    "click_archive": "archive_rows",
}


def publish_tables(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Atomically replace several tables in a store."""
    run_in_parallel(
        store.spark, *(partial(store.replace, name, df) for name, df in tables.items())
    )
    store.publish()


def dictionary_tables(dictionary: DataFrame) -> dict[str, DataFrame]:
    """Split a combined dictionary into the store's four per-dimension tables."""
    return {
        table: dictionaries.of_dimensions(dictionary, [name])
        for name, table in DICTIONARY_TABLES.items()
    }


def merge_duplicate_keys(store: Store) -> dict[str, DataFrame]:
    """Sum both counter tables to one row per key. Returns them by name, with a ``source_rows`` count per key."""
    source_rows = F.count("*").alias("source_rows")
    repaired = {
        table: sum_counts(store.read(table), key, source_rows)
        for table, key in COUNTER_KEYS.items()
    }
    publish_tables(store, repaired)
    return repaired


def repair_undercounted_periods(store: Store) -> DataFrame:
    """Raise undercounted months to the sum of their days, then undercounted years to the sum of their months.

    Days are merged before months and months before years, so a non-atomic job that fails midway leaves the coarser
    counters too low. Returns the changed rows with the correction in ``raised``.
    """
    stored = store.read("time_counts")
    days = stored.filter(has_grain(DAY))
    months = merges.raise_counts_to_floor(
        stored.filter(has_grain(MONTH)), rollup_day_to_month(days), TIME_KEY
    )
    years = merges.raise_counts_to_floor(
        stored.filter(has_grain(YEAR)), rollup_month_to_year(months), TIME_KEY
    )
    rollups = months.union(years)
    publish_tables(store, {"time_counts": days.unionByName(rollups.drop("raised"))})
    return rollups.filter("raised > 0")


def vacuum_dictionaries(store: Store) -> DataFrame:
    """Remove dictionary entries that no counter references. Reports every id as 'used', 'unused' or 'orphan'."""
    usage = (
        store.read("dimension_counts")
        .groupBy(*dictionaries.ENTRY_KEY)
        .agg(F.count_distinct("url_id").alias("links"), F.sum("clicks").alias("clicks"))
    )
    entries = store.dictionary().withColumn("listed", F.lit(True))
    report = checkpointed(
        entries.join(usage, list(dictionaries.ENTRY_KEY), "full").select(
            *dictionaries.ENTRY_COLUMNS,
            F.when(F.isnull("listed"), "orphan")
            .when(F.isnull("links"), "unused")
            .otherwise("used")
            .alias("status"),
            F.zeroifnull("links").alias("links"),
            F.zeroifnull("clicks").alias("clicks"),
        )
    )
    publish_tables(store, dictionary_tables(report.filter("status = 'used'")))
    return report


def reassign_owners(store: Store, links: DataFrame) -> DataFrame:
    """Reassign counters to the current owner in ``links``, which merges never do. Reports per link and former owner."""
    time_rows = store.read("time_counts").selectExpr(
        "url_id", "owner_id", "grain", "clicks"
    )
    dimension_rows = store.read("dimension_counts").selectExpr(
        "url_id", "owner_id", "NULL AS grain", "0L AS clicks"
    )
    owner_totals = (
        time_rows.union(dimension_rows)
        .groupBy("url_id", F.col("owner_id").alias("old_owner_id"))
        .agg(
            F.count("grain").alias("time_rows"),
            F.count_if(F.isnull("grain")).alias("dimension_rows"),
            sum_clicks_where(has_grain(YEAR)).alias("year_clicks"),
        )
    )
    stale = checkpointed(
        owner_totals.join(links.select("url_id", "owner_id"), "url_id").filter(
            "owner_id <> old_owner_id"
        )
    )
    new_owners = stale.selectExpr("url_id", "owner_id AS new_owner_id").distinct()
    stale_count = stale.count()

    def apply_new_owners(table: str) -> DataFrame:
        joined = lookup(store.read(table), new_owners, ["url_id"], stale_count)
        return joined.withColumn("owner_id", F.coalesce("new_owner_id", "owner_id"))

    publish_tables(store, {table: apply_new_owners(table) for table in COUNTER_KEYS})
    return stale.select(
        "url_id",
        "old_owner_id",
        "owner_id",
        "time_rows",
        "dimension_rows",
        "year_clicks",
    )


def drop_deleted_links(store: Store, links: DataFrame) -> DataFrame:
    """Delete the counters, queued clicks and archived clicks of links that are missing from ``links``.

    The safety copy and the quarantine are unchanged. Reports the rows removed per link. Tables with no such rows are
    not rewritten. In the others, only candidates for deletion are shuffled, so raw clicks keep their order.
    """
    link_refs = (
        store.read(table).select("url_id", F.lit(table).alias("source"))
        for table in LINK_TABLES
    )
    rows_per_link = (
        reduce(DataFrame.union, link_refs)
        .filter("url_id IS NOT NULL")
        .groupBy("url_id")
        .agg(
            *(
                F.count_if(F.col("source") == table).alias(column)
                for table, column in LINK_TABLES.items()
            )
        )
    )
    deleted = checkpointed(rows_per_link.join(links, "url_id", "left_anti"))
    link_counts = deleted.agg(
        *(F.count_if(F.col(column) > 0) for column in LINK_TABLES.values())
    ).first()

    def exclude_deleted(table: str, link_count: int) -> DataFrame:
        deleted_keys = deleted.filter(F.col(LINK_TABLES[table]) > 0).select(
            "url_id", F.col(LINK_TABLES[table]).alias(KEY_LOAD)
        )
        return anti_lookup(store.read(table), deleted_keys, ["url_id"], link_count)

    publish_tables(
        store,
        {
            table: exclude_deleted(table, count)
            for table, count in zip(LINK_TABLES, link_counts)
            if count
        },
    )
    return deleted


def retract_week(store: Store, week: int | None = None) -> DataFrame:
    """Subtract the clicks of one archive week (by default the latest) from all counters.

    No rows are inserted, and rows with no clicks left are deleted. A week can be retracted only once. Returns the
    remaining time counters with the clicks ``removed`` from each.
    """
    archived = store.read("click_archive")
    week = archived.agg(F.max("archive_week")).first()[0] if week is None else week
    retracted_weeks = store.marks.get("retracted weeks", [])
    if week in retracted_weeks:
        raise StoreError(f"week {week} has been retracted already")
    week_clicks = countable(archived.filter(F.col("archive_week") == F.lit(week)))
    clicks = checkpointed(
        archive.get_latest_archived_clicks(week_clicks).select(*CLICK_SCHEMA.names)
    )

    dictionary = store.dictionary()
    spelling_counts = dictionaries.count_spellings_by_link(clicks)
    index = dictionaries.build_dictionary_index(dictionary)
    deltas = {
        "time_counts": clicks_by_period(clicks),
        "dimension_counts": dictionaries.dimension_deltas(
            spelling_counts, index, dictionaries.dimension_sizes(dictionary)
        ),
    }
    corrected = {
        table: merges.subtract_counts(store.read(table), deltas[table], key)
        for table, key in COUNTER_KEYS.items()
    }
    store.marks["retracted weeks"] = (
        retracted_weeks if week is None else [*retracted_weeks, week]
    )
    publish_tables(store, corrected)
    return corrected["time_counts"]


def restore_raw_clicks(store: Store) -> DataFrame:
    """Restore purged clicks from the archive to the queue. Returns the queue with each row's source in ``found_in``.

    The counters and checkpoint are unchanged, so the restored clicks are not counted again.
    """
    finish_purge(store)
    queue = store.read("click_queue")
    restored = store.append(
        "click_queue", archive.get_purged_clicks(store.read("click_archive"), queue)
    )
    store.publish()
    return queue.withColumn("found_in", F.lit("queue")).union(
        restored.withColumn("found_in", F.lit("archive"))
    )


def release_quarantine(
    store: Store,
    links: DataFrame,
    run_at: datetime,
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Count quarantined clicks whose only defect is a missing owner, using the link's current owner in ``links``.

    They stay in the quarantine and are copied to ``released_clicks``, which prevents double counting even if they are
    quarantined again. Nothing is expired and the checkpoint is unchanged. Returns the clicks released by this call.
    """
    ownerless = (
        store.read("quarantine")
        .filter("defect = 'no_owner' AND click_id IS NOT NULL")
        .drop("owner_id")
    )
    with_owner = countable(
        lookup(ownerless, links.select("url_id", "owner_id"), ["url_id"])
    )
    uncounted = with_owner.join(
        store.read("released_clicks"), "click_id", "left_anti"
    ).dropDuplicates(["click_id"])
    released = store.append("released_clicks", uncounted)
    if not released.isEmpty():
        CompactionRun(
            store, run_at, RunPolicy(expire=False, retention=retention)
        ).count(released)
    store.publish()
    return released


def rebucket_counters(store: Store, link_buckets: int) -> None:
    """Repartition the counters into a new number of link buckets, which is needed occasionally as a site grows."""
    if link_buckets < 1:
        raise ValueError(f"link_buckets must be positive, not {link_buckets}")
    store.link_buckets = link_buckets
    publish_tables(store, {table: store.read(table) for table in COUNTER_KEYS})


def compact_small_files(
    store: Store, tables: Sequence[str], target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the small files in ``tables``, such as tables that gain a folder with every run."""
    run_in_parallel(
        store.spark, *(partial(store.pack, table, target_bytes) for table in tables)
    )
    store.publish()
