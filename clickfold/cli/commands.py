"""CLI command handlers. Each function provides a command's name and help text, and may return a report DataFrame."""

import json
import sys
from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from clickfold.cli import arguments
from clickfold.cli.arguments import (
    DATABASE_OPTIONS,
    RETENTION_OPTIONS,
    RUN_OPTIONS,
    STORAGE_OPTIONS,
    STREAM_OPTIONS,
)
from clickfold.operators.clicks import cast_clicks
from clickfold.plans import (
    backfill,
    changes,
    compaction,
    consolidation,
    exchange,
    ingest,
    maintenance,
    reclaim,
)
from clickfold.queries.catalog import all_queries
from clickfold.queries.inputs import read
from clickfold.reports.counters import look_up_counters
from clickfold.reports.storage import summarize_storage_usage
from clickfold.schemas import COUNTER_KEYS, STORE_TABLES
from clickfold.settings import STREAMING_POLICY, Retention
from clickfold.sources import layout
from clickfold.sources.database import Database
from clickfold.sources.dumps import write_dump
from clickfold.sources.store import Store, open_store, open_tables
from clickfold.sources.tables import Tables
from clickfold.streaming import monitors
from clickfold.streaming.compaction import hand_back, start_archiving, start_compaction
from clickfold.streaming.runner import read_click_stream

Action = Callable[[SparkSession, Namespace], DataFrame | None]

COMMANDS: dict[str, tuple[Action, tuple[str, ...]]] = {}


def command(*arg_names: str) -> Callable[[Action], Action]:
    """Register the decorated function as a command that accepts the arguments in ``arg_names``."""

    def register(action: Action) -> Action:
        COMMANDS[action.__name__.strip("_").replace("_", "-")] = action, arg_names
        return action

    return register


def _read_source_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_click_stream(
        spark, args.source, arguments.click_schema(args), args.files_per_batch
    )


def _read_links(spark: SparkSession, args: Namespace) -> DataFrame:
    tables = Tables(spark, {"short_links": [args.links]})
    tables.checked_schema("short_links")
    return tables.read("short_links")


def _open_database(spark: SparkSession, args: Namespace) -> Database:
    return Database(
        spark,
        args.url,
        args.prefix,
        json.loads(args.options.read_text()) if args.options else {},
    )


def _reclaim_if_requested(spark: SparkSession, args: Namespace) -> None:
    if args.reclaim is not None:
        reclaim.reclaim(open_store(spark, args.store), args.reclaim)


@command("store", "source", "--run-at", "--up-to", "--link-buckets", *RETENTION_OPTIONS)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a new store from historical raw clicks."""
    retention = arguments.retention(args)
    backfill.backfill(
        spark,
        args.source,
        args.store,
        args.run_at,
        args.up_to,
        retention,
        args.link_buckets,
    )


@command("store", "source", "--tables")
def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a store from a directory of existing Parquet tables."""
    store = Store(spark, args.store)
    store.adopt(open_tables(spark, args.source), args.tables or STORE_TABLES)
    store.publish()


@command("store", "source", "--text", "--extra-columns")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Ingest clicks into the queue, skipping files that were already loaded."""
    load_fn = ingest.load_dump if args.text else ingest.load_parquet
    load_fn(spark, args.source, args.store, arguments.click_schema(args))


@command("store", "links")
def _load_links(spark: SparkSession, args: Namespace) -> None:
    """Copy the application's links table into a store for the reports that need it."""
    maintenance.publish_tables(
        open_store(spark, args.store), {"short_links": _read_links(spark, args)}
    )


@command("store", "--run-at", *RUN_OPTIONS, *STORAGE_OPTIONS, *RETENTION_OPTIONS)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Aggregate queued clicks into the counters, then archive and purge them."""
    policy = arguments.build_run_policy(args)
    if args.catch_up and not args.maintenance:
        compaction.catch_up(
            spark,
            args.store,
            args.run_at,
            policy,
            lambda report: _reclaim_if_requested(spark, args),
        )
    elif compaction.compact(
        spark, args.store, args.run_at, policy, paused=args.maintenance
    ):
        _reclaim_if_requested(spark, args)


@command(
    "store",
    "source",
    "--archive",
    *STREAM_OPTIONS,
    *STORAGE_OPTIONS,
    *RETENTION_OPTIONS,
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Aggregate clicks into the counters as new files arrive."""
    overrides = {"archive": args.archive, "append_increments": args.append_increments}
    start_compaction(
        _read_source_stream(spark, args),
        args.store,
        policy=replace(
            STREAMING_POLICY, **overrides, retention=arguments.retention(args)
        ),
        interval=args.interval,
        after_batch=lambda batch_id: _reclaim_if_requested(spark, args),
    ).awaitTermination()


@command("store", "source", *STREAM_OPTIONS)
def _stream_archive(spark: SparkSession, args: Namespace) -> None:
    """Copy clicks to the weekly archive as new files arrive."""
    start_archiving(
        _read_source_stream(spark, args), args.store, interval=args.interval
    ).awaitTermination()


@command("store")
def _hand_back(spark: SparkSession, args: Namespace) -> None:
    """Re-enable scheduled runs after a streaming job has stopped."""
    hand_back(open_store(spark, args.store))


def _resolve_monitor(spark: SparkSession, args: Namespace) -> monitors.Monitor:
    match args.monitor:
        case "site-traffic":
            return monitors.SiteTraffic(spark, args.folder)
        case "hourly-link-clicks":
            return monitors.HourlyLinkClicks(spark, args.folder)
        case "click-floods":
            return monitors.ClickFloodMonitor(spark, args.folder)
        case "new-referrers" if args.data:
            return monitors.NewReferrerMonitor(
                spark, args.folder, read(spark, args.data, "dict_referrer")
            )
        case "dead-link-clicks" if args.data:
            return monitors.DeadLinkClicksMonitor(
                spark, args.folder, lambda: read(spark, args.data, "short_links")
            )
    raise SystemExit(f"clickfold: {args.monitor} needs --data")


@command("monitor", "folder", "--source", "--data", "--out", *STREAM_OPTIONS)
def _monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain running totals over the click stream."""
    monitor = _resolve_monitor(spark, args)
    if args.source:
        monitor.start(
            _read_source_stream(spark, args), args.interval
        ).awaitTermination()
    return monitor.result()


@command("query", "data", "--run-at", "--last-day", "--link", "--owner", "--out")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report, or dry-run a job on a working copy."""
    query = all_queries()[args.query]
    query_params = signature(query).parameters
    date_args = {
        "run_at": args.run_at,
        "last_day": args.last_day or args.run_at.date() - timedelta(days=1),
    }
    id_filters = {
        name: getattr(args, name)
        for name in ("url_id", "owner_id")
        if getattr(args, name) is not None
    }
    if unsupported := id_filters.keys() - query_params:
        raise SystemExit(
            f"clickfold: {args.query} cannot be limited by {' or '.join(sorted(unsupported))}"
        )
    return query(
        spark,
        args.data,
        **id_filters,
        **{k: v for k, v in date_args.items() if k in query_params},
    )


@command("data", "--link", "--owner", "--out")
def _lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Summarize the counters for a single link or owner."""
    return look_up_counters(open_tables(spark, args.data), args.url_id, args.owner_id)


@command("store")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Merge counter rows with duplicate keys into one row per key."""
    maintenance.merge_duplicate_keys(open_store(spark, args.store))


@command("store", "--out")
def _raise_short_periods(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repair monthly and yearly counts that are lower than the sum of their days or months."""
    return maintenance.repair_undercounted_periods(open_store(spark, args.store))


@command("store", "--out")
def _vacuum(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove dictionary entries that no counter references."""
    return maintenance.vacuum_dictionaries(open_store(spark, args.store))


@command("store", "links", "--out")
def _reassign_owners(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reassign counters to each link's current owner."""
    return maintenance.reassign_owners(
        open_store(spark, args.store), _read_links(spark, args)
    )


@command("store", "links", "--out")
def _drop_deleted_links(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove the counters and raw clicks of deleted links."""
    return maintenance.drop_deleted_links(
        open_store(spark, args.store), _read_links(spark, args)
    )


@command("store", "--week", "--out")
def _retract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Subtract an archived week from the counters."""
    return maintenance.retract_week(open_store(spark, args.store), args.week)


@command("store", "--out")
def _restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restore archived clicks to the queue."""
    return maintenance.restore_raw_clicks(open_store(spark, args.store))


@command("store", "links", "--run-at", "--admit-days", "--out")
def _release(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reprocess quarantined clicks whose missing owner can be resolved from the links table."""
    store = open_store(spark, args.store)
    retention = Retention(admit_days=args.admit_days)
    return maintenance.release_quarantine(
        store, _read_links(spark, args), args.run_at, retention
    )


@command("store", "source", "--out")
def _absorb(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge another store's counters into this store."""
    return consolidation.merge_store(
        open_store(spark, args.store), open_store(spark, args.source)
    )


@command("store", "--tables")
def _pack(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in a store."""
    store = open_store(spark, args.store)
    maintenance.compact_small_files(store, args.tables or list(store.paths))


@command("store", "--link-buckets")
def _rebucket(spark: SparkSession, args: Namespace) -> None:
    """Repartition the counters into a different number of link buckets."""
    maintenance.rebucket_counters(open_store(spark, args.store), args.link_buckets)


@command("store", "--tables", "--out")
def _usage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare each table's live row count with the number of rows on disk."""
    store = open_store(spark, args.store)
    return summarize_storage_usage(store, args.tables or list(store.paths))


@command("store", "--grace")
def _obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the files and directories in a store that are safe to delete."""
    unused_paths = reclaim.find_unused_paths(open_store(spark, args.store), args.grace)
    for path in (*unused_paths.versions, *unused_paths.folders):
        print(path)
    for path in unused_paths.inputs:
        print(f"the store no longer needs its input {path}", file=sys.stderr)


@command("store", "target", "--since")
def _changes(spark: SparkSession, args: Namespace) -> None:
    """Export the changes since a given version and print the current version."""
    store = open_store(spark, args.store)
    if not store.files.exists(store.version_file(args.since)):
        raise SystemExit(f"clickfold: {store.root} has no version {args.since}")
    changes.export_changes(Store(spark, args.store, args.since), store, args.target)
    print(store.version)


@command("source", "target")
def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate raw clicks to a copy with 64-bit ids and length-limited text columns."""
    ingest.migrate_raw_clicks(spark.read.parquet(args.source), args.target)


@command("source", "target", "--extra-columns")
def _dump(spark: SparkSession, args: Namespace) -> None:
    """Export raw clicks in the text format that 'load --text' reads."""
    write_dump(
        cast_clicks(spark.read.parquet(args.source)).select(
            *arguments.click_schema(args).names
        ),
        args.target,
    )


@command("source", "target", "--partition")
def _merge_files(spark: SparkSession, args: Namespace) -> None:
    """Copy any Parquet directory, compacting its small files into fewer large ones."""
    layout.compact_table(
        spark,
        args.source,
        args.target,
        spark.read.parquet(args.source).schema,
        args.partition,
    )


@command("data", "target")
def _cluster(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the counters clustered for lookups by grain, date, owner and link."""
    tables = open_tables(spark, args.data)
    for table in COUNTER_KEYS:
        layout.cluster_counter_table(
            tables.read(table), table, f"{args.target}/{table}.parquet"
        )


@command("store", *DATABASE_OPTIONS)
def _import(spark: SparkSession, args: Namespace) -> None:
    """Initialize a store from the counters in the application's database."""
    exchange.import_counters(Store(spark, args.store), _open_database(spark, args))


@command("store", *DATABASE_OPTIONS)
def _pull(spark: SparkSession, args: Namespace) -> None:
    """Ingest new clicks from the application's database into the queue."""
    exchange.pull_clicks(Store(spark, args.store), _open_database(spark, args))


@command("store", *DATABASE_OPTIONS)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the counters to new tables in the application's database."""
    exchange.export_counters(open_store(spark, args.store), _open_database(spark, args))
