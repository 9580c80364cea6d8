"""CLI argument definitions and helpers that build settings from the parsed arguments."""

from argparse import Namespace
from dataclasses import fields, replace
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql.types import StructType

from clickfold import schemas
from clickfold.queries.catalog import all_queries
from clickfold.settings import (
    MANUAL_POLICY,
    DEFAULT_RETENTION,
    SCHEDULED_POLICY,
    Retention,
    RunPolicy,
)
from clickfold.sources.layout import LINK_BUCKETS

TABLES = (*schemas.RAW_TABLE_EXTRA_FIELDS, *schemas.FIXED_TABLE_SCHEMAS)
MONITORS = (
    "site-traffic",
    "hourly-link-clicks",
    "click-floods",
    "new-referrers",
    "dead-link-clicks",
)


def minutes(text: str) -> timedelta:
    """Parse a duration given in minutes."""
    return timedelta(minutes=float(text))


def positive(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


ARGUMENTS = {
    "store": {"help": "root folder of the statistics store"},
    "source": {"help": "file or folder to read"},
    "target": {"help": "new folder to write"},
    "data": {"help": "a store, or a folder of <table>.parquet"},
    "links": {"help": "Parquet table of the application's links"},
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "one of those listed below",
    },
    "monitor": {"choices": MONITORS},
    "folder": {"help": "folder that keeps the monitor's progress and results"},
    "url": {"help": "JDBC address of the application's database"},
    "--source": {
        "help": "folder in which Parquet files of clicks arrive; without it, only show the results so far"
    },
    "--data": {
        "help": "a store, or a folder of <table>.parquet, with the referrer dictionary or the links"
    },
    "--out": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "--run-at": {
        "type": datetime.fromisoformat,
        "help": "time of the run, in the zone of the clicks (default: now)",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "help": "last fully counted day (default: the day before the run)",
    },
    "--link": {"type": int, "dest": "url_id", "help": "only this link"},
    "--owner": {"type": int, "dest": "owner_id", "help": "only this owner"},
    "--link-buckets": {
        "type": positive,
        "default": LINK_BUCKETS,
        "help": "folders that the counters are dealt into",
    },
    "--since": {
        "type": positive,
        "required": True,
        "help": "the version of the store that was last handed over",
    },
    "--grace": {
        "type": minutes,
        "default": "60",
        "help": "minutes to keep superseded data (default: %(default)s)",
    },
    "--reclaim": {
        "type": minutes,
        "metavar": "GRACE",
        "help": "remove what this command wrote once it has been superseded for so many minutes",
    },
    "--append-increments": {
        "action": "store_true",
        "help": "rewrite the counters once a day, and append in between",
    },
    "--up-to": {"type": int, "help": "highest click id to count (default: all)"},
    "--tables": {
        "nargs": "+",
        "choices": TABLES,
        "metavar": "TABLE",
        "help": "the tables to work on (default: all that a store has)",
    },
    "--partition": {
        "help": "column that names the folders of the source, which are kept apart"
    },
    "--span": {
        "type": int,
        "help": "click ids per run, 0 for all (default: 200000, or 400000 with --manual)",
    },
    "--manual": {
        "action": "store_true",
        "help": "purge all processed rows; do not archive or expire",
    },
    "--catch-up": {
        "action": "store_true",
        "help": "repeat runs until the queue is empty",
    },
    "--maintenance": {
        "action": "store_true",
        "help": "the site is in maintenance: change and log nothing",
    },
    "--no-safety-copy": {
        "action": "store_true",
        "help": "keep purged rows only in the weekly archive",
    },
    "--archive": {
        "action": "store_true",
        "help": "also copy the clicks to the weekly archive",
    },
    "--archive-floor": {
        "type": int,
        "default": 0,
        "help": "purge rows below this id without archiving them",
    },
    "--admit-days": {
        "type": int,
        "default": DEFAULT_RETENTION.admit_days,
        "help": "age up to which a day row may open",
    },
    "--keep-days": {
        "type": int,
        "default": DEFAULT_RETENTION.keep_days,
        "help": "retention of day rows",
    },
    "--keep-months": {
        "type": int,
        "default": DEFAULT_RETENTION.keep_months,
        "help": "retention of month rows",
    },
    "--log-days": {
        "type": int,
        "default": DEFAULT_RETENTION.log_days,
        "help": "retention of the run log",
    },
    "--text": {
        "action": "store_true",
        "help": "the files are tab-separated dumps, not Parquet",
    },
    "--extra-columns": {
        "default": "visitor string",
        "help": "columns after the standard eight (default: %(default)s)",
    },
    "--interval": {
        "help": "such as '5 minutes', to run until stopped (default: until the input is used up)"
    },
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "most files in one micro-batch",
    },
    "--week": {"type": int, "help": "archive week (default: the latest)"},
    "--prefix": {"default": "", "help": "prefix of the table names"},
    "--options": {
        "type": Path,
        "help": "JSON file of JDBC options, such as user and password",
    },
}

RUN_OPTIONS = (
    "--span",
    "--manual",
    "--catch-up",
    "--maintenance",
    "--no-safety-copy",
    "--archive-floor",
)
STORAGE_OPTIONS = ("--append-increments", "--reclaim")
RETENTION_OPTIONS = ("--admit-days", "--keep-days", "--keep-months", "--log-days")
STREAM_OPTIONS = ("--extra-columns", "--interval", "--files-per-batch")
DATABASE_OPTIONS = ("url", "--prefix", "--options")


def retention(args: Namespace) -> Retention:
    """Build the retention policy from the parsed ``RETENTION_OPTIONS``."""
    return Retention(
        **{field.name: getattr(args, field.name) for field in fields(Retention)}
    )


def build_run_policy(args: Namespace) -> RunPolicy:
    """Build the run policy from the parsed ``RUN_OPTIONS``, ``STORAGE_OPTIONS`` and ``RETENTION_OPTIONS``."""
    base_policy = MANUAL_POLICY if args.manual else SCHEDULED_POLICY
    return replace(
        base_policy,
        span=base_policy.span if args.span is None else args.span or None,
        safety_copy=base_policy.safety_copy and not args.no_safety_copy,
        archive_floor=args.archive_floor,
        append_increments=args.append_increments,
        retention=retention(args),
    )


def click_schema(args: Namespace) -> StructType:
    """Return the standard click schema extended with ``--extra-columns``."""
    extra_schema = (
        StructType.fromDDL(args.extra_columns) if args.extra_columns else StructType()
    )
    return schemas.extend_click_schema(schemas.CLICK_SCHEMA, extra_schema)
