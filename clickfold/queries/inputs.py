"""Default dates and shared input helpers for the queries."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clickfold.operators.batches import pending_clicks
from clickfold.operators.clicks import countable
from clickfold.operators.run_log import log_position
from clickfold.runtime import new_scratch_folder
from clickfold.schemas import COUNTER_KEYS, DICTIONARY_TABLES
from clickfold.sources.store import Store, open_tables
from clickfold.sources.tables import Tables

# Queries take their dates as arguments instead of reading the wall clock, so results are reproducible.
RUN_AT = datetime(2024, 3, 15, 12)
# The last day fully covered by the stored counters.
LAST_DAY = date(2024, 2, 29)

COUNTER_TABLE_NAMES = tuple(COUNTER_KEYS)
DICTIONARY_TABLE_NAMES = tuple(DICTIONARY_TABLES.values())


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return open_tables(spark, data_dir).read(table_name)


def read_valid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the click history, keeping only valid clicks."""
    return countable(read(spark, data_dir, "click_history"))


def pending(tables: Tables) -> DataFrame:
    """Return the valid queued clicks that have not been processed yet."""
    return pending_clicks(tables.read("click_queue"), tables.read("run_log"))


def checkpoint(tables: Tables) -> int:
    """Return the highest click id covered by the counters."""
    return log_position(tables.read("run_log")).checkpoint


def working_store(
    spark: SparkSession, data_dir: str, tables: Sequence[str], copy: bool = False
) -> Store:
    """Create a writable scratch store from the ``tables`` in ``data_dir``, copying them if ``copy`` is set."""
    store = Store(spark, new_scratch_folder(spark, "store"))
    store.adopt(open_tables(spark, data_dir), tables, copy)
    store.publish()
    return store
