"""Import and export data between a store and the URL shortener's database."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.operators.rollups import sum_counts
from clickfold.operators.run_log import log_position
from clickfold.plans.ingest import enqueue
from clickfold.plans.maintenance import publish_tables
from clickfold.schemas import DICTIONARY_TABLES, DIMENSION_KEY, DIMENSIONS, TIME_KEY
from clickfold.sources.database import APPLICATION_TABLES, Database
from clickfold.sources.store import Store
from clickfold.sources.tables import Tables


def _read_database_table(
    database: Database, table: str, above: int | None = None
) -> DataFrame:
    db_table, column_mapping = APPLICATION_TABLES[table]
    return database.read(
        db_table, key=next(iter(column_mapping)), above=above
    ).withColumnsRenamed(column_mapping)


def _write(database: Database, table: str, df: DataFrame) -> None:
    db_table, column_mapping = APPLICATION_TABLES[table]
    database.write(
        db_table,
        df.withColumnsRenamed(
            {store_col: db_col for db_col, store_col in column_mapping.items()}
        ),
    )


def import_counters(store: Store, database: Database) -> None:
    """Load the database's counters, dictionaries and run log into an empty store. Stop jobs that update them first."""
    store.require_empty()
    tables = {
        table: _read_database_table(database, table)
        for table in ("run_log", "time_counts", *DICTIONARY_TABLES.values())
    }
    counts = (
        _read_database_table(database, f"{name}_counts").withColumn(
            "dimension", F.lit(name)
        )
        for name in DIMENSIONS
    )
    publish_tables(
        store, {**tables, "dimension_counts": reduce(DataFrame.unionByName, counts)}
    )


def pull_clicks(store: Store, database: Database) -> None:
    """Enqueue the database's raw clicks above the highest id that the store has counted or queued."""
    high_water_mark = max(
        log_position(store.read("run_log")).checkpoint, store.queued_ids().hi
    )
    enqueue(store, _read_database_table(database, "click_queue", above=high_water_mark))
    store.publish()


def export_counters(tables: Tables, database: Database) -> None:
    """Write the counters (one row per key), dictionaries and run log as new tables in the application's schema.

    Export under a new prefix and then rename the tables into place, so the application never sees a partial export.
    """
    exports = {
        table: tables.read(table) for table in ("run_log", *DICTIONARY_TABLES.values())
    }
    exports["time_counts"] = sum_counts(tables.read("time_counts"), TIME_KEY)
    counts = sum_counts(tables.read("dimension_counts"), DIMENSION_KEY)
    for name in DIMENSIONS:
        exports[f"{name}_counts"] = counts.filter(F.col("dimension") == name).drop(
            "dimension"
        )
    for table, df in exports.items():
        _write(database, table, df)
