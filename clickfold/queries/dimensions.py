"""Queries for the dictionaries and the all-time counters by browser, operating system, country and referrer."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickfold.functions import text
from clickfold.operators import dictionaries
from clickfold.plans.backfill import backfill
from clickfold.plans.consolidation import merge_store
from clickfold.plans.fold import get_reserved_ids
from clickfold.plans.single_merges import merge_dimension_values, write_dictionaries
from clickfold.queries.inputs import (
    DICTIONARY_TABLE_NAMES,
    RUN_AT,
    read_valid_history,
    pending,
    read,
    working_store,
)
from clickfold.reports.counters import aggregate_merged_by_value
from clickfold.runtime import run_in_parallel, new_scratch_folder
from clickfold.schemas import DIMENSIONS, LABEL_DIMENSIONS
from clickfold.sources.layout import write_table
from clickfold.sources.store import open_tables
from clickfold.sources.tables import open_folder_tables


def _to_origin_counts(counts: DataFrame) -> DataFrame:
    return counts.drop("dimension").withColumnRenamed("value", "origin")


def referrer_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referrer origin of each historical click."""
    return read(spark, data_dir, "click_history").select(
        "click_id", text.referrer_origin().alias("origin")
    )


def match_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct spelling in the click history with its normalized match key."""
    return dictionaries.with_match_key(
        dictionaries.truncate_values(
            dictionaries.texts(read(spark, data_dir, "click_history"))
        ).distinct()
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical clicks per distinct dimension value, using the spelling that sorts first."""
    return dictionaries.distinct_values(read(spark, data_dir, "click_history")).drop(
        "match_key"
    )


def build_dictionary(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Build dictionaries from the click history, assigning ids from 1 in alphabetical order."""
    dictionary = dictionaries.build_dictionary(
        read(spark, data_dir, "click_history"), dimensions
    )
    written = write_table(
        dictionary, new_scratch_folder(spark, "dictionaries"), ["dimension"]
    )
    return written.select("dimension", "value", "value_id")


def build_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the browser, operating system and country dictionaries from the click history."""
    return build_dictionary(spark, data_dir, LABEL_DIMENSIONS)


def build_referrer_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the referrer dictionary from the click history, with dense ids at any cardinality."""
    return build_dictionary(spark, data_dir, ["referrer"]).drop("dimension")


def extend_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the dictionary entries that pending clicks would add, with the ids they would be assigned."""
    tables = open_tables(spark, data_dir)
    values = dictionaries.spellings(pending(tables))
    return dictionaries.assign_ids(
        values, tables.dictionary(), get_reserved_ids(tables)
    ).new_entries


def extend_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all four dictionaries plus new values from pending clicks, which have a null ``stored_id``."""
    tables = open_tables(spark, data_dir)
    extended = dictionaries.extend_dictionary(tables.dictionary(), pending(tables))
    write_dictionaries(extended, new_scratch_folder(spark, "tables"))
    return extended.selectExpr(
        "dimension", "value", "if(is_new, NULL, value_id) AS stored_id", "value_id"
    )


def encode_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click history with dimension values replaced by ids from the stored dictionaries."""
    tables = open_tables(spark, data_dir)
    clicks = tables.read("click_history").select(
        "click_id", "url_id", "clicked_at", *DIMENSIONS
    )
    return dictionaries.encode_clicks(clicks, tables.dictionary())


def encode_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per queued click and dimension whose value is in the stored dictionary."""
    tables = open_tables(spark, data_dir)
    return dictionaries.encode_dimension(
        tables.read("click_queue"), tables.dictionary()
    )


def clicks_by_dimension(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = LABEL_DIMENSIONS
) -> DataFrame:
    """Count historical clicks per link by browser, by operating system and by country."""
    return dictionaries.clicks_by_value(read_valid_history(spark, data_dir), dimensions)


def clicks_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical clicks per link and browser."""
    return clicks_by_dimension(spark, data_dir, ["browser"]).drop("dimension")


def clicks_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical clicks per link and operating system."""
    return clicks_by_dimension(spark, data_dir, ["os"]).drop("dimension")


def clicks_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical clicks per link and country."""
    return clicks_by_dimension(spark, data_dir, ["country"]).drop("dimension")


def clicks_by_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical clicks per link and referrer origin."""
    return _to_origin_counts(clicks_by_dimension(spark, data_dir, ["referrer"]))


def merge_dimension_counts(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = LABEL_DIMENSIONS
) -> DataFrame:
    """Merge pending clicks into the browser, OS and country counters and write them with the updated dictionaries."""
    tables = open_tables(spark, data_dir)
    folder = new_scratch_folder(spark, "tables")
    merged = merge_dimension_values(tables, pending(tables), dimensions, folder)
    return aggregate_merged_by_value(
        merged, open_folder_tables(spark, folder).dictionary(dimensions)
    )


def merge_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending clicks into the browser counters."""
    return merge_dimension_counts(spark, data_dir, ["browser"]).drop("dimension")


def merge_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending clicks into the operating system counters."""
    return merge_dimension_counts(spark, data_dir, ["os"]).drop("dimension")


def merge_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending clicks into the country counters."""
    return merge_dimension_counts(spark, data_dir, ["country"]).drop("dimension")


def merge_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending clicks into the referrer counters, returning the same columns as the other dimensions."""
    return merge_dimension_counts(spark, data_dir, ["referrer"]).drop("dimension")


def merge_referrer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending clicks into the counters per link and referrer origin, regardless of dictionary size."""
    return _to_origin_counts(merge_referrer(spark, data_dir))


def merge_counter_stores(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Backfill the click history into a separate store, merge that store in, and return the dimension counters."""
    history_paths = open_tables(spark, data_dir).locations("click_history")
    store, history_store = run_in_parallel(
        spark,
        partial(
            working_store,
            spark,
            data_dir,
            ["dimension_counts", *DICTIONARY_TABLE_NAMES],
        ),
        partial(
            backfill, spark, history_paths, new_scratch_folder(spark, "store"), run_at
        ),
    )
    merged = aggregate_merged_by_value(
        merge_store(store, history_store), store.dictionary()
    )
    return merged.selectExpr(
        "url_id", "dimension", "value", "clicks", "added AS imported"
    )
