"""Standalone merge steps: merge clicks into a subset of the counters and write the table to a plain folder.

Output tables have their declared schema and include all unaffected rows, so the folder can be read like any other.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.operators import dictionaries, merges
from clickfold.operators.rollups import clicks_by_period
from clickfold.runtime import checkpointed, run_in_parallel, staging
from clickfold.schemas import DICTIONARY_TABLES, DIMENSIONS, get_table_schema
from clickfold.sources.tables import Tables


def merge_time_grains(
    tables: Tables, clicks: DataFrame, grains: Sequence[int], as_of: date, folder: str
) -> DataFrame:
    """Write ``time_counts`` with ``clicks`` merged into ``grains``. Returns those grains with the clicks ``added``."""
    stored = tables.read("time_counts")
    is_selected = F.col("grain").isin(*grains)
    merged = checkpointed(
        merges.merge_time_counts(
            stored.filter(is_selected), clicks_by_period(clicks, grains), as_of
        )
    )
    _write(
        "time_counts",
        merged.drop("added").unionByName(stored.filter(~is_selected)),
        folder,
    )
    return merged


def merge_dimension_values(
    tables: Tables, clicks: DataFrame, dimensions: Sequence[str], folder: str
) -> DataFrame:
    """Write ``dimension_counts`` with ``clicks`` merged into ``dimensions``, along with their updated dictionaries.

    Returns the counters for those dimensions with the clicks ``added``.
    """
    dictionary = tables.dictionary(dimensions)
    stored = tables.read("dimension_counts")
    is_selected = F.col("dimension").isin(*dimensions)

    def merge_and_write(delta: DataFrame) -> DataFrame:
        merged = checkpointed(
            merges.merge_dimension_counts(stored.filter(is_selected), delta)
        )
        _write(
            "dimension_counts",
            merged.drop("added").unionByName(stored.filter(~is_selected)),
            folder,
        )
        return merged

    with staging(
        dictionaries.count_spellings_by_link(clicks, dimensions)
    ) as spelling_counts:
        assignment = dictionaries.assign_ids(
            dictionaries.sum_across_links(spelling_counts), dictionary, stored
        )
        return run_in_parallel(
            tables.spark,
            partial(
                merge_and_write,
                dictionaries.dimension_deltas(
                    spelling_counts, assignment.ids, assignment.sizes, dimensions
                ),
            ),
            partial(
                write_dictionaries,
                dictionary.unionByName(assignment.new_entries),
                folder,
                dimensions,
            ),
        )[0]


def write_dictionaries(
    dictionary: DataFrame, folder: str, dimensions: Sequence[str] = DIMENSIONS
) -> None:
    """Write a combined ``dictionary`` as one table for each of ``dimensions``."""
    tables = {
        DICTIONARY_TABLES[name]: dictionaries.of_dimensions(dictionary, [name])
        for name in dimensions
    }
    run_in_parallel(
        dictionary.sparkSession,
        *(partial(_write, table, rows, folder) for table, rows in tables.items()),
    )


def _write(table: str, rows: DataFrame, folder: str) -> None:
    rows.to(get_table_schema(table)).write.parquet(f"{folder}/{table}.parquet")
