"""Unified views of both counter tables, for exporting and comparing stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.functions.periods import grain_name
from clickfold.operators.dictionaries import decode_counts
from clickfold.operators.joins import weighted_row_count
from clickfold.schemas import COUNTER_KEYS
from clickfold.sources.tables import Tables


def normalize_time_counts(time_counts: DataFrame, *extra_cols: str) -> DataFrame:
    """Project time counters to the common schema (url_id, counter, item, owner_id, clicks).

    ``counter`` is the grain name and ``item`` is the period's start date.
    """
    counter = grain_name(F.col("grain")).alias("counter")
    item = F.col("bucket").cast("string").alias("item")
    return time_counts.select(
        "url_id", counter, item, "owner_id", "clicks", *extra_cols
    )


def normalize_dimension_counts(
    dimension_counts: DataFrame, item_col: str, *extra_cols: str
) -> DataFrame:
    """Project dimension counters to the schema of :func:`normalize_time_counts`, casting ``item_col`` to string."""
    columns = (
        "url_id",
        "dimension AS counter",
        f"string({item_col}) AS item",
        "owner_id",
        "clicks",
        *extra_cols,
    )
    return dimension_counts.selectExpr(*columns)


def list_counters(
    time_counts: DataFrame,
    dimension_counts: DataFrame,
    dictionary: DataFrame,
    previous_counts: DataFrame | None = None,
) -> DataFrame:
    """List all counts by link, counter and period or value, excluding ids with no dictionary value.

    Counts for ids that decode to the same value are summed. If ``previous_counts`` (the dimension counters before
    a run) is given, each sum keeps its previous owner, just as a single counter does.
    """
    has_duplicates = F.expr("count(value) > count(DISTINCT rtrim(value)) AS has_twins")
    dict_stats = (
        dictionary.groupBy("dimension")
        .agg(weighted_row_count(dictionary).alias("size"), has_duplicates)
        .collect()
    )
    counts = dimension_counts.selectExpr("*", "bigint(NULL) AS stored_owner")
    if previous_counts is not None and any(row.has_twins for row in dict_stats):
        counts = counts.unionByName(
            previous_counts.withColumns(
                {"clicks": F.lit(0), "stored_owner": F.col("owner_id")}
            )
        )
    decoded = decode_counts(
        counts, dictionary, {row.dimension: row.size for row in dict_stats}
    )
    dimension_rows = normalize_dimension_counts(decoded, "value", "stored_owner")
    combined = dimension_rows.unionByName(
        normalize_time_counts(time_counts), allowMissingColumns=True
    )
    return combined.groupBy("url_id", "counter", "item").agg(
        F.expr("coalesce(min(stored_owner), min(owner_id)) AS owner_id"),
        F.sum("clicks").alias("clicks"),
    )


def summarize_counters(
    time_counts: DataFrame, dimension_counts: DataFrame, unique_keys: bool = False
) -> DataFrame:
    """Return the number of distinct periods or values and the total clicks for each link and counter.

    Set ``unique_keys`` if the tables have no duplicate keys, to avoid the full shuffle of a distinct count.
    """
    time_rows = time_counts.select(
        "url_id", grain_name(F.col("grain")), F.unix_date("bucket"), "clicks"
    )
    dimension_rows = dimension_counts.selectExpr(
        "url_id", "dimension AS counter", "value_id AS entry", "clicks"
    )
    by_counter = dimension_rows.union(time_rows).groupBy("url_id", "counter")
    entry_count = F.count("entry") if unique_keys else F.count_distinct("entry")
    return by_counter.agg(entry_count.alias("entries"), F.sum("clicks").alias("clicks"))


def look_up_counters(
    tables: Tables, url_id: int | None = None, owner_id: int | None = None
) -> DataFrame:
    """Run :func:`summarize_counters` for one link or one owner. An unknown id returns no rows.

    In a store, a link lookup reads only that link's bucket, and an owner filter skips other owners' data pages.
    """
    return summarize_counters(
        *(tables.read_only(table, url_id, owner_id) for table in COUNTER_KEYS)
    )


def list_counter_changes(
    time_changes: DataFrame, dimension_changes: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """List the changes to both counter tables by link, counter and period or value."""
    time_rows, dimension_rows = (
        df.withColumnRenamed("new_clicks", "clicks")
        for df in (time_changes, dimension_changes)
    )
    extra_cols = ("action", "old_clicks")
    changes = normalize_time_counts(time_rows, *extra_cols).union(
        normalize_dimension_counts(
            decode_counts(dimension_rows, dictionary), "value", *extra_cols
        )
    )
    return changes.selectExpr(
        "url_id",
        "counter",
        "item",
        "action",
        "owner_id",
        "old_clicks",
        "clicks AS new_clicks",
    )


def aggregate_merged_by_value(
    merged_counts: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Aggregate merged dimension counters by decoded value instead of id. A stored owner takes precedence."""
    stored_owner = F.min(F.when(F.col("clicks") > F.col("added"), F.col("owner_id")))
    return (
        decode_counts(merged_counts, dictionary)
        .groupBy("url_id", "dimension", "value")
        .agg(
            F.coalesce(stored_owner, F.min("owner_id")).alias("owner_id"),
            F.sum("clicks").alias("clicks"),
            F.sum("added").alias("added"),
        )
    )
