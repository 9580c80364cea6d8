"""Dictionary encoding of browsers, operating systems, countries and referring sites, and the counters keyed by them.

All dimensions share one query plan: a dictionary has (dimension, value_id, value) rows for any number of dimensions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.functions.text import (
    dimension_text,
    length_limit,
    match_key,
    untruncated_text,
)
from clickfold.operators.joins import (
    KEY_LOAD,
    fits_broadcast,
    lookup,
    bloom_prefilter,
    weighted_row_count,
)
from clickfold.operators.ordering import number_rows
from clickfold.operators.rollups import count_clicks, sum_counts
from clickfold.runtime import checkpointed, run_in_parallel, stage_to_parquet
from clickfold.schemas import DIMENSION_KEY, DIMENSIONS

VALUE_KEY = ("dimension", "match_key")
ENTRY_KEY = ("dimension", "value_id")
ENTRY_COLUMNS = (*ENTRY_KEY, "value")


def texts(
    clicks: DataFrame, dimensions: Sequence[str] = DIMENSIONS, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per click and non-null dimension, with the untruncated ``text`` and the ``keep`` columns."""
    wide_df = clicks.select(
        *keep, *(untruncated_text(name).alias(name) for name in dimensions)
    )
    return wide_df.unpivot(list(keep), list(dimensions), "dimension", "text").filter(
        "text IS NOT NULL"
    )


def truncate_values(rows: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``value`` truncated to the dimension's length limit."""
    return rows.withColumn(
        "value", F.substring("text", 1, length_limit("dimension"))
    ).drop("text")


def with_match_key(values: DataFrame) -> DataFrame:
    """Add the ``match_key`` of ``value``, which must not be null."""
    # A nullable join key adds a null filter that is pushed below aggregations and normalises every raw row again.
    return values.withColumn("match_key", F.coalesce(match_key("value"), F.lit("")))


def spellings(clicks: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Count ``clicks`` per (dimension, value), preserving the original spelling.

    Truncation runs after aggregation to avoid doing it per raw row, so over-length texts may yield duplicate values.
    """
    return truncate_values(
        texts(clicks, dimensions)
        .groupBy("dimension", "text")
        .agg(F.expr("count(*) AS clicks"))
    )


def count_spellings_by_link(
    clicks: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute :func:`spellings` per link, with the minimum owner id and the ``match_key``.

    Dictionaries and dimension counters need nothing else from the clicks, so a job that stages this scans them once.
    Aggregation runs first, so texts are normalised once per link rather than once per click.
    """
    rows = texts(clicks, dimensions, keep=["url_id", "owner_id"])
    return with_match_key(
        truncate_values(count_clicks(rows, ["url_id", "dimension", "text"]))
    )


def distinct_values(
    clicks: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return one row per dimension and match key, with its clicks and minimum right-trimmed spelling as ``value``."""
    return select_canonical_spellings(with_match_key(spellings(clicks, dimensions)))


def select_canonical_spellings(values: DataFrame) -> DataFrame:
    """Compute :func:`distinct_values` from (dimension, match_key, value, clicks) rows."""
    return values.groupBy(*VALUE_KEY).agg(
        F.expr("min(rtrim(value)) AS value"), F.expr("sum(clicks) AS clicks")
    )


def sum_across_links(spelling_counts: DataFrame) -> DataFrame:
    """Sum :func:`count_spellings_by_link` across links. Unlike selecting a canonical spelling, this needs no sort."""
    return spelling_counts.groupBy(*VALUE_KEY, "value").agg(
        F.expr("sum(clicks) AS clicks")
    )


def build_dictionary_index(dictionary: DataFrame) -> DataFrame:
    """Map each match key to its value id, using the lowest id when the dictionary has duplicates."""
    return (
        with_match_key(dictionary.filter("value IS NOT NULL"))
        .groupBy(*VALUE_KEY)
        .agg(F.expr("min(value_id) AS value_id"))
    )


def build_dictionary(
    clicks: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Assign consecutive ids from 1 to the distinct values of each dimension, ordered by match key."""
    numbered = number_rows(
        distinct_values(clicks, dimensions), ["match_key"], within=["dimension"]
    )
    return numbered.selectExpr("dimension", "place AS value_id", "value")


@dataclass(frozen=True)
class IdAssignment:
    """The result of assigning ids to a set of values.

    Attributes:
        ids: The (dimension, match_key, value_id) of every value, with its click count as ``KEY_LOAD``.
        sizes: The :func:`weighted_row_count` of each dimension in ``ids``.
        new_entries: The dictionary entries to insert for previously unseen values.
        grown: The dimensions that have new entries.
        highest_ids: The maximum id of each dimension, including the new entries.
    """

    ids: DataFrame
    sizes: dict[str, int]
    new_entries: DataFrame
    grown: tuple[str, ...]
    highest_ids: dict[str, int]


def assign_ids(
    values: DataFrame,
    dictionary: DataFrame,
    counts: DataFrame | None = None,
    prefilter: bool = False,
    known_max_ids: Mapping[str, int] | None = None,
) -> IdAssignment:
    """Look up or generate an id for each (dimension, value, clicks) row of ``values``.

    Existing values get their lowest stored id. New values are numbered in key order after their dimension's maximum
    id, so the result is deterministic across partitionings and retries. Ids in ``counts`` are reserved even if they
    have no dictionary entry, so that a new value cannot inherit the clicks of an orphaned id.

    ``prefilter`` adds a Bloom filter step to avoid shuffling a very large dictionary. Dimensions in
    ``known_max_ids`` skip the scan for the maximum id, so their dictionaries are read only once.
    """
    used_ids = (
        dictionary
        if counts is None
        else dictionary.select(*ENTRY_KEY).union(counts.select(*ENTRY_KEY))
    )
    if known_max_ids:
        used_ids = used_ids.filter(~F.col("dimension").isin(*known_max_ids))
    incoming = with_match_key(values)
    entries = with_match_key(dictionary.filter("value IS NOT NULL"))
    if prefilter:
        incoming = checkpointed(incoming)
        entries = bloom_prefilter(entries, incoming, VALUE_KEY)
    by_key = incoming.unionByName(entries, allowMissingColumns=True).groupBy(*VALUE_KEY)
    merged = by_key.agg(
        F.expr("min(value_id) AS value_id"),
        F.expr("min(if(value_id IS NULL, rtrim(value), NULL)) AS value"),
        F.sum("clicks").alias(KEY_LOAD),
    )
    incoming_with_ids, max_id_rows = run_in_parallel(
        values.sparkSession,
        partial(checkpointed, merged.filter("value IS NOT NULL")),
        used_ids.groupBy("dimension").max("value_id").collect,
    )
    by_dimension = incoming_with_ids.groupBy("dimension")
    weight = weighted_row_count(incoming_with_ids.drop("value")).alias("weight")
    dimension_stats = by_dimension.agg(
        weight, F.expr("count_if(value_id IS NULL) AS new")
    ).collect()

    max_ids = dict(max_id_rows) | dict(known_max_ids or {})
    new_counts = {row.dimension: row.new for row in dimension_stats if row.new}
    unmatched = incoming_with_ids.filter("value_id IS NULL")
    numbered = number_rows(
        unmatched,
        ["match_key"],
        within=["dimension"],
        row_count=sum(new_counts.values()),
    )
    id_offset = F.coalesce(
        *(
            F.when(F.col("dimension") == name, max_id)
            for name, max_id in max_ids.items()
        ),
        F.lit(0),
    )
    new_entries = numbered.withColumn("value_id", id_offset + F.col("place")).drop(
        "place"
    )
    if new_counts:
        # The counters and every updated dictionary read these ids, so checkpoint to avoid recomputing them each time.
        new_entries = checkpointed(new_entries)
    return IdAssignment(
        ids=incoming_with_ids.filter("value_id IS NOT NULL")
        .union(new_entries)
        .drop("value"),
        sizes={row.dimension: row.weight for row in dimension_stats},
        new_entries=new_entries.select(*ENTRY_COLUMNS),
        grown=tuple(new_counts),
        highest_ids=max_ids
        | {name: max_ids.get(name, 0) + count for name, count in new_counts.items()},
    )


def extend_dictionary(
    dictionary: DataFrame, clicks: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Append an entry flagged ``is_new`` for each unseen value in ``clicks``. Existing entries are unchanged."""
    new_entries = assign_ids(spellings(clicks, dimensions), dictionary).new_entries
    return dictionary.withColumn("is_new", F.lit(False)).unionByName(
        new_entries.withColumn("is_new", F.lit(True))
    )


def dimension_sizes(df: DataFrame) -> dict[str, int]:
    """Return the :func:`weighted_row_count` of each dimension in ``df``."""
    return dict(df.groupBy("dimension").agg(weighted_row_count(df)).collect())


def of_dimensions(rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Filter rows to the given dimensions."""
    return rows.filter(F.col("dimension").isin(*dimensions))


def _lookup_by_dimension(
    get_rows: Callable[[Sequence[str]], DataFrame],
    lookup_table: DataFrame,
    join_keys: Sequence[str],
    sizes: Mapping[str, int],
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Run :func:`lookup` against a multi-dimension table, where ``sizes`` bounds the row count of each dimension.

    Dimensions too large to broadcast (typically referrers) are joined separately, so only their rows are shuffled.
    """
    broadcast_dims = [name for name in dimensions if fits_broadcast(sizes.get(name, 0))]
    shuffle_dims = [name for name in dimensions if name not in broadcast_dims]
    joined_dfs = (
        lookup(
            get_rows(group),
            of_dimensions(lookup_table, group),
            join_keys,
            sum(sizes.get(name, 0) for name in group),
        )
        for group in (broadcast_dims, shuffle_dims)
        if group
    )
    return reduce(DataFrame.union, joined_dfs)


def encode_dimension(clicks: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one (click_id, dimension, value_id) row for each click value found in the dictionary."""

    def get_values(group: Sequence[str]) -> DataFrame:
        return with_match_key(truncate_values(texts(clicks, group, keep=["click_id"])))

    encoded = _lookup_by_dimension(
        get_values,
        build_dictionary_index(dictionary),
        VALUE_KEY,
        dimension_sizes(dictionary),
    )
    return encoded.filter("value_id IS NOT NULL").select("click_id", *ENTRY_KEY)


def encode_clicks(clicks: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace each dimension's text with ``<dimension>_id``, which is null if unmatched. No rows are dropped."""
    sizes = dimension_sizes(dictionary)
    passthrough_cols = [name for name in clicks.columns if name not in DIMENSIONS]
    clicks = clicks.withColumns({name: dimension_text(name) for name in DIMENSIONS})
    for name in DIMENSIONS:
        index = build_dictionary_index(of_dimensions(dictionary, [name]))
        ids = index.selectExpr(f"match_key AS {name}", f"value_id AS {name}_id")
        clicks = lookup(
            clicks.withColumn(name, match_key(name)), ids, [name], sizes.get(name, 0)
        )
    return clicks.select(*passthrough_cols, *(f"{name}_id" for name in DIMENSIONS))


def dimension_deltas(
    spelling_counts: DataFrame,
    ids: DataFrame,
    sizes: Mapping[str, int],
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Key :func:`count_spellings_by_link` rows by value id. There is still one row per spelling; the merge sums them.

    ``ids`` comes from :func:`assign_ids` or :func:`build_dictionary_index`. Values missing from it are dropped.
    """
    encoded = _lookup_by_dimension(
        partial(of_dimensions, spelling_counts), ids, VALUE_KEY, sizes, dimensions
    )
    return encoded.filter("value_id IS NOT NULL").select(
        *DIMENSION_KEY, "owner_id", "clicks"
    )


def clicks_by_key(spelling_counts: DataFrame) -> DataFrame:
    """Sum :func:`count_spellings_by_link` per link, dimension and match key."""
    return sum_counts(spelling_counts, ["url_id", *VALUE_KEY])


def clicks_by_value(
    clicks: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Count clicks per link, dimension and value in one scan, using each value's minimum spelling across ``clicks``."""
    spelling_counts = stage_to_parquet(count_spellings_by_link(clicks, dimensions))
    canonical_values = checkpointed(
        select_canonical_spellings(sum_across_links(spelling_counts))
    ).withColumnRenamed("clicks", KEY_LOAD)
    get_counts = partial(of_dimensions, clicks_by_key(spelling_counts))
    joined = _lookup_by_dimension(
        get_counts,
        canonical_values,
        VALUE_KEY,
        dimension_sizes(canonical_values),
        dimensions,
    )
    return joined.select("url_id", "dimension", "value", "owner_id", "clicks")


def decode(
    counts: DataFrame, dictionary: DataFrame, sizes: Mapping[str, int] | None = None
) -> DataFrame:
    """Add each row's dictionary ``value`` exactly as stored, or null if unmatched. Pass ``sizes`` to skip a count."""
    return _lookup_by_dimension(
        partial(of_dimensions, counts),
        dictionary,
        ENTRY_KEY,
        sizes or dimension_sizes(dictionary),
    )


def decode_counts(
    counts: DataFrame, dictionary: DataFrame, sizes: Mapping[str, int] | None = None
) -> DataFrame:
    """Add the right-trimmed dictionary ``value`` to counter rows, dropping rows that have none."""
    return decode(
        counts, dictionary.withColumn("value", F.rtrim("value")), sizes
    ).filter("value IS NOT NULL")
