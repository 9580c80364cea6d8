"""Consolidate two statistics stores whose dictionaries assign different ids to the same values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.operators import dictionaries, merges
from clickfold.operators.joins import lookup
from clickfold.plans.fold import reserve_ids
from clickfold.plans.maintenance import dictionary_tables, publish_tables
from clickfold.runtime import checkpointed
from clickfold.schemas import TIME_KEY
from clickfold.sources.store import Store, StoreError


def merge_store(target: Store, source: Store) -> DataFrame:
    """Add all counters from ``source`` to ``target`` without reading raw clicks or changing any id in ``target``.

    The id mapping is saved in the ``imported_ids`` table. A source can be merged only once, and the merge fails if
    any of its counters lacks a dictionary value. Returns the merged dimension counters with the clicks ``added``.
    """
    merged_roots = target.marks.get("absorbed stores", [])
    if source.root in (target.root, *merged_roots):
        raise StoreError(f"the counters of {source.root} are in {target.root} already")

    target_entries = target.dictionary()
    source_entries = source.dictionary().filter("value IS NOT NULL")
    assigned = reserve_ids(
        target, source_entries.selectExpr("dimension", "value", "0L AS clicks")
    )
    source_keys = dictionaries.with_match_key(source_entries).selectExpr(
        *dictionaries.VALUE_KEY, "value_id AS source_id"
    )
    id_pairs = source_keys.join(assigned.ids, list(dictionaries.VALUE_KEY)).withColumn(
        "source", F.lit(source.root)
    )
    id_mapping = target.append("imported_ids", id_pairs).drop("source")

    # The store does not persist ``added``, so checkpoint the result to save the caller from recomputing the merge.
    merged = checkpointed(
        merges.merge_dimension_counts(
            target.read("dimension_counts"), _remap_value_ids(source, id_mapping)
        )
    )
    target.marks["absorbed stores"] = [*merged_roots, source.root]
    publish_tables(
        target,
        {
            "dimension_counts": merged,
            "time_counts": merges.merge_counts(
                target.read("time_counts"), source.read("time_counts"), TIME_KEY
            ),
            **dictionary_tables(target_entries.unionByName(assigned.new_entries)),
        },
    )
    return merged


def _remap_value_ids(source: Store, id_mapping: DataFrame) -> DataFrame:
    counts = source.read("dimension_counts").withColumnRenamed("value_id", "source_id")
    unmapped_error = F.raise_error(
        F.format_string(
            "%s id %d of the absorbed store has no value", "dimension", "source_id"
        )
    )
    return lookup(counts, id_mapping, ["dimension", "source_id"]).withColumn(
        "value_id", F.coalesce("value_id", unmapped_error)
    )
