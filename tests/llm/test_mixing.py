"""Test that target sizes respect source weights and caps, and that Pareto sampling approximates the targets."""

import math
import random
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from clickfold.llm import mixing, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    awkward,
    by_id,
    documents,
    stored,
    table,
    split_words,
)

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long, score double"


def reference_target_sizes(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        size_per_weight = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: (
                3 * sizes[source]
                if source in capped
                else size_per_weight * weights[source]
            )
            for source in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_query_approximates_target_sizes(spark, sample_site):
    docs = stored(sample_site)
    actual = by_id(queries.source_mix(spark, sample_site))
    sizes, sampled_sizes = Counter(), Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
        sampled_sizes[doc["source"]] += actual[doc["doc_id"]].taken
    targets = reference_target_sizes(
        sizes, {source: index % 3 + 1 for index, source in enumerate(sorted(sizes))}
    )
    for doc in docs:
        row = actual[doc["doc_id"]]
        assert (row.size, row.source_size) == (
            len(split_words(doc["text"])),
            sizes[doc["source"]],
        )
        assert row.target == pytest.approx(targets[doc["source"]])
        assert row.taken in [row.size * copies for copies in range(4)]
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.06)


def test_caps_cascade_and_null_source_sorts_last(spark, as_if_huge):
    sizes = {"B": 1000, "a": 10, "é": 110, "\U0001f600": 0, None: 500}
    rows = [
        (1000 * n + i, source, 10)
        for n, source in enumerate(sizes)
        for i in range(sizes[source] // 10)
    ]
    mixed_df = mixing.mix_sources(
        table(spark, [*rows, (-1, "\U0001f600", 0)], SIZED_DOCS_SCHEMA),
        mixing.cyclic_weights([1, 2, 3]),
    )
    actual = (
        mixed_df.groupBy("source")
        .agg(F.max("target"), F.sum(F.col("size") * F.col("copies")))
        .collect()
    )
    targets = reference_target_sizes(sizes, dict(zip(sizes, [1, 2, 3, 1, 2])))
    assert {source: target for source, target, _ in actual} == pytest.approx(targets)
    assert {
        source: sampled_size for source, _, sampled_size in actual
    } == pytest.approx(targets, abs=5)


def test_draws_fixed_size_pareto_sample(spark):
    rng = random.Random(1)
    docs = table(
        spark,
        [(i, "web", 100, rng.choice([1.0, 2.0, 4.0, 64.0])) for i in range(4000)],
        SIZED_DOCS_SCHEMA,
    )
    weights = mixing.named_weights({"web": 1})
    actual = by_id(mixing.mix_sources(docs, weights, budget=1.5, measure="score"))
    assert (
        by_id(
            mixing.mix_sources(
                docs.repartition(7), weights, budget=1.5, measure="score"
            )
        )
        == actual
    )

    def pareto_rank(row) -> float:
        hash_value = 42
        for value, num_bytes in ((row.doc_id, 8), (row.size, 8), (0, 4)):
            hash_value = xxhash.xxh64_intdigest(
                value.to_bytes(num_bytes, "little"), hash_value
            )
        uniform = ((hash_value >> 12) + 0.5) / 2**52
        return uniform / (1 - uniform) * (1 - row.inclusion) / row.inclusion

    sampled_ids = {
        row.doc_id for row in sorted(actual.values(), key=pareto_rank)[:2000]
    }
    assert {i: row.copies for i, row in actual.items()} == {
        i: 1 + (i in sampled_ids) for i in actual
    }
    assert math.fsum(row.inclusion for row in actual.values()) == pytest.approx(2000)
    outcomes = defaultdict(list)
    for row in actual.values():
        outcomes[row.inclusion].append(row.copies - 1)
    min_probability = min(outcomes)
    assert sorted(outcomes) == pytest.approx(
        [min_probability, 2 * min_probability, 4 * min_probability, 1]
    )
    assert all(
        sum(copies) / len(copies) == pytest.approx(probability, abs=0.05)
        for probability, copies in outcomes.items()
    )


def test_edge_case_rows_and_column_name_collisions(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    sized_df = mixing.with_word_counts(
        awkward(docs, "size", "Target", "copies", "measure", "uniform", "cutoff")
    )
    mixed_df = mixing.mix_sources(sized_df, mixing.named_weights({None: 1}), budget=2)
    rows = mixed_df.collect()
    assert len(rows) == 3 * len(EDGE_CASE_TEXTS) and "Target" not in mixed_df.columns
    assert all(
        row.size == len(split_words(row.text)) and row["a.b"] == row.cutoff == "extra"
        for row in rows
    )
    assert all(row.copies == (2 if row.size else 0) for row in rows)
    assert mixing.explode_copies(mixed_df).count() == sum(row.copies for row in rows)


def test_source_without_weight_is_not_sampled(spark):
    docs = table(spark, [(1, "a", 5), (2, "b", 50), (3, "a", None)], SIZED_DOCS_SCHEMA)
    actual = by_id(mixing.mix_sources(docs, mixing.named_weights({"a": 1})))
    assert [actual[i].copies for i in (1, 2, 3)] == [3, 0, 0]


def test_empty_table(spark):
    assert (
        mixing.mix_sources(
            table(spark, [], SIZED_DOCS_SCHEMA), mixing.cyclic_weights([1])
        ).collect()
        == []
    )
