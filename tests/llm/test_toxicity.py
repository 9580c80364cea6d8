"""Tests that both language models are valid distributions and that their likelihood gap detects unseen toxic texts."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickfold.llm import kneser_ney, queries
from clickfold.llm.sampling import sample_training_data
from clickfold.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    awkward,
    by_id,
    documents,
    generate_text,
    stored,
    table,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_probabilities_sum_to_one_and_are_unchanged_by_singleton_pruning():
    rng = np.random.default_rng(0)
    bigrams = pd.DataFrame(
        rng.zipf(1.5, (6000, 2)).astype(np.uint64) % 300, columns=["context", "word"]
    )
    bigrams["toxic"] = rng.random(len(bigrams)) < 0.2
    bigrams.loc[bigrams.toxic & (rng.random(len(bigrams)) < 0.2), "word"] = 777
    counts = (
        bigrams.assign(ordinary=~bigrams.toxic)
        .groupby(["context", "word"])[["ordinary", "toxic"]]
        .sum()
    )
    tables = (
        counts,
        counts.groupby("context").sum(),
        (counts > 0).groupby("word").sum(),
    )
    total = (counts > 0).sum()
    full_model = kneser_ney.KneserNey(kneser_ney.NgramCounts(*tables, total.to_numpy()))
    pruned_model = kneser_ney.KneserNey(
        kneser_ney.NgramCounts(
            *(t[t.sum(axis=1) > 1] for t in tables), total.to_numpy()
        )
    )

    words = np.arange(kneser_ney.ASSUMED_VOCABULARY_SIZE, dtype=np.uint64)
    for context in (1, 2, 40, 250, 9999):
        probs = full_model.probabilities(np.full_like(words, context), words)
        assert (
            probs.sum(axis=0, dtype=float) == pytest.approx([1, 1], abs=1e-4)
            and probs.min() > 0
        )
        assert probs[777, 1] > 2 * probs[777, 0]
        assert np.allclose(
            pruned_model.probabilities(np.full_like(words, context), words),
            probs,
            atol=0,
        )


def test_held_out_accuracy(spark, large_site):
    results = by_id(queries.toxicity_scores(spark, large_site))
    assert len(results) == len(stored(large_site))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in results.values()
    )
    labeled_rows = [
        (label["toxic"], results[label["doc_id"]])
        for label in stored(large_site, "labels")
    ]
    y_true, y_pred, scores = np.array(
        [
            (toxic, row.predicted, row.score)
            for toxic, row in labeled_rows
            if row.held_out
        ]
    ).T
    assert y_true @ y_pred >= 0.9 * max(y_true.sum(), y_pred.sum())
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.02)


def test_detects_toxic_bigram_of_benign_words_with_edge_case_rows(spark):
    # The toxic phrase is synthetic. Its words are just as frequent in non-toxic texts, but are not adjacent there.
    def make_text(seed: int, toxic: bool) -> str:
        middle = (
            f"go away {generate_text(-seed, 3)}"
            if toxic
            else f"go {generate_text(-seed - 500, 3)} away"
        )
        return f"{generate_text(seed, 15)} {middle} {generate_text(seed + 1000, 15)}"

    docs = awkward(
        documents(
            spark, [*(make_text(n, n % 4 == 0) for n in range(300)), *EDGE_CASE_TEXTS]
        ),
        "toxic",
        "fold",
    )
    labels = table(
        spark,
        [*((n, int(n % 4 == 0)) for n in range(320)), (0, 0), (1, None), (None, 1)],
        LABELS_SCHEMA,
    )
    model = train_toxicity(docs.union(docs), labels)
    texts = [
        make_text(400, True),
        make_text(401, False),
        " ".join(make_text(n, False) for n in range(2000, 8000)),
        *EDGE_CASE_TEXTS,
    ]
    results = by_id(score_toxicity(awkward(documents(spark, texts), "toxicity"), model))
    assert [
        doc_id for doc_id, row in results.items() if not 0 <= row.toxicity < 0.3
    ] == [0]
    assert all(
        row.passage_gap == row.likelihood_gap
        for doc_id, row in results.items()
        if doc_id != 2
    )


def test_score_is_not_diluted_by_repetition_or_document_length(spark):
    # 'zork' is an insult made up for the test.
    def make_toxic_text(seed: int, num_insults: int = 3) -> str:
        return " zork ".join(
            generate_text(seed * 100 + n, 12) for n in range(num_insults + 1)
        )

    docs = documents(
        spark,
        [generate_text(-n, 50) if n % 4 else make_toxic_text(n) for n in range(400)],
    )
    model = train_toxicity(
        docs, table(spark, [(n, int(n % 4 == 0)) for n in range(400)], LABELS_SCHEMA)
    )
    filler = f" {generate_text(7, 5)}"
    prefix = generate_text(8, 10_000)
    suffix = generate_text(9, 10_000)
    texts = [
        make_toxic_text(500) + filler * 2,
        make_toxic_text(500) + filler * 5000,
        f"{prefix} {make_toxic_text(501, 30)} {suffix}",
        prefix + suffix,
    ]
    results = by_id(score_toxicity(documents(spark, texts), model))
    assert results[0].toxicity == results[1].toxicity > 0.9
    assert results[2].toxicity > 0.9 and results[3].toxicity < 0.3


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25), ([(0, 1), (1, 1)], 0.75)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [generate_text(1, 300), generate_text(2, 300), None])
    model = train_toxicity(docs, table(spark, labels, LABELS_SCHEMA))
    assert [
        row.toxicity for row in score_toxicity(docs, model).collect()
    ] == pytest.approx([score] * 3)
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_sample_respects_document_and_character_limits(spark):
    docs = documents(spark, [f"{n:0{10 if n % 2 else 100}}" for n in range(200)])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    assert dict(
        sample_training_data(docs, labels, 30, 1000).groupBy("label").count().collect()
    ) == {0: 10, 1: 30}


def test_sample_selects_lowest_hashes_and_deduplicates_before_character_limit(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, repeat('copy ', 50), hex(id)) AS text"
    )
    lowest_hash_rows = docs.orderBy(F.xxhash64("doc_id")).take(60)
    sample = sample_training_data(
        docs, docs.selectExpr("doc_id", "1 AS label"), 60, 600
    )
    assert [row.text for row in sample.orderBy("place").collect()] == list(
        dict.fromkeys(row.text for row in lowest_hash_rows)
    )
