"""Test that the language classifier uses only text features, trains deterministically and generalizes to held-out data."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from clickfold.llm import language, queries
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    awkward,
    by_id,
    documents,
    generate_text,
    stored,
    table,
)

SYLLABLES = {
    "aa": "ba ke li mo nu an",
    "bb": "zo py qua xi fe an",
    "cc": "да не ло ми ру",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 60, SYLLABLES[lang]), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    edge_case_rows = [
        (100, None, "aa"),
        (101, "ba ke", None),
        (None, "ba ke", "zz"),
        (102, "ba", "und"),
        (103, "1 2", "aa"),
    ]
    return awkward(
        table(spark, [*rows, *rows[:5], *edge_case_rows], DOCUMENTS_SCHEMA),
        "shard",
        "number",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language.train_language_model(labelled)


def test_counts_ngrams_per_word_across_slice_boundaries(monkeypatch):
    monkeypatch.setattr(language, "SLICE_BYTES", 7)
    texts = ["Ab, abc ABC!", "", "12", "né Né ünï x", "banana bandana"]
    row_indices, _, counts = language.count_ngrams(pa.array(texts))
    for row_index, text in enumerate(texts):
        words = [f" {word} " for word in regex.findall(r"\p{L}+", text.lower())]
        ngram_counts = Counter(
            w[start : start + n]
            for w in words
            for n in range(1, 5)
            for start in range(len(w) - n + 1)
        )
        assert sorted(counts[row_indices == row_index]) == sorted(
            count for ngram, count in ngram_counts.items() if ngram != " "
        )


def test_held_out_accuracy_and_calibration(spark, sample_site):
    predictions = by_id(queries.language_predictions(spark, sample_site))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    labelled_predictions = [
        (doc["lang"], predictions[doc["doc_id"]]) for doc in stored(sample_site)
    ]
    correct, scores = np.array(
        [
            (row.lang_pred == lang, row.score)
            for lang, row in labelled_predictions
            if row.held_out
        ]
    ).T
    assert correct.mean() >= 0.99 and scores.mean() == pytest.approx(
        correct.mean(), abs=0.02
    )


def test_classifies_short_long_and_edge_case_texts(spark, model):
    assert model.languages == list(SYLLABLES)
    cases = [
        (generate_text(500 + num_words, num_words, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for num_words in (3, 80_000)
    ]
    docs = awkward(
        documents(spark, [*(text for text, _ in cases), *EDGE_CASE_TEXTS]), "lang_pred"
    )
    predictions = by_id(language.identify_languages(docs, model))
    assert [predictions[doc_id].lang_pred for doc_id in range(len(cases))] == [
        lang for _, lang in cases
    ]
    for row in predictions.values():
        assert (row.lang_pred != "und") == any(
            map(str.isalpha, row.text or "")
        ) and 0 <= row.lang_score <= 1


def test_filter_drops_texts_in_unknown_languages(spark, model):
    docs = awkward(
        documents(
            spark, [generate_text(1, 30, SYLLABLES["aa"]), None, "123", "汉字没有空格"]
        ),
        "lang_score",
    )
    assert language.filter_by_language(docs, model).collect() == docs.take(1)
    assert language.filter_by_language(docs, model, wanted=["bb"]).isEmpty()
    with pytest.raises(ValueError, match="zz"):
        language.filter_by_language(docs, model, wanted=["zz"])


def test_training_is_deterministic_and_l1_penalty_increases_sparsity(labelled, model):
    retrained_model = language.train_language_model(labelled.repartition(5))
    assert (
        np.array_equal(retrained_model.weights, model.weights)
        and retrained_model.temperature == model.temperature
    )
    sparse_model = language.train_language_model(
        labelled, language.TrainingConfig(l1=0.2)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_empty_and_single_row_training_sets(spark):
    docs = documents(spark, ["a text", "123"])
    empty_model = language.train_language_model(documents(spark, []))
    assert [
        tuple(row)[-2:]
        for row in language.identify_languages(docs, empty_model).collect()
    ] == [("und", 0.0)] * 2
    assert language.filter_by_language(docs, empty_model).count() == 1
    single_class_model = language.train_language_model(
        table(spark, [(1, "42", "aa")], DOCUMENTS_SCHEMA)
    )
    assert [
        tuple(row)[-2:]
        for row in language.identify_languages(docs, single_class_model).collect()
    ] == [("aa", 1), ("und", 0)]
