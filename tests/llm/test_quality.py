"""Test quality counts and metrics against reference values, and per-language filtering of low-quality text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from clickfold.llm import quality, queries
from clickfold.llm.arrays import covering_windows
from clickfold.llm.vocabulary import load_vocabulary
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    awkward,
    by_id,
    documents,
    generate_text,
    stored,
    table,
    split_words,
)


@pytest.fixture(scope="module")
def vocabularies(spark):
    return [load_vocabulary(spark, name) for name in queries.FERTILITY_TOKENIZERS]


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_query_matches_reference_counts_and_labels(spark, sample_site):
    actual = by_id(queries.quality_verdicts(spark, sample_site))
    for doc in stored(sample_site):
        counts, row = reference_quality_counts(doc["text"]), actual[doc["doc_id"]]
        assert tuple(row)[1:7] == (*counts, counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (row.base_failed and row.kept)
    labelled = [
        (label["quality"], actual[label["doc_id"]])
        for label in stored(sample_site, "labels")
    ]
    confusion_matrix = Counter(
        (is_good, row.kept) for is_good, row in labelled if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
    )


def test_edge_case_and_duplicate_rows(spark, vocabularies):
    rng = random.Random(5)
    fuzzed_texts = (
        "".join(rng.choices(["a", "b", "é|", " ", " ", "\n"], k=rng.randint(0, 40)))
        for _ in range(300)
    )
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *fuzzed_texts, generate_text(1, 400_000), "x" * 20_000]
        ),
        (3, "one"),
        (None, "a a a a"),
    ]
    result = quality.evaluate_quality(
        awkward(table(spark, rows, DOCUMENTS_SCHEMA), "kept", "script"), vocabularies
    )
    assert Counter(
        map(tuple, result.select("doc_id", *quality.COUNT_COLUMNS).collect())
    ) == Counter((doc_id, *reference_quality_counts(text)) for doc_id, text in rows)


@pytest.mark.parametrize("name", [*queries.FERTILITY_TOKENIZERS, "byte_bpe_50k.json"])
def test_metrics_for_short_text(spark, name):
    vocabulary = load_vocabulary(spark, name)
    text = "the cat and the \U00010348 and the hat"
    tokens = [token for ids in vocabulary.encode_words(text.split()) for token in ids]
    entropy = -sum(
        n / len(tokens) * math.log(n / len(tokens), len(tokens))
        for n in Counter(tokens).values()
    )
    row = quality.compute_text_metrics(documents(spark, [text]), [vocabulary]).first()
    assert (row.script, row.chars_per_token, row.token_entropy) == (
        "LATIN",
        22 / len(tokens),
        pytest.approx(entropy),
    )
    assert row.fallback_share == 4 / len(tokens)


def test_entropy_covers_every_token_and_does_not_depend_on_length():
    lengths = np.array([128, 129, 200, 0, 257, 5000])
    cyclic_tokens = np.concatenate([np.arange(length) % 16 for length in lengths])
    assert quality._mean_window_entropies(cyclic_tokens, lengths) == pytest.approx(
        np.where(lengths, math.log(16, 128), 0)
    )
    assert set(covering_windows(lengths, 128)[2]) == set(range(len(cyclic_tokens)))


def test_outlier_bounds_are_computed_per_language_and_script(
    spark, vocabularies, as_if_huge
):
    english = "the ing er at ion con ment pro"
    foreign = "qx zk jv wq xz kq vj"
    greek = "αβ γδ εζ ηθ ικ λμ"
    groups = [("en", english), ("xx", foreign), (None, greek)]
    rows = [
        (generate_text(seed, 300, syllables), lang)
        for lang, syllables in groups
        for seed in range(20)
    ]
    # Deliberately corrupted or mislabelled texts.
    outliers = [
        (generate_text(50, 300, foreign), "en"),
        (generate_text(51, 300, english).replace("e", "\U00010348"), "en"),
    ]
    docs = table(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate([*outliers, *rows])],
        DOCUMENTS_SCHEMA,
    )
    rejected = by_id(quality.evaluate_quality(docs, vocabularies).filter("NOT kept"))
    assert set(rejected) == {0, 1}
    assert (
        "chars_per_token" in rejected[0].outside
        and "fallback_share" in rejected[1].outside
    )


def test_outlier_bounds_are_robust_to_duplicates_and_wider_for_short_texts(
    spark, vocabularies
):
    english = "the ing er at ion con ment pro"
    valid_texts = [
        generate_text(seed, 60 if seed % 4 == 0 else 1500, english)
        for seed in range(60)
    ]
    actual = by_id(
        quality.evaluate_quality(
            documents(
                spark, [*valid_texts, *[generate_text(0, 300, "qx zk jv")] * 100]
            ),
            vocabularies,
        )
    )
    assert {doc_id for doc_id, row in actual.items() if row.kept} == set(
        range(len(valid_texts))
    )


def test_empty_table_and_null_text(spark, vocabularies):
    assert quality.evaluate_quality(documents(spark, []), vocabularies).collect() == []
    assert (
        not quality.evaluate_quality(documents(spark, [None]), vocabularies)
        .first()
        .kept
    )
