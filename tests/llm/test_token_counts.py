"""Tests that token counts match the reference tokenizer and that cached texts are not tokenized again."""

import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from clickfold.llm import queries
from clickfold.llm.__main__ import main
from clickfold.llm.token_counts import count_tokens
from clickfold.llm.vocabulary import load_vocabulary
from clickfold.operators import joins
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


@pytest.fixture(scope="module")
def pieces(spark):
    return load_vocabulary(spark, queries.TOKENIZER)


@pytest.fixture(scope="module")
def tokens_in():
    model = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER}"
    )
    return lambda text: len(model.encode(text or ""))


def test_query_counts_tokens_for_every_document(spark, sample_site, tokens_in):
    actual = {
        doc_id: tuple(row)[1:]
        for doc_id, row in by_id(queries.token_counts(spark, sample_site)).items()
    }
    counts = {
        doc["doc_id"]: (len(doc["text"].encode()), tokens_in(doc["text"]))
        for doc in stored(sample_site)
    }
    assert actual == {
        doc_id: (size, tokens, tokens > 4096)
        for doc_id, (size, tokens) in counts.items()
    }


def test_edge_case_and_duplicate_rows_with_saturated_filters(
    spark, pieces, tokens_in, tmp_path, as_if_huge, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000), *["hot copy"] * 50]),
        (3, "one"),
        (3, "other"),
        (None, "x y"),
    ]
    docs = awkward(
        table(spark, rows, DOCUMENTS_SCHEMA), "content", "n_tokens", "content_digest"
    )
    actual = count_tokens(docs, pieces, str(tmp_path)).drop("content_digest").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (i, len((text or "").encode()), tokens_in(text)) for i, text in rows
    )
    assert spark.read.parquet(str(tmp_path)).count() == len(
        {text or "" for _, text in rows}
    )


def test_reuses_cached_counts_and_appends_only_cache_misses(
    spark, pieces, tokens_in, tmp_path
):
    count_tokens(documents(spark, ["known"]), pieces, f"{tmp_path}/true")
    # A deliberately wrong count proves the text is not tokenized again. Write it twice to simulate concurrent runs.
    wrong_counts_df = spark.read.parquet(f"{tmp_path}/true").withColumn(
        "n_tokens", F.lit(999).cast("long")
    )
    wrong_counts_df.union(wrong_counts_df).write.partitionBy(
        "tokenizer_digest"
    ).parquet(f"{tmp_path}/cache")
    actual = by_id(
        count_tokens(
            documents(spark, ["known", "new text", "new text"]),
            pieces,
            f"{tmp_path}/cache",
        )
    )
    assert [actual[i].n_tokens for i in range(3)] == [
        999,
        tokens_in("new text"),
        tokens_in("new text"),
    ]
    assert spark.read.parquet(f"{tmp_path}/cache").count() == 3


def test_cache_entries_are_isolated_per_tokenizer(spark, pieces, tmp_path):
    texts = [generate_text(2, 50), "a <|endoftext|> b"]
    count_tokens(documents(spark, texts), pieces, str(tmp_path))
    actual = by_id(
        count_tokens(
            documents(spark, texts),
            load_vocabulary(spark, "byte_bpe_50k.json"),
            str(tmp_path),
        )
    )
    model = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    assert [actual[i].n_tokens for i in (0, 1)] == [
        len(model.encode(t, add_special_tokens=False)) for t in texts
    ]


def test_texts_equal_after_normalization_share_cache_entry(
    spark, pieces, tokens_in, tmp_path
):
    actual = count_tokens(
        documents(spark, ["a b", "  a b "]), pieces, str(tmp_path), F.trim
    ).collect()
    assert [row.n_tokens for row in actual] == [tokens_in("a b")] * 2
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_empty_input_returns_no_rows(spark, pieces, tmp_path):
    assert count_tokens(documents(spark, []), pieces, str(tmp_path)).collect() == []


def test_rejects_unsupported_tokenizer_file(spark):
    with pytest.raises(ValueError, match="not a tokenizer file"):
        load_vocabulary(spark, "README.md")


def test_cli_writes_output_and_cache(spark, tmp_path, tokens_in):
    documents(spark, ["a text"]).write.parquet(f"{tmp_path}/documents.parquet")
    main(
        [
            "token_counts",
            str(tmp_path),
            f"{tmp_path}/out",
            "--cache",
            f"{tmp_path}/cache",
        ]
    )
    for folder in ("out", "cache"):
        assert spark.read.parquet(f"{tmp_path}/{folder}").first().n_tokens == tokens_in(
            "a text"
        )
