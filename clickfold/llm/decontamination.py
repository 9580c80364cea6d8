"""Benchmark decontamination: retrieve candidate items with BM25, then verify question and answer overlap.

The index terms are the same shingles used for verification, and each full document is a query. An item's retrieval
threshold is the score of the fewest, lowest-weight shingles that could pass verification, so retrieval has no false
negatives. Documents are never shuffled: the index is broadcast one bounded-size shard at a time.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.llm.arrays import chained, start_offsets, sequence_indices, ranges
from clickfold.llm.bm25 import BlockMaxIndex
from clickfold.llm.characters import hash_words
from clickfold.llm.columns import WORD_PATTERN, let, sanitize_text
from clickfold.llm.workers import make_text_udf
from clickfold.operators.joins import bloom_anti_join
from clickfold.operators.ordering import with_running_totals
from clickfold.runtime import stage_to_parquet

# Consecutive words per shingle. Shorter items are skipped because their matches are indistinguishable from chance.
SHINGLE_WORDS = 4
# Words per broadcast index shard (about 100 MB), give or take one item.
INDEX_WORDS = 1_000_000
# Floating-point tolerance, so that an item scoring exactly its retrieval threshold is not pruned.
SLACK = 1e-6
LEAKS = "array<struct<item string, bm25 double, question_overlap double, answer_overlap double>>"


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for flagging a benchmark item as leaked.

    Attributes:
        overlap: Minimum fraction of a question's or answer's words that the document must match for that part to count.
        words: Minimum total of matched words across the parts that count, capped at the item's length.
        run: Number of consecutive matched words that is a leak regardless of the overlap fraction. The run may span
            the question and the answer, with or without 'Answer:' between them.
    """

    overlap: float = 0.5
    words: int = 10
    run: int = 13

    def __post_init__(self) -> None:
        if min(self.overlap, self.words) <= 0:
            raise ValueError(f"all thresholds must be positive: {self}")
        if self.run < 2 * SHINGLE_WORDS:
            raise ValueError(
                f"a run must have at least {2 * SHINGLE_WORDS} words, to hold a shingle beside a label"
            )


def split_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split (item_id, text) rows into (item_id, question, answer).

    The answer follows the last 'Answer:', or else the last question mark with more text after it. An item with
    neither is treated as a completion task, whose answer is the second half of its words.
    """

    def split_question_answer(text: Column) -> Column:
        def split_by_pattern(pattern: str) -> Column:
            return F.when(
                text.rlike(pattern),
                F.array(*(F.regexp_extract(text, pattern, group) for group in (1, 2))),
            )

        def split_in_half(words: Column) -> Column:
            half = F.ceil(F.size(words) / 2).cast("int")
            return F.array(
                *(
                    F.array_join(F.slice(words, start, half), " ")
                    for start in (F.lit(1), half + 1)
                )
            )

        completion = let(
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), split_in_half
        )
        return F.coalesce(
            split_by_pattern(r"(?is)^(.*)\banswer\s*:(.*)"),
            split_by_pattern(r"(?s)^(.*\?)\s*(\S.*)"),
            completion,
        )

    split_df = benchmark.select(
        "item_id", let(sanitize_text(), split_question_answer).alias("parts")
    )
    return split_df.selectExpr("item_id", "parts[0] AS question", "parts[1] AS answer")


def find_leaks(
    docs: DataFrame, items: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return one row per pair of a ``docs`` row and an ``items`` row (item_id, question, answer) leaked in it.

    The output columns are (doc_id, row_hash, item_id, bm25, question_overlap, answer_overlap). Matching ignores case,
    punctuation and whitespace. ``bm25`` is the document's score as a fraction of the item's self-score. The overlap
    is null for a question or answer with no words.

    Null texts, questions and answers are treated as empty, and long ones are not truncated. Duplicate documents each
    produce their own rows, duplicate items count once, and ids may be null. Other columns are ignored, and either
    input may be empty.
    """
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType

    def explode_leaks(leaks: Column) -> DataFrame:
        leaks_df = docs.select("doc_id", _row_hash().alias("row_hash"), F.inline(leaks))
        return leaks_df.withColumn(
            "item", F.col("item").cast(id_type)
        ).withColumnRenamed("item", "item_id")

    shards = _build_index_shards(items, thresholds)
    search_udfs = (
        make_text_udf(spark, _search, f"leaks {LEAKS}", shard, thresholds)
        for shard in shards
    )
    results = [
        stage_to_parquet(explode_leaks(search_udf(sanitize_text())["leaks"]))
        for search_udf in search_udfs
    ]
    return (
        reduce(DataFrame.union, results)
        if results
        else explode_leaks(F.lit(None).cast(LEAKS))
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_leaks`, preserving all columns."""
    keyed_df = docs.select(F.struct("*").alias("row"), _row_hash().alias("row_hash"))
    return bloom_anti_join(
        keyed_df, find_leaks(docs, items, thresholds), ["row_hash"]
    ).select("row.*")


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


class IndexedItems:
    """A shard of benchmark items and the BM25 index of their shingles."""

    def __init__(
        self,
        items: pa.Table,
        idf: pd.Series,
        mean_length: float,
        thresholds: LeakThresholds,
    ) -> None:
        self.ids = items["item"].to_pylist()
        self.question_lengths = items["question_length"].to_numpy()
        self.lengths = items["length"].to_numpy()
        self.starts = start_offsets(self.lengths)
        self.label, _ = hash_words(pa.array(["Answer:"]))
        self.words, terms = (
            pc.list_flatten(items[name]).to_numpy().view(np.uint64)
            for name in ("words", "terms")
        )
        sizes = np.stack([self.question_lengths, self.lengths - self.question_lengths])
        self.widths = np.union1d(
            np.minimum(sizes[sizes > 0], SHINGLE_WORDS), SHINGLE_WORDS
        )
        term_counts = pc.list_value_length(items["terms"]).to_numpy()
        min_matches = np.minimum(_min_shared_shingles(sizes, thresholds), term_counts)
        self.index = BlockMaxIndex(terms, term_counts, idf, mean_length, min_matches)

    def parts(self, item: int) -> list[np.ndarray]:
        """Return the word hashes of an item's question and of its answer."""
        words = self.words[self.starts[item] : self.starts[item] + self.lengths[item]]
        return np.split(words, [self.question_lengths[item]])

    def wordings(self, item: int) -> list[np.ndarray]:
        """Return an item's word hashes without and with the label that :func:`split_benchmark_items` strips."""
        question, answer = self.parts(item)
        return [
            np.concatenate([question, answer]),
            np.concatenate([question, self.label, answer]),
        ]


def _min_shared_shingles(sizes: np.ndarray, thresholds: LeakThresholds) -> np.ndarray:
    """Return a lower bound on the number of shingles each item shares with a document that leaks it.

    ``sizes`` has one row of question lengths and one row of answer lengths.
    """
    min_words = np.minimum(thresholds.words, sizes.sum(axis=0))
    min_overlaps = np.ceil(thresholds.overlap * sizes)
    # A part shorter than the word threshold only counts as a leak in combination with the other part.
    min_matched_words = np.where(
        sizes >= min_words, min_overlaps, min_overlaps.sum(axis=0)
    ).min(axis=0)
    overlap_shingles = np.ceil(
        np.maximum(min_matched_words, min_words) / SHINGLE_WORDS
    ).astype(np.int64)
    # Cap at the number of shingles in a run, excluding those that may contain the answer label.
    return np.minimum(overlap_shingles, thresholds.run - 2 * SHINGLE_WORDS + 1)


def _build_index_shards(
    items: DataFrame, thresholds: LeakThresholds
) -> Iterator[IndexedItems]:
    """Yield bounded-size index shards. All shards use global statistics, so sharding does not affect scores."""
    shingled_df = stage_to_parquet(_shingle_items(items))
    num_words, num_shingles, num_items = shingled_df.agg(
        F.sum("length"), F.sum(F.size("terms")), F.count("*")
    ).first()
    if not num_words:
        return
    terms = F.explode(F.array_distinct("terms")).alias("term")
    idf_expr = F.log1p((num_items - F.count("*") + 0.5) / (F.count("*") + 0.5))
    idf_df = shingled_df.select(terms).groupBy("term").agg(idf_expr.alias("idf"))

    def build_shard(shard_df: DataFrame, shard_idf_df: DataFrame) -> IndexedItems:
        # Items of similar length have similar weights, so sorting by length tightens the block-max bounds.
        sort_keys = [(name, "ascending") for name in ("length", "item_hash")]
        idf_table = shard_idf_df.toArrow().sort_by("term")
        idf_by_term = pd.Series(
            idf_table["idf"].to_numpy(), idf_table["term"].to_numpy().view(np.uint64)
        )
        return IndexedItems(
            shard_df.toArrow().sort_by(sort_keys),
            idf_by_term,
            num_shingles / num_items,
            thresholds,
        )

    if num_words <= INDEX_WORDS:
        yield build_shard(shingled_df, idf_df)
        return
    idf_df = stage_to_parquet(idf_df)
    sharded_df = with_running_totals(shingled_df, ["item_hash"], F.col("length"))
    sharded_df = stage_to_parquet(
        sharded_df.withColumn("part", F.expr(f"(running_total - 1) DIV {INDEX_WORDS}"))
    )
    for (shard_id,) in sorted(sharded_df.select("part").distinct().collect()):
        shard_df = sharded_df.where(F.col("part") == shard_id)
        yield build_shard(
            shard_df, idf_df.join(shard_df.select(terms).distinct(), "term")
        )


def _shingle_items(items: DataFrame) -> DataFrame:
    """Return the word hashes and index terms of each distinct item."""
    terms_udf = make_text_udf(
        items.sparkSession,
        _item_terms,
        "question_length long, words array<long>, terms array<long>",
    )
    question = sanitize_text("question")
    answer = sanitize_text("answer")
    fields = terms_udf(F.concat_ws(" ", question, answer), question).alias("fields")
    words_df = (
        items.select(F.col("item_id").cast("string").alias("item"), fields)
        .select("item", "fields.*")
        .distinct()
    )
    hashed_df = words_df.selectExpr(
        "*",
        "xxhash64(item, question_length, words) AS item_hash",
        "size(words) AS length",
    )
    return hashed_df.where(F.col("length") >= SHINGLE_WORDS)


def _item_terms(
    texts: pa.Array, questions: pa.Array
) -> dict[str, pa.Array | np.ndarray]:
    """Compute each item's index terms: its full-text shingles, plus any question or answer shorter than a shingle."""
    (words, lengths), (_, question_lengths) = hash_words(texts), hash_words(questions)
    sizes = np.column_stack([question_lengths, lengths - question_lengths]).ravel()
    term_batches = [_batch_shingles(words, lengths, SHINGLE_WORDS)]
    for width in range(1, SHINGLE_WORDS):
        terms, part_indices = _batch_shingles(words, sizes, width)
        is_full_part = sizes[part_indices] == width
        term_batches.append((terms[is_full_part], part_indices[is_full_part] // 2))
    terms, item_indices = map(np.concatenate, zip(*term_batches))

    def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)), values.view(np.int64)
        )

    terms = to_list_array(
        terms[np.argsort(item_indices, kind="stable")],
        np.bincount(item_indices, minlength=len(lengths)),
    )
    return {
        "question_length": question_lengths,
        "words": to_list_array(words, lengths),
        "terms": terms,
    }


def _search(
    items: IndexedItems, thresholds: LeakThresholds, texts: pa.Array
) -> dict[str, list[list[tuple]]]:
    words, lengths = hash_words(texts)
    starts = start_offsets(lengths)
    leaks = [[] for _ in lengths]
    for doc, hits in _retrieve_candidates(items, words, lengths).items():
        get_shingles = cache(
            partial(_sorted_shingles, words[starts[doc] : starts[doc] + lengths[doc]])
        )
        for item, score in sorted(hits):
            parts = items.parts(item)
            match_counts = [
                _count_overlapping_words(
                    part, get_shingles, min(SHINGLE_WORDS, len(part))
                )
                for part in parts
            ]
            total_matched = sum(
                count
                for count, part in zip(match_counts, parts)
                if count >= thresholds.overlap * len(part)
            )
            run_matches = (
                _count_overlapping_words(variant, get_shingles, thresholds.run)
                for variant in items.wordings(item)
            )
            if total_matched >= min(thresholds.words, items.lengths[item]) or any(
                run_matches
            ):
                overlaps = (
                    count / len(part) if len(part) else None
                    for count, part in zip(match_counts, parts)
                )
                leaks[doc].append((items.ids[item], round(score, 6), *overlaps))
    return {"leaks": leaks}


def _retrieve_candidates(
    items: IndexedItems, words: np.ndarray, lengths: np.ndarray
) -> dict[int, list[tuple[int, float]]]:
    """Return each document's candidate items, with the BM25 score as a fraction of the item's self-score."""
    queries = []
    for width in items.widths:
        shingles, doc_indices = _batch_shingles(words, lengths, width)
        term_ids = items.index.terms.get_indexer(shingles)
        queries.append((doc_indices[term_ids >= 0], term_ids[term_ids >= 0]))

    candidates = defaultdict(list)
    for hits in items.index.search(*map(np.concatenate, zip(*queries)), 1 - SLACK):
        for doc, item, score in zip(*hits):
            candidates[doc].append((item, score * items.index.floors[item]))
    return candidates


def _count_overlapping_words(
    part: np.ndarray, text: Callable[[int], np.ndarray], width: int
) -> int:
    """Count the words of ``part`` covered by a shingle that also occurs in the sorted array ``text(width)``."""
    if not 0 < width <= len(part) or not len(doc_shingles := text(width)):
        return 0
    part_shingles = _hash_shingles(part, width)
    is_shared = (
        doc_shingles.take(np.searchsorted(doc_shingles, part_shingles), mode="clip")
        == part_shingles
    )
    return np.count_nonzero(np.convolve(is_shared, np.ones(width)))


def _hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of ``width`` consecutive words."""
    count = max(len(words) - width + 1, 0)
    return reduce(chained, (words[offset : offset + count] for offset in range(width)))


def _sorted_shingles(words: np.ndarray, width: int) -> np.ndarray:
    return np.sort(_hash_shingles(words, width))


def _batch_shingles(
    words: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of a batch of concatenated texts, and the index of each shingle's source text."""
    counts = np.maximum(lengths - width + 1, 0)
    return _hash_shingles(words, width)[
        ranges(start_offsets(lengths), counts)
    ], sequence_indices(counts)
