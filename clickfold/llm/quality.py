"""Filter low-quality text using count heuristics and metrics from public tokenizers.

A tokenizer trained on ordinary prose encodes similar prose in few tokens. Symbol-heavy text, tables, all-caps text and
broken encodings need more tokens per character or trigger byte fallback, and repetition lowers token entropy. Normal
ranges vary by language, so the outlier bands are estimated from the corpus itself.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.llm.arrays import (
    covering_windows,
    start_offsets,
    sequence_indices,
    ranges,
    count_unique,
)
from clickfold.llm.characters import TABLE_SIZE, to_code_points
from clickfold.llm.columns import sanitize_text
from clickfold.llm.vocabulary import Vocabulary
from clickfold.llm.workers import make_text_udf
from clickfold.operators.joins import lookup
from clickfold.runtime import checkpointed, run_in_parallel, stage_to_parquet

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 3
# Entropy is averaged over windows of this many tokens; otherwise it would mostly reflect text length.
ENTROPY_WINDOW_TOKENS = 128
# Each distinct word is encoded once per slice, so larger slices than usual are more efficient.
SLICE_BYTES = 2 << 20
# Prefixes of Unicode letter names. Each text is assigned the most frequent script among its letters.
SCRIPTS = (
    "OTHER",
    "ARABIC",
    "ARMENIAN",
    "BENGALI",
    "CJK",
    "CYRILLIC",
    "DEVANAGARI",
    "ETHIOPIC",
    "GEORGIAN",
    "GREEK",
    "HANGUL",
    "HEBREW",
    "HIRAGANA",
    "KATAKANA",
    "LATIN",
    "TAMIL",
    "TELUGU",
    "THAI",
)
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class OutlierBand:
    """Allowed range of a metric: ``below``/``above`` standard deviations from the group median, at least ``tolerance``.

    Each metric is a mean over a text, so the standard deviation is scaled by sqrt(median length / text length).
    """

    measure: str
    tolerance: float
    below: float | None = None
    above: float | None = None


@dataclass(frozen=True)
class QualityRules:
    """Count thresholds and outlier bands. A group needs at least ``min_group`` texts to get its own bands."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_group: int = 10
    bands: tuple[OutlierBand, ...] = (
        OutlierBand("chars_per_token", tolerance=0.2, below=4.5, above=8),
        OutlierBand("fallback_share", tolerance=0.05, above=8),
        OutlierBand("token_entropy", tolerance=0.05, below=6),
    )


METRIC_COLUMNS = tuple(band.measure for band in QualityRules.bands)


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the :func:`compute_text_metrics` columns plus ``base_failed``, ``outside`` and ``kept`` for each row.

    ``base_failed`` flags texts that are too short or too repetitive. ``outside`` lists the metrics that fall outside
    their band. Bands are derived from the exact quartiles of the texts that pass the base rules, grouped by language
    and script. If that group is too small or the language is null, the script-level group is used; if that is also
    too small, no band applies. Texts are deduplicated on their counts and metrics first, so that duplicates cannot
    skew the quartiles. The bands are only reliable if most of the remaining texts are of good quality.

    Null text is treated as empty and fails the base rules. Duplicate rows and rows with null IDs are preserved. Other
    columns are ignored. Empty input returns an empty result.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    metrics_df = stage_to_parquet(
        compute_text_metrics(docs, vocabularies).withColumn("base_failed", base_failed)
    )
    language_stats_df, script_stats_df = run_in_parallel(
        docs.sparkSession,
        lambda: _compute_quartiles(
            metrics_df.where("lang IS NOT NULL"),
            ["lang", "script"],
            "of_language",
            rules,
        ),
        lambda: _compute_quartiles(metrics_df, ["script"], "of_script", rules),
    )
    result_df = lookup(
        lookup(metrics_df, language_stats_df, ["lang", "script"]),
        script_stats_df,
        ["script"],
        len(SCRIPTS),
    )
    quartiles = F.coalesce("of_language", "of_script")
    outlier_metrics = F.array_compact(
        F.array(
            *(
                F.when(_is_outlier(band, quartiles), band.measure)
                for band in rules.bands
            )
        )
    )
    result_df = result_df.select(
        *metrics_df.columns, outlier_metrics.cast("array<string>").alias("outside")
    )
    return result_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outside") == 0)
    )


def compute_text_metrics(
    docs: DataFrame, vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, ``script``, counts and tokenizer metrics, based on its full text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines`` counts non-blank lines
    that duplicate an earlier line, and ``n_repeat_words`` counts words that belong to a repeated trigram.

    Words are encoded individually, so spacing has no effect. ``fallback_share`` is the fraction of byte-fallback
    tokens, and ``token_entropy`` ranges from 0 (a single repeated token) to 1 (no repeated tokens). Both, along with
    ``chars_per_token``, are averaged across ``vocabularies`` and are 0 for a text with no words.
    """
    fields = [
        "script string",
        *(f"{name} long" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in METRIC_COLUMNS),
    ]
    metrics_udf = make_text_udf(
        docs.sparkSession,
        _measures,
        ", ".join(fields),
        vocabularies,
        slice_bytes=SLICE_BYTES,
    )
    metrics_df = docs.select(
        "doc_id",
        F.col("lang").cast("string"),
        metrics_udf(sanitize_text()).alias("measures"),
    )
    return metrics_df.select("doc_id", "lang", "measures.*")


def _compute_quartiles(
    metrics_df: DataFrame, group_keys: list[str], output_col: str, rules: QualityRules
) -> DataFrame:
    """Compute per-group quartiles. Rounding to a few thousand distinct values bounds the aggregation state."""
    quartiles = (
        F.percentile(F.round(metric, 3), [0.25, 0.5, 0.75]).alias(metric)
        for metric in METRIC_COLUMNS
    )
    median_words = F.exp(F.median(F.round(F.log("n_words"), 2))).alias("median_words")
    grouped = (
        metrics_df.where("NOT base_failed")
        .select(*group_keys, *COUNT_COLUMNS, *METRIC_COLUMNS)
        .distinct()
        .groupBy(*group_keys)
    )
    stats_df = grouped.agg(
        F.struct(*quartiles, median_words).alias(output_col),
        F.count("*").alias("texts"),
    )
    return checkpointed(stats_df.where(F.col("texts") >= rules.min_group).drop("texts"))


def _is_outlier(band: OutlierBand, quartiles: Column) -> Column:
    q1, median, q3 = (quartiles[band.measure][i] for i in range(3))
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    stddev = (
        (q3 - q1) / 1.349 * F.sqrt(F.try_divide(quartiles["median_words"], "n_words"))
    )
    deviation = F.col(band.measure) - median
    max_deviation = (
        F.when(deviation < 0, F.lit(band.below)).otherwise(F.lit(band.above)) * stddev
    )
    return (F.abs(deviation) > max_deviation) & (F.abs(deviation) > band.tolerance)


def _measures(
    vocabularies: Sequence[Vocabulary], texts: pa.Array
) -> dict[str, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(pc.list_flatten(word_lists)), 0)
    text_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    dict_encoded = pc.list_flatten(word_lists).filter(is_word).dictionary_encode()
    word_ids = dict_encoded.indices.to_numpy()
    distinct_words = dict_encoded.dictionary.to_pylist()

    def sum_per_text(word_values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text_indices, word_values, len(texts)).astype(np.int64)

    word_chars = sum_per_text(
        pc.utf8_length(dict_encoded.dictionary).to_numpy()[word_ids]
    )
    tokenizer_metrics = []
    for vocabulary in vocabularies:
        word_tokens = vocabulary.encode_words(distinct_words)
        lengths = np.fromiter(map(len, word_tokens), np.int64)
        tokens = np.fromiter(chain.from_iterable(word_tokens), np.int32)[
            ranges(start_offsets(lengths)[word_ids], lengths[word_ids])
        ]
        token_counts = sum_per_text(lengths[word_ids])
        fallback_counts = np.bincount(
            sequence_indices(token_counts), vocabulary.is_fallback[tokens], len(texts)
        )
        per_token_ratios = np.divide(
            [word_chars, fallback_counts],
            token_counts,
            out=np.zeros((2, len(texts))),
            where=token_counts > 0,
        )
        tokenizer_metrics.append(
            [*per_token_ratios, _mean_window_entropies(tokens, token_counts)]
        )

    contents = texts.cast(pa.large_binary()).to_pylist()
    return {
        "script": _detect_scripts(texts),
        "n_words": sum_per_text(),
        "word_chars": word_chars,
        "n_symbols": [
            len(content) - len(content.translate(None, SYMBOLS)) for content in contents
        ],
        "n_dup_lines": [_count_duplicate_lines(content) for content in contents],
        "n_repeat_words": sum_per_text(_in_repeated_ngram(word_ids, text_indices)),
        **dict(zip(METRIC_COLUMNS, np.mean(tokenizer_metrics, axis=0))),
    }


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_ngram(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in an n-gram that repeats within its text. N-gram IDs are exact, not hashed."""
    ngram_count = len(word_ids) - REPEAT_NGRAM_SIZE + 1
    if ngram_count < 1:
        return np.zeros(len(word_ids), bool)
    ngram_ids = np.where(
        text_indices[:ngram_count] == text_indices[-ngram_count:],
        text_indices[:ngram_count],
        -1 - np.arange(ngram_count),
    )
    for offset in range(REPEAT_NGRAM_SIZE):
        ngram_ids = pd.factorize(
            ngram_ids * len(word_ids) + word_ids[offset : offset + ngram_count]
        )[0]
    return (
        np.convolve(np.bincount(ngram_ids)[ngram_ids] > 1, np.ones(REPEAT_NGRAM_SIZE))
        > 0
    )


def _mean_window_entropies(tokens: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Return each text's mean entropy over token windows, normalized by the maximum possible for the window size.

    Normalized entropy decreases as the window grows. Windows therefore overlap instead of shrinking to fit, which
    would let short low-quality texts pass.
    """
    text_indices, window_sizes, token_indices = covering_windows(
        token_counts, ENTROPY_WINDOW_TOKENS
    )
    keys, frequencies = count_unique(
        sequence_indices(window_sizes) << 32 | tokens[token_indices]
    )
    entropy_deficits = np.bincount(
        keys >> 32, frequencies * np.log(frequencies), len(window_sizes)
    )
    entropies = 1 - entropy_deficits / (
        window_sizes * np.log(np.maximum(window_sizes, 2))
    )
    return np.bincount(text_indices, entropies, len(token_counts)) / np.maximum(
        np.bincount(text_indices, minlength=len(token_counts)), 1
    )


@cache
def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to index in ``SCRIPTS``. Non-letters map to ``len(SCRIPTS)``."""
    script_to_index = {script: index for index, script in enumerate(SCRIPTS)}
    return np.array(
        [
            (
                script_to_index.get(
                    unicodedata.name(character, "").partition(" ")[0], 0
                )
                if character.isalpha()
                else len(SCRIPTS)
            )
            for character in map(chr, range(TABLE_SIZE + 1))
        ],
        np.uint8,
    )


def _detect_scripts(texts: pa.Array) -> list[str]:
    code_points, lengths = to_code_points(texts)
    indices_per_text = np.split(
        _build_script_table().take(code_points, mode="clip"), start_offsets(lengths)[1:]
    )
    return [
        SCRIPTS[np.bincount(script_indices)[: len(SCRIPTS)].argmax()]
        for script_indices in indices_per_text
    ]
