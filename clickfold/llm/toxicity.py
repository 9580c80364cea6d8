"""Toxicity scoring based on the per-word log-likelihood gap between a toxic and a non-toxic language model.

Each text is scored by its most toxic passage, because averaging over a long text would mask a toxic paragraph.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.llm.arrays import (
    chained,
    covering_windows,
    start_offsets,
    sequence_indices,
)
from clickfold.llm.characters import hash_words
from clickfold.llm.columns import sanitize_text, with_struct_fields
from clickfold.llm.kneser_ney import NgramCounts, KneserNey
from clickfold.llm.sampling import sample_training_data
from clickfold.llm.workers import make_text_udf
from clickfold.runtime import run_in_parallel, stage_to_parquet

# Longer words are split into a stem and a suffix, so that inflected forms of an insult share counts.
STEM_CHARACTERS = 5
# Pseudo-count of non-toxic words added to every text, so that one word cannot dominate a very short text's score.
PRIOR_WORDS = 10
PASSAGE_WORDS = 256
NUM_FOLDS = 4
# L2 regularization on the calibration slope, which keeps it finite when the classes are perfectly separable.
L2_PENALTY = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """Language models, their baseline gap on non-toxic text, and the logistic calibration from gap to probability."""

    languages: KneserNey
    ordinary_gap: float
    slope: float
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5_000,
    max_characters: int = 8_000_000,
) -> ToxicityModel:
    """Train a toxicity model on the ``docs`` that have ``labels`` (doc_id, toxic).

    Training samples at most ``max_rows`` texts and ``max_characters`` characters per class. This also bounds the
    model size to at most one bigram per four characters. The calibration is fitted on out-of-fold gaps, with the
    classes weighted to match their proportions in the full label set.

    Null labels are ignored, and a document is toxic if any of its labels is toxic. If a class has no examples, the
    gap is 0 and every text gets the smoothed fraction of toxic labels, or 0.5 if there are no labels at all.
    """
    doc_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = stage_to_parquet(
        doc_labels.groupBy("doc_id").agg(
            F.max(F.col("toxic").cast("boolean")).cast("int").alias("label")
        )
    )
    sample = sample_training_data(docs, doc_labels, max_rows, max_characters)
    # Assign duplicate texts to the same fold to prevent leakage between folds.
    sample = sample.withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)).cast("int")
    )
    sample = sample.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "label", "place"
    )
    *fold_models, full_model = map(KneserNey, _count_ngrams_by_fold(sample))

    score_udf = make_text_udf(
        docs.sparkSession, _unseen_passages, "total double, length long", fold_models
    )
    held_out_scores = (
        sample.select("label", score_udf("text", "fold").alias("worst"))
        .toArrow()
        .flatten()
    )
    held_out_scores = held_out_scores.sort_by(
        [(name, "ascending") for name in held_out_scores.column_names]
    )
    classes, totals, lengths = (column.to_numpy() for column in held_out_scores.columns)
    baseline_gap = float(
        totals[classes == 0].sum() / max(lengths[classes == 0].sum(), 1)
    )
    class_sizes = doc_labels.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    calibration = _calibrate(
        _smoothed_gaps(totals, lengths, baseline_gap), classes, np.array(class_sizes)
    )
    return ToxicityModel(full_model, baseline_gap, *calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the per-word ``likelihood_gap`` (toxic minus non-toxic) and the ``toxicity`` probability to ``docs``.

    The probability is derived from ``passage_gap``, the maximum gap over the passages that cover the text. As in
    training, each distinct trigram counts once, so repetition neither inflates nor dilutes a score.

    Only the text column is read, and it is not truncated. Null texts and texts without words get the non-toxic
    baseline gap. Rows are scored independently without a shuffle, so duplicate rows and null ids need no special
    handling. Other columns pass through, but any that share a name with an output column are replaced.
    """
    schema = "likelihood_gap double, passage_gap double, toxicity double"
    return with_struct_fields(
        docs, make_text_udf(docs.sparkSession, _scores, schema, model)(sanitize_text())
    )


def _count_ngrams_by_fold(sample: DataFrame) -> list[NgramCounts]:
    """Return n-gram counts with each fold held out in turn, followed by the counts for the full sample.

    Bigrams use continuation counts (the number of distinct preceding words), as in the lower orders of a Kneser-Ney
    model. Duplicates and boilerplate therefore do not inflate the counts.
    """
    trigram_udf = make_text_udf(
        sample.sparkSession,
        _trigrams,
        "trigrams array<struct<before int, context long, word long>>",
    )
    occurrences = sample.select(
        F.expr(f"shiftleft(1, label * {NUM_FOLDS} + fold) AS seen"),
        F.inline(trigram_udf("text")["trigrams"]),
    )
    trigrams = occurrences.groupBy("before", "context", "word").agg(
        F.bit_or("seen").alias("seen")
    )

    all_folds_mask = (1 << NUM_FOLDS) - 1
    masks = [
        (all_folds_mask & ~(1 << fold)) << label * NUM_FOLDS
        for fold in range(NUM_FOLDS + 1)
        for label in (0, 1)
    ]
    count_cols = [f"in_{mask}" for mask in masks]
    count_exprs = (
        F.expr(f"int(count_if((seen & {mask}) > 0)) AS {name}")
        for mask, name in zip(masks, count_cols)
    )
    bigrams = stage_to_parquet(trigrams.groupBy("context", "word").agg(*count_exprs))
    sum_exprs = [F.expr(f"int(sum({name})) AS {name}") for name in count_cols]
    continuation_exprs = [
        F.expr(f"int(count_if({name} > 0)) AS {name}") for name in count_cols
    ]

    def collect_counts(df: DataFrame, *keys: str) -> pd.DataFrame:
        rows = (
            df.where(f"{count_cols[-2]} + {count_cols[-1]} > 1")
            .toArrow()
            .sort_by([(key, "ascending") for key in keys])
        )
        return (
            rows.to_pandas()
            .astype(dict.fromkeys(keys, np.uint64))
            .set_index(list(keys))
        )

    *tables, totals = run_in_parallel(
        sample.sparkSession,
        lambda: collect_counts(bigrams, "context", "word"),
        lambda: collect_counts(bigrams.groupBy("context").agg(*sum_exprs), "context"),
        lambda: collect_counts(
            bigrams.groupBy("word").agg(*continuation_exprs), "word"
        ),
        lambda: np.array(bigrams.agg(*continuation_exprs).first()),
    )
    fold_slices = (slice(start, start + 2) for start in range(0, len(count_cols), 2))
    return [
        NgramCounts(*(table.iloc[:, cols] for table in tables), totals[cols])
        for cols in fold_slices
    ]


def _calibrate(
    gaps: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression of the labels on the gaps using Newton's method, and return (slope, intercept)."""
    prior_log_odds = float(np.log((class_sizes[1] + 1) / (class_sizes[0] + 1)))
    sample_counts = np.bincount(labels, minlength=2)
    if not sample_counts.all() or not gaps.std():
        return 0.0, prior_log_odds
    weights = (class_sizes / class_sizes.sum() * len(labels) / sample_counts)[labels]
    features = np.column_stack([gaps / gaps.std(), np.ones(len(gaps))])
    ridge = np.array([L2_PENALTY, 0])

    def loss(coefs: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ coefs))
            + ridge @ coefs**2 / 2
        )

    coefs = np.array([0, prior_log_odds])
    for _ in range(50):
        predicted = _sigmoid(features @ coefs)
        gradient = features.T @ (weights * (predicted - labels)) + ridge * coefs
        hessian = (
            features.T * weights * predicted * (1 - predicted)
        ) @ features + np.diag(ridge)
        step = np.linalg.lstsq(hessian, gradient)[0]
        coefs = min(
            (coefs - step * step_size for step_size in (0, *0.5 ** np.arange(8))),
            key=loss,
        )
    # A negative slope would be an artifact of a tiny sample, so fall back to the prior.
    return (
        (float(coefs[0] / gaps.std()), float(coefs[1]))
        if coefs[0] > 0
        else (0.0, prior_log_odds)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _previous_words(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the preceding word for each word, or 0 at the start of a text."""
    shifted = np.roll(words, 1)
    shifted[start_offsets(lengths)[lengths > 0]] = 0
    return shifted


def _trigrams(texts: pa.Array) -> dict[str, pa.Array]:
    words, lengths = hash_words(texts, STEM_CHARACTERS)
    contexts = _previous_words(words, lengths)
    # The upper 32 bits of the hash are enough to distinguish the few words that precede a given bigram.
    preceding_words = (_previous_words(contexts, lengths) >> np.uint64(32)).astype(
        np.int32
    )
    columns = [preceding_words, contexts.view(np.int64), words.view(np.int64)]
    trigrams = pa.StructArray.from_arrays(columns, ["before", "context", "word"])
    return {
        "trigrams": pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), trigrams)
    }


def _log_likelihood_ratios(
    language_model: KneserNey, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return toxic/non-toxic log-likelihood ratios and the number of ratios per text.

    Trigrams are deduplicated within each text, and the last word of each one is scored.
    """
    words, lengths = hash_words(texts, STEM_CHARACTERS)
    text_indices = sequence_indices(lengths)
    contexts = _previous_words(words, lengths)
    trigrams = reduce(
        chained,
        (
            text_indices.astype(np.uint64),
            _previous_words(contexts, lengths),
            contexts,
            words,
        ),
    )
    is_first = ~pd.Index(trigrams).duplicated()
    non_toxic_probs, toxic_probs = language_model.probabilities(
        contexts[is_first], words[is_first]
    ).T
    return np.log(toxic_probs / non_toxic_probs), np.bincount(
        text_indices[is_first], minlength=len(lengths)
    )


def _smoothed_gaps(
    totals: np.ndarray, lengths: np.ndarray, baseline_gap: float
) -> np.ndarray:
    return (totals + PRIOR_WORDS * baseline_gap) / (lengths + PRIOR_WORDS)


def _max_passage_totals(
    log_ratios: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each text, the maximum sum of log ratios over its passages and the passage length."""
    text_indices, window_sizes, positions = covering_windows(lengths, PASSAGE_WORDS)
    max_totals = np.where(lengths > 0, -np.inf, 0)
    np.maximum.at(
        max_totals,
        text_indices,
        np.bincount(sequence_indices(window_sizes), log_ratios[positions]),
    )
    return max_totals, np.minimum(lengths, PASSAGE_WORDS)


def _unseen_passages(
    partial: list[KneserNey], texts: pa.Array, folds: pa.Array
) -> dict[str, np.ndarray]:
    totals = np.zeros(len(texts))
    lengths = np.zeros(len(texts), np.int64)
    for fold, fold_model in enumerate(partial):
        in_fold = folds.to_numpy() == fold
        totals[in_fold], lengths[in_fold] = _max_passage_totals(
            *_log_likelihood_ratios(fold_model, texts.filter(in_fold))
        )
    return {"total": totals, "length": lengths}


def _scores(model: ToxicityModel, texts: pa.Array) -> dict[str, np.ndarray]:
    log_ratios, lengths = _log_likelihood_ratios(model.languages, texts)
    text_gaps = _smoothed_gaps(
        np.bincount(sequence_indices(lengths), log_ratios, len(lengths)),
        lengths,
        model.ordinary_gap,
    )
    passage_gaps = _smoothed_gaps(
        *_max_passage_totals(log_ratios, lengths), model.ordinary_gap
    )
    return {
        "likelihood_gap": text_gaps,
        "passage_gap": passage_gaps,
        "toxicity": _sigmoid(model.slope * passage_gaps + model.intercept),
    }
