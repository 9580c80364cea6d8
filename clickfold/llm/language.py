"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are learned by FTRL-Proximal with an elastic-net penalty (McMahan et al., KDD 2013). In each epoch a fixed
number of tasks train on one shard of the sample each, and their updates are averaged. Probabilities are then
calibrated by temperature scaling on a held-out set (Guo et al., ICML 2017).
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.llm.arrays import start_offsets, count_unique
from clickfold.llm.characters import to_code_points, folding
from clickfold.llm.columns import sanitize_text, with_struct_fields
from clickfold.llm.sampling import sample_training_data
from clickfold.llm.workers import SLICE_BYTES, make_text_udf

UNDETERMINED = "und"
LONGEST_NGRAM = 4
HASH_BITS = 20
# Fibonacci hashing constant: 2^32 divided by the golden ratio, which is odd and mixes bits well.
HASH_MULTIPLIER = np.uint32(0x9E3779B9)
# Each training text is augmented with excerpts of these lengths, since short texts are the hardest to classify.
EXCERPT_CHARACTERS = (16, 32, 128)
# Every fifth sampled text of a language is held out for calibration.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.05, 5, 101)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits, model size limits and optimiser hyperparameters.

    Attributes:
        max_rows: Maximum number of texts sampled per language.
        max_characters: Maximum number of characters sampled per language.
        max_languages: Maximum number of distinct labels. Exceeding it raises an error.
        max_weights: Cap on features times languages. The n-grams with the highest document frequency are kept.
        shards: Tasks per epoch. The trained model depends on this value, but not on the cluster.
    """

    max_rows: int = 1_000
    max_characters: int = 2_000_000
    max_languages: int = 2_000
    max_weights: int = 1 << 22
    shards: int = 8
    epochs: int = 3
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.01


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``feature_of`` maps an n-gram hash to a row of ``idf`` and ``weights``, or to -1."""

    languages: list[str]
    feature_of: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return an L2-normalised TF-IDF vector for each text, using sublinear term frequencies."""
        rows, hashes, counts = count_ngrams(texts)
        features = self.feature_of[hashes]
        in_vocab = features >= 0
        rows = rows[in_vocab]
        features = features[in_vocab]
        values = (1 + np.log(counts[in_vocab], dtype=np.float32)) * self.idf[features]
        return SparseRows(
            rows, features, values / np.sqrt(np.bincount(rows, values**2))[rows]
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the logits, with one row per text and one column per language."""
        rows, features, values = self.vectors(texts)
        return np.column_stack(
            [
                np.bincount(rows, values * coefs[features], len(texts))
                for coefs in self.weights.T
            ]
        )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model to a bounded sample of ``docs`` (doc_id, text, lang). Training is deterministic.

    Rows with a null id, language or text are ignored, as are rows labelled 'und'. Duplicate rows count once.
    If no usable rows remain, the returned model has no languages.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label")).filter(
        F.col("label") != UNDETERMINED
    )
    sample = sample_training_data(docs, labels, config.max_rows, config.max_characters)
    min_ranks = (
        sample.groupBy("label").agg(F.min("place")).take(config.max_languages + 1)
    )
    if len(min_ranks) > config.max_languages:
        raise ValueError(
            f"the documents have more than {config.max_languages} different languages"
        )
    languages = sorted(label for label, _ in min_ranks)
    if not languages:
        return LanguageModel([], np.empty(0), np.empty(0), np.empty((0, 0)))

    # A language's first text always goes to the training split, since it may be the only one.
    encoded_df = sample.withColumn(
        "number", F.array_position(F.lit(languages), F.col("label")).cast("int") - 1
    )
    min_rank = F.get(F.lit([rank for _, rank in sorted(min_ranks)]), F.col("number"))
    is_train = (F.col("place") - min_rank + 1) % CALIBRATION_STRIDE != 0
    sharded_df = encoded_df.withColumn(
        "shard", F.pmod(F.xxhash64("label", "place"), F.lit(config.shards))
    )
    model = _select_features(sharded_df.filter(is_train), languages, config)
    model = _fit_weights(sharded_df.filter(is_train), model, config)
    return _fit_temperature(sharded_df.filter(~is_train), model)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``lang_score`` to ``docs``.

    Only the text column is read, and it is not truncated. Texts that are null or contain no letters get 'und' with a
    score of 0, as do all texts if the model has no languages. Ties go to the alphabetically first language. Rows are
    scored independently without a shuffle, so duplicate rows and null ids need no special handling. Other columns
    pass through, but existing columns with the output names are overwritten.
    """
    predict_udf = make_text_udf(
        docs.sparkSession, _predictions, "lang_pred string, lang_score double", model
    )
    return with_struct_fields(docs, predict_udf(sanitize_text()))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep the rows of ``docs`` predicted as a ``wanted`` language (default: any) with at least ``min_score``.

    Rows are returned unchanged. A model with no languages cannot classify, so it only drops texts without letters.
    """
    if unknown := set(wanted or ()) - set(model.languages):
        raise ValueError(f"the model does not know {', '.join(sorted(unknown))}")
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    scored_df = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    is_wanted = F.col("lang_pred").isin(
        *(model.languages if wanted is None else wanted)
    )
    return scored_df.filter(is_wanted & (F.col("lang_score") >= min_score)).select(
        "row.*"
    )


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams of each text's lower-cased words. Word boundaries count as characters."""
    code_points, lengths = to_code_points(texts)
    letters = folding("LM").take(code_points, mode="clip")
    key_type = np.promote_types(np.uint32, np.min_scalar_type(len(texts) << HASH_BITS))
    row_bits = np.repeat(np.arange(len(texts), dtype=key_type) << HASH_BITS, lengths)

    # Process very long texts in chunks.
    chunk_size = 2 * SLICE_BYTES
    keys, counts = _count_chunk_ngrams(
        letters[: chunk_size + LONGEST_NGRAM], row_bits[:chunk_size]
    )
    for start in range(chunk_size, len(letters), chunk_size):
        end = start + chunk_size
        chunk_keys, chunk_counts = _count_chunk_ngrams(
            letters[start : end + LONGEST_NGRAM], row_bits[start:end]
        )
        keys, inverse = np.unique(
            np.concatenate([keys, chunk_keys]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, chunk_counts])).astype(
            np.int64
        )
    return SparseRows(
        (keys >> HASH_BITS).astype(np.intp), keys & ((1 << HASH_BITS) - 1), counts
    )


def _count_chunk_ngrams(
    letters: np.ndarray, row_bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start within the first ``len(row_bits)`` characters."""
    size, keys = len(row_bits), []
    letters = np.pad(letters, (0, LONGEST_NGRAM))
    is_letter = letters != 0
    hashes = np.ones(size, np.uint32)
    within_word = np.ones(size, bool)
    for offset in range(LONGEST_NGRAM):
        hashes = (
            hashes ^ (hashes >> 15) ^ letters[offset : offset + size]
        ) * HASH_MULTIPLIER
        if offset > 1:
            within_word &= is_letter[offset - 1 : offset - 1 + size]
        is_valid = (
            within_word
            if offset > 1
            else is_letter[:size] | is_letter[offset : offset + size]
        )
        keys.append((row_bits | hashes >> (32 - HASH_BITS))[is_valid])
    return count_unique(np.concatenate(keys))


def _select_features(
    sample: DataFrame, languages: list[str], config: TrainingConfig
) -> LanguageModel:
    """Select the n-gram vocabulary, compute its IDF and return a model with zero-initialised weights."""
    ngrams_udf = make_text_udf(
        sample.sparkSession, _distinct_ngrams, "hashes array<int>"
    )
    partitioned_df = sample.repartition(config.shards, "label", "place")
    doc_freqs = (
        partitioned_df.select(F.explode(ngrams_udf("text")["hashes"]).alias("hash"))
        .groupBy("hash")
        .count()
        .toArrow()
    )
    vocab = doc_freqs.sort_by([("count", "descending"), ("hash", "ascending")])
    vocab = vocab.slice(0, config.max_weights // len(languages))
    feature_by_hash = np.full(1 << HASH_BITS, -1, np.int32)
    feature_by_hash[vocab["hash"].to_numpy()] = np.arange(len(vocab))
    idf = 1 + np.log((1 + sample.count()) / (1 + vocab["count"].to_numpy()))
    return LanguageModel(
        languages,
        feature_by_hash,
        idf,
        np.zeros((len(vocab), len(languages)), np.float32),
    )


def _fit_weights(
    sample: DataFrame, model: LanguageModel, config: TrainingConfig
) -> LanguageModel:
    # FTRL keeps two accumulators per weight: the adjusted gradient sum (z) and the sum of squared gradients (n).
    state = np.zeros((2, *model.weights.shape), np.float32)
    shards = sample.repartitionByRange(config.shards, "shard").groupBy("shard")
    for epoch in range(config.epochs):
        broadcast_args = sample.sparkSession.sparkContext.broadcast(
            (model, state, config, epoch)
        )
        deltas_df = shards.applyInArrow(
            lambda shard: _run_epoch(*broadcast_args.value, shard),
            "cell int, change float",
        )
        # Sum as decimals so the result does not depend on aggregation order.
        delta_sum = (
            F.sum(F.col("change").cast("decimal(18, 10)")).cast("float").alias("change")
        )
        total_deltas = deltas_df.groupBy("cell").agg(delta_sum).toArrow()
        state.flat[total_deltas["cell"].to_numpy()] += (
            total_deltas["change"].to_numpy() / config.shards
        )
        broadcast_args.unpersist()
    return replace(model, weights=np.asfortranarray(_ftrl_weights(*state, config)))


def _ftrl_weights(z: np.ndarray, n: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Return the weights that minimise the cumulative linearised loss plus penalties. The L1 penalty zeroes most."""
    thresholded = np.sign(z) * np.maximum(np.abs(z) - config.l1, 0)
    return -thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _run_epoch(
    model: LanguageModel,
    initial_state: np.ndarray,
    config: TrainingConfig,
    epoch: int,
    shard: pa.Table,
) -> pa.Table:
    state = initial_state.copy()
    for label, texts in _iter_examples(shard, epoch):
        vectors = model.vectors(texts)
        row_splits = np.searchsorted(vectors.rows, np.arange(1, len(texts)))
        for features, values in zip(
            np.split(vectors.columns, row_splits), np.split(vectors.values, row_splits)
        ):
            z, n = state[:, features]
            weights = _ftrl_weights(z, n, config)
            errors = np.exp(_log_softmax(values @ weights))
            errors[label] -= 1
            gradient = np.outer(values, errors)
            new_n = n + gradient**2
            state[:, features] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / config.alpha * weights,
                new_n,
            )
    deltas = (state - initial_state).ravel()
    changed_indices = np.flatnonzero(deltas)
    return pa.table(
        {"cell": changed_indices.astype(np.int32), "change": deltas[changed_indices]}
    )


def _iter_examples(shard: pa.Table, seed: int) -> Iterator[tuple[int, pa.Array]]:
    """Yield (label, text with random excerpts) for each row, deterministically shuffled to mix the languages."""
    rows = sorted(
        zip(*(shard[name].to_pylist() for name in ("place", "number", "text")))
    )
    rng = np.random.default_rng(seed)
    for index in rng.permutation(len(rows)):
        _, label, text = rows[index]
        starts = (
            rng.integers(max(len(text) - length, 0) + 1)
            for length in EXCERPT_CHARACTERS
        )
        yield label, pa.array(
            [
                text,
                *(
                    text[start : start + length]
                    for start, length in zip(starts, EXCERPT_CHARACTERS)
                ),
            ]
        )


def _fit_temperature(sample: DataFrame, model: LanguageModel) -> LanguageModel:
    """Choose the temperature that minimises the negative log-likelihood on ``sample``."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)
    losses_df = sample.groupBy("shard").applyInArrow(
        lambda shard: _temperature_losses(broadcast_model.value, shard),
        "step long, loss double",
    )
    total_losses = (
        losses_df.groupBy("step")
        .agg(F.sum(F.col("loss").cast("decimal(28, 10)")).alias("loss"))
        .collect()
    )
    broadcast_model.unpersist()
    if not total_losses:
        return model
    # A weak prior at 1 keeps a small, perfectly classified sample from driving the temperature to its bound.
    best = min(
        sorted(total_losses),
        key=lambda row: float(row.loss) + np.log(TEMPERATURES[row.step]) ** 2,
    )
    return replace(model, temperature=float(TEMPERATURES[best.step]))


def _temperature_losses(model: LanguageModel, shard: pa.Table) -> pa.Table:
    losses = np.zeros(len(TEMPERATURES))
    for label, texts in _iter_examples(shard, 0):
        losses -= _log_softmax(model.logits(texts) / TEMPERATURES[:, None, None])[
            ..., label
        ].sum(axis=1)
    return pa.table({"step": np.arange(len(TEMPERATURES)), "loss": losses})


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def _distinct_ngrams(texts: pa.Array) -> dict[str, pa.Array]:
    rows, hashes, _ = count_ngrams(texts)
    return {
        "hashes": pa.ListArray.from_arrays(
            np.searchsorted(rows, range(len(texts) + 1)), hashes.astype(np.int32)
        )
    }


def _predictions(model: LanguageModel, texts: pa.Array) -> dict[str, np.ndarray]:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        code_points, lengths = to_code_points(texts)
        has_letters = (
            np.maximum.reduceat(
                folding("L").take(code_points, mode="clip"), start_offsets(lengths)
            )
            > 0
        )
        probs = np.exp(
            _log_softmax(model.logits(texts)[has_letters] / model.temperature)
        )
        predictions[has_letters] = np.array(model.languages, object)[
            probs.argmax(axis=1)
        ]
        scores[has_letters] = probs.max(axis=1)
    return {"lang_pred": predictions, "lang_score": scores}
