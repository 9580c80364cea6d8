"""Two class-conditional Kneser-Ney bigram models that back off to shared counts.

Independently trained models differ by chance on every rare n-gram, and that noise masks the few discriminative words.
Each class is therefore discounted more heavily than usual: it retains only the count in excess of a multiple of the
other class's rate. The removed counts are pooled and discounted again. A word's probability interpolates

    the class bigram, the shared bigram, the class continuation count, the shared one, and a uniform distribution,

with each level receiving the backoff mass of the previous one. Singleton n-grams are discounted to zero at every
level, so they need not be stored.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from clickfold.llm.arrays import chained

DISCOUNT = 1.0
# A class-specific count is zeroed if it is below this multiple of the count expected at the other class's rate.
CONTRAST = 5.0
# Vocabulary size for the uniform fallback distribution.
ASSUMED_VOCABULARY_SIZE = 1 << 20


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts used to fit the models. Each table has one column per class and may omit rows that sum to 1.

    Attributes:
        pairs: The count of each bigram, indexed by (context, word).
        contexts: The total count of all bigrams that start with each word.
        words: The number of distinct bigrams that end with each word (its continuation count).
        total: The number of distinct bigrams.
    """

    pairs: pd.DataFrame
    contexts: pd.DataFrame
    words: pd.DataFrame
    total: np.ndarray


class KneserNey:
    """Bigram models for both classes. Each array has one column per class and a final row for unseen keys."""

    def __init__(self, counts: NgramCounts) -> None:
        context, word = (
            counts.pairs.index.get_level_values(level).to_numpy(np.uint64)
            for level in (0, 1)
        )
        self.pairs = pd.Index(chained(context, word))
        self.contexts = counts.contexts.index
        self.words = counts.words.index

        probs, backoff = _estimate_order(
            counts.words.to_numpy(), counts.total[None], np.zeros(len(self.words), int)
        )
        self.word_terms = (
            np.vstack([probs, [0, 0]]) + backoff / ASSUMED_VOCABULARY_SIZE
        ).astype(np.float32)
        group_ids = self.contexts.get_indexer(context)
        probs, backoff = _estimate_order(
            counts.pairs.to_numpy(), counts.contexts.to_numpy(), group_ids
        )
        self.pair_terms = np.vstack([probs, [0, 0]]).astype(np.float32)
        self.backoffs = np.vstack([backoff, [1, 1]]).astype(np.float32)

    def probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return P(word | context) under each class's model."""
        bigram_probs = self.pair_terms.take(
            self.pairs.get_indexer(chained(contexts, words)), axis=0
        )
        backoff = self.backoffs.take(self.contexts.get_indexer(contexts), axis=0)
        return bigram_probs + backoff * self.word_terms.take(
            self.words.get_indexer(words), axis=0
        )


def _estimate_order(
    counts: np.ndarray, totals: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate one n-gram order for both classes, returning discounted probabilities and per-group backoff weights."""

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.bincount(group_ids, column, len(totals)) for column in values.T], axis=1
        )

    combined_counts = counts.sum(axis=1, keepdims=True)
    combined_totals = totals.sum(axis=1, keepdims=True)
    other_rate = (counts[:, ::-1] + 1) / (totals[:, ::-1] + 1)[group_ids]
    class_counts = np.maximum(
        counts - CONTRAST * other_rate * totals[group_ids] - DISCOUNT, 0
    )
    class_probs = class_counts / np.maximum(totals, 1)[group_ids]
    shared_weight = 1 - sum_by_group(class_probs)

    pooled_totals = np.maximum(
        combined_totals - sum_by_group(class_counts).sum(axis=1, keepdims=True), 1
    )
    shared_probs = (
        np.maximum(
            combined_counts - class_counts.sum(axis=1, keepdims=True) - DISCOUNT, 0
        )
        / pooled_totals[group_ids]
    )
    return class_probs + shared_weight[group_ids] * shared_probs, shared_weight * (
        1 - sum_by_group(shared_probs)
    )
