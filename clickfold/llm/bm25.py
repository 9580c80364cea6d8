"""A BM25 inverted index that uses block-max WAND to retrieve every entry whose score reaches a threshold.

All posting lists are split into blocks at the same entry id boundaries, and each block stores its maximum weight
(Ding and Suel, SIGIR 2011; Dimopoulos, Nepomnyachiy and Suel, SIGIR 2013). Because the threshold is fixed, all queries
and blocks are independent, so the cursors of a whole batch advance together in vectorized operations.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from clickfold.llm.arrays import (
    start_offsets,
    sequence_indices,
    ranges,
    runs,
    slice_by_cost,
    count_unique,
)

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 8
# Limit on the number of cursors and block sums held in memory at once.
CURSORS_AT_ONCE = 1 << 20
# Floating-point tolerance, so rounding error cannot prune an entry whose score equals the threshold.
SLACK = 1e-9

# Parallel arrays of query ids, entry ids and scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class BlockMaxIndex:
    """An inverted index built from the entries' concatenated word hashes (``words``) and their ``lengths``.

    ``idf`` maps each word to its inverse document frequency, and ``mean_length`` is the average entry length. Both
    describe the whole collection, of which this index may hold only a shard. Scores are normalized by each entry's
    self-score (its score against its own text), so one threshold works for both short and long entries.

    If ``min_matches`` is given, scores are instead normalized by the total weight of that many of the entry's
    lowest-weighted words, so any query that matches that many of its words scores at least 1. ``floors`` holds this
    normalizer as a fraction of the entry's self-score.
    """

    def __init__(
        self,
        words: np.ndarray,
        lengths: np.ndarray,
        idf: pd.Series,
        mean_length: float,
        min_matches: np.ndarray | None = None,
    ) -> None:
        self.terms = idf.index
        self.blocks = -(-len(lengths) // BLOCK_ENTRIES)
        self.width = self.blocks * BLOCK_ENTRIES
        self.postings, term_freqs = count_unique(
            self.terms.get_indexer(words) * self.width + sequence_indices(lengths)
        )
        term_ids, self.entries = np.divmod(self.postings, self.width)
        length_norm = K1 * (1 - B + B * lengths[self.entries] / mean_length)
        weights = (
            idf.to_numpy()[term_ids]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm)
        )
        self_scores = norms = np.bincount(self.entries, weights)
        if min_matches is not None:
            # Split each term's weight evenly across its occurrences.
            order = np.lexsort((weights / term_freqs, self.entries))
            asc_weights = np.repeat((weights / term_freqs)[order], term_freqs[order])
            norms = np.bincount(
                sequence_indices(min_matches),
                asc_weights[ranges(start_offsets(lengths), min_matches)],
            )
        self.weights = weights / norms[self.entries]
        self.floors = norms / self_scores

        self.block_starts, self.block_lengths = runs(self.postings // BLOCK_ENTRIES)
        self.block_numbers = self.entries[self.block_starts] // BLOCK_ENTRIES
        self.block_maxima = np.maximum.reduceat(self.weights, self.block_starts)
        self.first_blocks, self.block_counts = runs(term_ids[self.block_starts])
        self.term_maxima = np.maximum.reduceat(self.block_maxima, self.first_blocks)

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Yield all hits that score at least ``threshold``, given parallel arrays of query ids and term ids."""
        query_ids, terms = np.divmod(
            count_unique(query_ids * len(self.terms) + terms)[0], len(self.terms)
        )
        is_candidate = (
            np.bincount(query_ids, self.term_maxima[terms])[query_ids]
            >= threshold - SLACK
        )
        query_ids = query_ids[is_candidate]
        terms = terms[is_candidate]
        starts, lengths = runs(query_ids)
        for batch in slice_by_cost(
            np.add.reduceat(self.block_counts[terms], starts) + self.blocks,
            CURSORS_AT_ONCE,
        ):
            batch_terms = terms[ranges(starts[batch], lengths[batch])]
            lanes, blocks = self._live_blocks(
                sequence_indices(lengths[batch]), batch_terms, threshold
            )
            for hit_lanes, entry_ids, scores in self._wand(lanes, blocks, threshold):
                yield query_ids[starts[batch]][
                    hit_lanes // self.blocks
                ], entry_ids, scores

    def _live_blocks(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lanes and posting blocks that survive block-max pruning. A lane is a (query, entry range) pair."""
        counts = self.block_counts[terms]
        blocks = ranges(self.first_blocks[terms], counts)
        lanes = np.repeat(query_ids * self.blocks, counts) + self.block_numbers[blocks]
        is_live = (np.bincount(lanes, self.block_maxima[blocks]) >= threshold - SLACK)[
            lanes
        ]
        return lanes[is_live], blocks[is_live]

    def _wand(
        self, lanes: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Advance a cursor through each block, scoring only the pivot entries.

        A lane's pivot is the first entry at which the cumulative sum of its cursors' block maxima reaches the
        threshold. No earlier entry can reach it, so the cursors skip ahead to the pivot.
        """
        cursors = self.block_starts[blocks]
        while len(cursors):
            order = np.argsort(
                lanes * BLOCK_ENTRIES + self.entries[cursors] % BLOCK_ENTRIES
            )
            lanes = lanes[order]
            blocks = blocks[order]
            cursors = cursors[order]
            starts, lengths = runs(lanes)
            # Clip maxima to the threshold: the excess cannot change a pivot and would reduce the cumsum's precision.
            entries = self.entries[cursors]
            maxima = np.minimum(self.block_maxima[blocks], threshold)
            upper_bounds = np.cumsum(maxima)
            upper_bounds -= np.repeat((upper_bounds - maxima)[starts], lengths)
            pivots = np.minimum.reduceat(
                np.where(upper_bounds >= threshold - SLACK, entries, self.width), starts
            )

            cursor_pivots = np.repeat(pivots, lengths)
            target_postings = self.postings[cursors] - entries + cursor_pivots
            before_pivot = (entries < cursor_pivots) & (cursor_pivots < self.width)
            cursors[before_pivot] = np.searchsorted(
                self.postings, target_postings[before_pivot]
            )
            on_pivot = (self.postings.take(cursors, mode="clip") == target_postings) & (
                cursor_pivots < self.width
            )
            scores = np.add.reduceat(
                self.weights.take(cursors, mode="clip") * on_pivot, starts
            )
            is_hit = scores >= threshold - SLACK
            yield lanes[starts][is_hit], pivots[is_hit], scores[is_hit]

            cursors += on_pivot
            active = (cursor_pivots < self.width) & (
                cursors < self.block_starts[blocks] + self.block_lengths[blocks]
            )
            lanes = lanes[active]
            blocks = blocks[active]
            cursors = cursors[active]
