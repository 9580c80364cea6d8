"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np

# Odd constant for multiplicative (Fibonacci) hashing: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sequence_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence in the flat array."""
    return np.cumsum(lengths) - lengths


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def covering_windows(
    lengths: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cover each sequence with the fewest evenly spaced, possibly overlapping windows of exactly ``window_size``.

    A shorter sequence gets a single window, and an empty one gets none. Returns each window's sequence index and
    size, and the concatenated element indices of all windows.
    """
    window_counts = -(-lengths // window_size)
    seq_ids = sequence_indices(window_counts)
    sizes = np.minimum(lengths, window_size)[seq_ids]
    starts = (
        ranges(0, window_counts)
        * (lengths[seq_ids] - sizes)
        // np.maximum(window_counts - 1, 1)[seq_ids]
    )
    return seq_ids, sizes, ranges(start_offsets(lengths)[seq_ids] + starts, sizes)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts, counts = runs(sorted_values)
    return sorted_values[starts], counts


def slice_by_cost(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield consecutive slices whose total cost is at most ``max_cost``. A costlier item gets its own slice."""
    cum_costs = np.cumsum(costs, dtype=np.int64)
    start = 0
    while start < len(cum_costs):
        stop = max(
            int(
                np.searchsorted(
                    cum_costs, cum_costs[start] - costs[start] + max_cost, "right"
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def chained(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise into order-sensitive 64-bit hashes."""
    return (first ^ (first >> np.uint64(29))) * HASH_MULTIPLIER + second
