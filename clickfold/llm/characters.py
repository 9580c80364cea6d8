"""Vectorized conversion of text batches to arrays of code points or word hashes."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from clickfold.llm.arrays import HASH_MULTIPLIER, start_offsets

# All letters and digits have code points below this value.
TABLE_SIZE = 0x33500
# Thai, Lao, Myanmar, Khmer, kana and Han are written without spaces, so each of their characters counts as a word.
UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x9FFF),
    (0x20000, TABLE_SIZE),
)


@cache
def folding(categories: str) -> np.ndarray:
    """Build a lookup table that lowercases code points in the major Unicode ``categories`` and maps the rest to 0."""
    characters = map(chr, range(TABLE_SIZE + 1))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in categories else 0
            for c in characters
        ],
        "u4",
    )


@cache
def _build_unspaced_table() -> np.ndarray:
    table = np.zeros(TABLE_SIZE + 1, bool)
    for first, last in UNSPACED_SCRIPT_RANGES:
        table[first : last + 1] = True
    return table


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides, then return the concatenated code points and the padded lengths."""
    padded = [f" {text} " for text in texts.to_pylist()]
    return np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), np.fromiter(
        map(len, padded), np.int64
    )


def hash_words(
    texts: pa.Array, stem_length: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each lowercased run of letters, marks and digits, and the number of hashes per text.

    If ``stem_length`` is given, any longer word produces two hashes: one for its stem and one for its suffix.
    """
    code_points, lengths = to_code_points(texts)
    folded = folding("LMN").take(code_points, mode="clip")
    is_word_char = folded != 0
    is_unspaced = _build_unspaced_table()[folded]
    is_boundary = (
        ~(is_word_char[1:] & is_word_char[:-1]) | is_unspaced[1:] | is_unspaced[:-1]
    )
    starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
    if stem_length:
        ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
        starts = np.sort(
            np.concatenate([starts, starts[ends - starts > stem_length] + stem_length])
        )

    # Polynomial hash over batch offsets. Dividing by the power at each word's start makes it position-independent.
    mod_inverse = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
    sums = np.add.reduceat(
        folded * np.cumprod(np.full(len(code_points), HASH_MULTIPLIER)), starts
    )
    hashes = sums * np.cumprod(np.full(len(code_points), mod_inverse))[starts - 1]
    return hashes, np.diff(
        np.searchsorted(starts, start_offsets(lengths)), append=len(starts)
    )
