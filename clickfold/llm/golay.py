"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, The Computer Journal, 2000).

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. A word's
hash keys are the indices of the codewords that it and its 23 single-bit neighbours decode to, giving one or six
distinct keys. Two words within Hamming distance 2 share a neighbour, and therefore a key.
"""

from functools import cache
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickfold.llm.columns import nested_literal

WORD_BITS, CHECK_BITS, CORRECTED_BITS = 23, 11, 3
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. The codewords are its multiples, and their top 12 bits are their indices.
GENERATOR_POLYNOMIAL = 0b110001110101


def syndrome(word: int) -> int:
    """Return ``word`` modulo the generator polynomial. The result depends only on the word's error pattern."""
    for shift in reversed(range(WORD_BITS - CHECK_BITS)):
        if word >> (shift + CHECK_BITS):
            word ^= GENERATOR_POLYNOMIAL << shift
    return word


@cache
def index_corrections() -> list[list[int]]:
    """Build a lookup table from each syndrome to the XOR masks that turn a word's top 12 bits into its hash keys."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    errors = (
        sum(bits)
        for weight in range(CORRECTED_BITS + 1)
        for bits in combinations(bit_masks, weight)
    )
    error_by_syndrome = {syndrome(error): error for error in errors}
    mask_syndromes = [(mask, syndrome(mask)) for mask in (0, *bit_masks)]
    return [
        sorted(
            {
                (mask ^ error_by_syndrome[word_syndrome ^ delta]) >> CHECK_BITS
                for mask, delta in mask_syndromes
            }
        )
        for word_syndrome in range(1 << CHECK_BITS)
    ]


def codeword_indices(word: str) -> Column:
    """Return the array of hash keys for ``word``, a SQL expression that evaluates to a 23-bit integer."""
    # The syndrome is linear, so each of its bits is the parity of a subset of the word's bits.
    masks = (
        sum((syndrome(1 << bit) >> check & 1) << bit for bit in range(WORD_BITS))
        for check in range(CHECK_BITS)
    )
    word_syndrome = F.expr(
        " | ".join(
            f"shiftleft(bit_count({word} & {mask}) & 1, {n})"
            for n, mask in enumerate(masks)
        )
    )
    data_bits = F.expr(f"int(shiftright({word}, {CHECK_BITS}))")
    corrections = F.get(
        nested_literal(index_corrections(), "array<array<int>>"), word_syndrome
    )
    return F.transform(corrections, lambda correction: data_bits.bitwiseXOR(correction))
