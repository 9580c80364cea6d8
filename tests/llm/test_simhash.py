"""Test SimHash fingerprints, near-duplicate pairs and groups against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from clickfold.llm import golay, queries, simhash
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    awkward,
    by_id,
    documents,
    generate_text,
    stored,
    table,
    split_words,
)


def fingerprint_of(text: str | None) -> int:
    words = split_words((text or "").encode().lower().decode())
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = {doc_id: doc_id for doc_id in fingerprints}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_words_within_hamming_distance_two_share_a_bucket_key():
    def get_bucket_keys(word: int) -> set[int]:
        return {
            word >> golay.CHECK_BITS ^ correction
            for correction in golay.index_corrections()[golay.syndrome(word)]
        }

    assert Counter(map(len, golay.index_corrections())) == {1: 277, 6: 1771}
    for word in random.Random(0).sample(range(1 << 23), 100):
        assert all(
            get_bucket_keys(word) & get_bucket_keys(word ^ (1 << a | 1 << b))
            for a in range(23)
            for b in range(a + 1)
        )


def test_query_matches_all_pairs_reference(spark, sample_site):
    fingerprints = {
        doc["doc_id"]: fingerprint_of(doc["text"]) for doc in stored(sample_site)
    }
    groups = reference_duplicate_groups(fingerprints)
    actual = queries.simhash_groups(spark, sample_site).collect()
    assert sorted(map(tuple, actual)) == [
        (i, f"{fingerprints[i]:016x}", groups[i]) for i in sorted(fingerprints)
    ]


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(1, 256), (2, 9999), (2, 3), (3, 20), (4, 256)]
)
def test_finds_all_close_pairs_in_dense_clusters(
    spark, monkeypatch, distance, bucket_rows
):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    rng, fingerprints = random.Random(distance), set()
    for centre, num_variable_bits in (
        (0, 64),
        (2**64 - 1, 64),
        (rng.getrandbits(64), 12),
        (rng.getrandbits(64), 64),
    ):
        variable_bits = rng.sample(range(64), num_variable_bits)
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 4)))
            for _ in range(150)
        }
    actual = simhash.find_close_pairs(
        table(spark, zip(map(signed, fingerprints)), "fingerprint long"), distance
    ).collect()
    expected = {
        tuple(sorted(map(signed, p)))
        for p in combinations(fingerprints, 2)
        if (p[0] ^ p[1]).bit_count() <= distance
    }
    assert set(map(tuple, actual)) == expected
    assert bucket_rows < len(fingerprints) or len(actual) == len(expected)


def test_edge_case_texts_near_duplicates_and_skewed_group(spark, as_if_huge):
    near_duplicates = [
        f"{generate_text(5, 1500)} {generate_text(seed, 4)}" for seed in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(4, 70_000),
        *near_duplicates,
        *["the same words again"] * 60,
    ]
    fingerprints = dict(enumerate(map(fingerprint_of, texts)))
    groups = reference_duplicate_groups(fingerprints)
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    docs = awkward(documents(spark, texts), "fingerprint", "component_id")
    assert sorted(map(tuple, simhash.find_near_duplicates(docs).collect())) == [
        (i, signed(fingerprints[i]), groups[i]) for i in fingerprints
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A  b c"),
        (3, "x y z"),
        (3, "p q r"),
        (None, "n"),
        (4, None),
        (5, ""),
    ]
    docs = awkward(table(spark, rows, DOCUMENTS_SCHEMA), "fingerprint", "_word")
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert {doc_id: row.text for doc_id, row in by_id(deduplicated_df).items()} == {
        1: "a b c",
        3: "p q r",
        4: None,
    }


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
