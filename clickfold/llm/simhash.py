"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay codewords for bucketing.

To find pairs within Hamming distance d, fingerprints are treated as circular and split into d + 1 segments. By the
pigeonhole principle at least one segment matches exactly, and at least one such segment is followed by two segments
with at most two differing bits in total. Each bucket key therefore combines a segment's exact value with a Golay
codeword for the next 23 bits. Close fingerprints always share a bucket, so joining on the bucket and verifying the
distance produces no false negatives.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import count, islice, pairwise, repeat, takewhile

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.llm import golay
from clickfold.llm.columns import sanitize_text
from clickfold.llm.workers import make_text_udf
from clickfold.operators.components import connected_components
from clickfold.operators.joins import KEY_LOAD, lookup, salted_lookup, bloom_anti_join
from clickfold.runtime import stage_to_parquet

BITS = 64
HASH_SEED = 42
# Above this distance, the 23-bit Golay word would extend into a third segment.
MAX_DISTANCE = 4
# Buckets with more fingerprints than this are split before the pairwise comparison.
BUCKET_ROWS = 256
SHINGLES_AT_ONCE = (1 << 16) - 1


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return (doc_id, fingerprint) for each row of ``docs``, with the SimHash stored as a signed 64-bit integer.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Each shingle of ``shingle_words`` words (or the
    whole text, if shorter) is joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set in
    more than half of the hashes.
    """
    fingerprint_udf = make_text_udf(
        docs.sparkSession, _fingerprints, "fingerprint long", shingle_words
    )
    return docs.select(
        "doc_id", fingerprint_udf(sanitize_text())["fingerprint"].alias("fingerprint")
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the minimum doc_id
    in the connected component. Fingerprints are deduplicated first, so any number of exact copies costs one row.

    Null texts and texts without words have fingerprint 0, which is matched like any other. Duplicate rows are
    preserved. A row with a null id gets the minimum id in its component, or null if there is none. Other columns
    are ignored, and empty input produces an empty result.
    """
    fingerprints = stage_to_parquet(compute_fingerprints(docs, shingle_words))
    distinct_df = stage_to_parquet(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least_id"), F.count("*").alias(KEY_LOAD)
        )
    )
    components = connected_components(
        find_close_pairs(distinct_df.select("fingerprint"), max_distance)
    )

    labeled_df = distinct_df.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = labeled_df.filter(F.isnotnull("component") | (F.col(KEY_LOAD) > 1))
    duplicates = stage_to_parquet(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = duplicates.groupBy("component").agg(
        F.min("least_id").alias("component_id"), F.count("*").alias(KEY_LOAD)
    )
    joined_df = salted_lookup(
        duplicates.withColumnRenamed(KEY_LOAD, "documents"),
        component_ids,
        ["component"],
    )
    component_lookup = joined_df.select(
        "fingerprint", "component_id", F.col("documents").alias(KEY_LOAD)
    )
    return salted_lookup(fingerprints, component_lookup, ["fingerprint"]).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs``, keeping the document with the minimum id in each near-duplicate cluster.

    All columns are preserved. Rows with a null id are dropped because they cannot be referenced. Among rows with
    the same id, one whose text sorts first is kept. Only texts that are likely to be dropped are shuffled.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    duplicate_ids = stage_to_parquet(docs.groupBy("doc_id").count().filter("count > 1"))
    if not duplicate_ids.isEmpty():
        grouped_by_id = docs.join(duplicate_ids, "doc_id", "left_semi").groupBy(
            "doc_id"
        )
        deduped_df = grouped_by_id.agg(
            F.min_by(F.struct("*"), sanitize_text()).alias("row")
        ).select("row.*")
        docs = bloom_anti_join(docs, duplicate_ids, ["doc_id"]).unionByName(deduped_df)
    clusters = find_near_duplicates(docs, shingle_words, max_distance)
    return bloom_anti_join(
        docs,
        stage_to_parquet(clusters.filter("doc_id <> component_id").select("doc_id")),
        ["doc_id"],
    )


def find_close_pairs(distinct_df: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return (node, neighbour) for all fingerprint pairs within ``max_distance`` bits, with node < neighbour.

    ``distinct_df`` holds the distinct fingerprints. Each pair is emitted from only one of its shared buckets, but
    may appear more than once if that bucket was split.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {MAX_DISTANCE}, not {max_distance}"
        )
    num_segments = max(max_distance, 2) + 1
    entries = _split_skewed_buckets(
        _build_bucket_entries(distinct_df, num_segments), num_segments
    )
    left = entries.withColumnRenamed("fingerprint", "node")
    # Force a sort-merge join: Spark's size estimate ignores the per-fingerprint fan-out and would broadcast too much.
    right = entries.selectExpr(
        "bucket AS other_bucket", "fingerprint AS neighbour"
    ).hint("merge")

    # A pair's canonical bucket is given by its first matching segment and its smallest shared codeword.
    shared_codewords = F.array_intersect(
        *(
            golay.codeword_indices(_rotated_word_sql(col, "turn"))
            for col in ("node", "neighbour")
        )
    )
    is_canonical = (F.col("turn") == _first_matching_rotation(num_segments)) & (
        F.col("codeword") == F.array_min(shared_codewords)
    )
    is_close = F.expr(
        f"node < neighbour AND bit_count(node ^ neighbour) <= {max_distance}"
    )
    return left.join(
        right, F.expr("bucket = other_bucket") & is_close & is_canonical
    ).select("node", "neighbour")


def _segments(num_segments: int) -> list[tuple[str, int]]:
    """Return each segment's bitmask and the bit offset of the Golay word that follows it."""
    boundaries = [BITS * i // num_segments for i in range(num_segments + 1)]
    return [
        (_mask_literal(range(start, end)), end % BITS)
        for start, end in pairwise(boundaries)
    ]


def _mask_literal(bits: Iterable[int]) -> str:
    """Return a SQL bigint literal with the given bits set."""
    return f"({np.uint64(sum(1 << bit for bit in bits)).view(np.int64)}L)"


def _rotated_word_sql(fingerprint: str, rotation: str | int) -> str:
    """Return SQL for the low 23 bits of ``fingerprint`` after rotating it right by ``rotation`` bits."""
    rotated = f"shiftrightunsigned({fingerprint}, {rotation}) | shiftleft({fingerprint}, {BITS} - {rotation})"
    return f"(({rotated}) & {_mask_literal(range(golay.WORD_BITS))})"


def _first_matching_rotation(num_segments: int) -> Column:
    diff_bits = "(node ^ neighbour)"
    cases = (
        f"WHEN ({diff_bits} & {mask}) = 0 AND bit_count({_rotated_word_sql(diff_bits, rotation)}) <= 2 THEN {rotation}"
        for mask, rotation in _segments(num_segments)
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def _build_bucket_entries(distinct_df: DataFrame, num_segments: int) -> DataFrame:
    """Return (bucket, turn, codeword, fingerprint), with about five rows per fingerprint and segment."""
    segments = ", ".join(
        f"({rotation} AS turn, fingerprint & {mask} AS segment)"
        for mask, rotation in _segments(num_segments)
    )
    segments_df = distinct_df.selectExpr("fingerprint", f"inline(array({segments}))")
    keyed_df = segments_df.withColumn(
        "codeword",
        F.explode(golay.codeword_indices(_rotated_word_sql("fingerprint", "turn"))),
    )
    return keyed_df.select(
        F.xxhash64("turn", "segment", "codeword").alias("bucket"),
        "turn",
        "codeword",
        "fingerprint",
    )


def _split_skewed_buckets(entries: DataFrame, num_segments: int) -> DataFrame:
    """Split buckets skewed by large near-duplicate clusters, ensuring that close pairs still share a bucket.

    Each level partitions the bits into ``num_segments`` new sets and splits the bucket once per set. A close pair
    matches exactly on at least one set. Successive levels assign bits by successive digits of their position in base
    ``num_segments``. After the last level, so few bits can vary within a bucket that its size is bounded regardless
    of the number of documents.
    """
    unskewed_dfs = []
    for stride in takewhile(
        lambda stride: stride < BITS, (num_segments**level for level in count())
    ):
        bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias(KEY_LOAD))
        skewed_buckets = stage_to_parquet(
            bucket_sizes.filter(F.col(KEY_LOAD) > BUCKET_ROWS)
        )
        if not (num_skewed := skewed_buckets.count()):
            break
        flagged_df = lookup(
            entries,
            skewed_buckets.withColumn("crowded", F.lit(True)),
            ["bucket"],
            num_skewed,
        )
        unskewed_dfs.append(flagged_df.filter("crowded IS NULL").drop("crowded"))
        masks = (
            _mask_literal(
                bit for bit in range(BITS) if bit // stride % num_segments == i
            )
            for i in range(num_segments)
        )
        sub_buckets = ", ".join(
            f"xxhash64(bucket, {mask}, fingerprint & {mask})" for mask in masks
        )
        split_df = flagged_df.filter("crowded").withColumn(
            "bucket", F.expr(f"explode(array_distinct(array({sub_buckets})))")
        )
        entries = stage_to_parquet(split_df.drop("crowded"))
    return reduce(DataFrame.unionByName, unskewed_dfs, entries)


def _fingerprints(shingle_words: int, texts: pa.Array) -> dict[str, np.ndarray]:
    bit_vectors = [
        _majority_bits(text.lower().split(), shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return {"fingerprint": np.packbits(bit_vectors, bitorder="little").view("<i8")}


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    """Return a boolean array marking the bits that are set in more than half of the shingle hashes."""
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        bits = np.unpackbits(
            hashes[start : start + SHINGLES_AT_ONCE].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)
