"""Skew-resistant joins for data where one key, such as the top link or the empty referrer, has most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.runtime import checkpointed

# Maximum row count of a broadcast lookup table, typically some tens of megabytes.
BROADCAST_ROWS = 500_000
# Every ROW_BYTES of string data counts as one extra row, which caps a broadcast at 128 MB of text.
ROW_BYTES = 256
# Keys with more rows than this are salted across several tasks.
ROWS_PER_SALT = 200_000
# Maximum number of salted keys. Any remaining key has under 1/10,000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
# Optional lookup table column: an upper bound on the number of rows that will join to each key.
KEY_LOAD = "key_load"
# Bloom filter size in 64-bit words. The false positive rate is 3% with 5 million keys and 20% with 20 million.
FILTER_WORDS = 1 << 20


def weighted_row_count(table: DataFrame) -> Column:
    """Return an aggregate that counts the rows of a lookup ``table``, weighting each by the size of its strings."""
    lengths = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in table.dtypes
        if dtype == "string"
    )
    return F.zeroifnull(F.sum(1 + F.floor(sum(lengths, F.lit(0)) / ROW_BYTES)))


def fits_broadcast(row_count: int) -> bool:
    """Return whether a lookup table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    max_table_rows: int | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a lookup ``table`` with unique join keys.

    A small table is broadcast; a large one is joined with the hot keys salted. ``max_table_rows`` is an optional upper
    bound on the table's size; without it, the size is computed. Similarly, hot keys are derived from the table's
    ``KEY_LOAD`` column if present, and otherwise detected in an extra pass over ``rows``.
    """
    if fits_broadcast(
        table.agg(weighted_row_count(table)).first()[0]
        if max_table_rows is None
        else max_table_rows
    ):
        return rows.join(F.broadcast(table.drop(KEY_LOAD)), list(keys), "left")
    return salted_lookup(rows, table, keys)


def salted_lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join like :func:`lookup`, but never broadcast ``table``. Use this for a table that grows with ``rows``.

    Each hot key is salted in proportion to its row count, and only its lookup row is replicated, once per salt.
    """
    keys_to_cast = (
        key for key in keys if dict(table.dtypes)[key] != dict(rows.dtypes)[key]
    )
    table = table.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys_to_cast}
    )
    # Hashing lets null keys be handled like any other key. A collision only salts a key unnecessarily.
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    key_loads = (
        table if KEY_LOAD in table.columns else rows.withColumn(KEY_LOAD, F.lit(1))
    )
    salt_counts = key_loads.groupBy(key_hash).agg(
        F.ceil(F.sum(KEY_LOAD) / ROWS_PER_SALT).cast("int").alias("_salts")
    )
    hot_keys = checkpointed(
        salt_counts.filter("_salts > 1").orderBy(F.desc("_salts")).limit(MAX_HOT_KEYS)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(F.broadcast(hot_keys), "_key_hash", "left")
            .drop("_key_hash")
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    salted = with_salt_count(rows).withColumn(
        "_salt", F.spark_partition_id() % num_salts
    )
    replicated = with_salt_count(table).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], "left")
        .drop("_salt", KEY_LOAD)
    )


def bloom_prefilter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key occurs in ``wanted``, plus any false positives, without shuffling ``rows``.

    The join keys must have the same types on both sides. The Bloom filter built from them has at most
    ``FILTER_WORDS`` rows regardless of the number of keys, so it can always be broadcast.
    """
    return _apply_bloom_filter(
        rows, _build_bloom_filter(wanted, keys), keys, "left_semi"
    )


def bloom_anti_join(
    rows: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join wide ``rows`` to ``excluded``. The join keys must have the same types on both sides.

    Only Bloom filter matches are shuffled. All other rows keep their partitioning and order, at the cost of
    scanning ``rows`` twice.
    """
    words = _build_bloom_filter(excluded, keys)
    candidates = _apply_bloom_filter(rows, words, keys, "left_semi")
    false_positives = candidates.join(excluded.select(*keys), list(keys), "left_anti")
    return _apply_bloom_filter(rows, words, keys, "left_anti").unionByName(
        false_positives
    )


def anti_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], max_table_rows: int
) -> DataFrame:
    """Anti-join ``rows`` to a lookup ``table`` with at most ``max_table_rows`` unique keys.

    A small table is broadcast. Otherwise only Bloom filter matches are shuffled, with the hot keys salted as in
    :func:`lookup`.
    """
    if fits_broadcast(max_table_rows):
        return rows.join(F.broadcast(table.select(*keys)), list(keys), "left_anti")
    words = _build_bloom_filter(table, keys)
    candidates = _apply_bloom_filter(rows, words, keys, "left_semi")
    false_positives = salted_lookup(
        candidates, table.withColumn("_found", F.lit(True)), keys
    ).filter("_found IS NULL")
    return _apply_bloom_filter(rows, words, keys, "left_anti").unionByName(
        false_positives.drop("_found")
    )


def _bloom_position(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return the Bloom filter word index for each row's key, and the mask of its two bits in that word."""
    key_hash = F.xxhash64(*keys)
    # shiftleft uses only the low six bits of the shift amount, so no masking is needed.
    shifts = (F.shiftright(key_hash, low_bit).cast("int") for low_bit in (52, 58))
    first_bit, second_bit = (
        F.call_function("shiftleft", F.expr("1L"), shift) for shift in shifts
    )
    return F.pmod(key_hash, F.lit(FILTER_WORDS)), first_bit.bitwiseOR(second_bit)


def _build_bloom_filter(wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    word_index, mask = _bloom_position(keys)
    return wanted.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def _apply_bloom_filter(
    rows: DataFrame, words: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    word_index, mask = _bloom_position(keys)
    return rows.join(
        F.broadcast(words),
        (word_index == words["_word"]) & (mask.bitwiseAND(words["_bits"]) == mask),
        how,
    )
