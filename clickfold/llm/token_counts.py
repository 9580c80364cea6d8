"""Token counting with a cache keyed by content digest, so each text is encoded only once per tokenizer.

The cache is a Parquet table of (content_digest, n_tokens), partitioned by ``tokenizer_digest``.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from clickfold.llm.columns import sanitize_text
from clickfold.llm.vocabulary import Vocabulary
from clickfold.llm.workers import make_text_udf
from clickfold.operators.joins import bloom_prefilter, salted_lookup, bloom_anti_join
from clickfold.runtime import create_local_dataframe, stage_to_parquet
from clickfold.sources.files import Files

CACHE_SCHEMA = StructType(
    [StructField("content_digest", BinaryType()), StructField("n_tokens", LongType())]
)
_ROW_KEY = ["row_hash", "content_digest"]


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_dir: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens, content_digest) for each row of ``docs``, using the cache in ``cache_dir``.

    Digests are joined against the cached counts. One text is encoded per cache miss, and its count is appended to
    the cache before this function returns. The cache is append-only, and duplicate entries from concurrent runs are
    deduplicated on read, so a failed run is safe to retry.

    Default normalization does not affect the token count: null becomes the empty string, and the bytes are valid
    UTF-8. ``normalize`` can apply further changes, such as standardizing line endings; the byte length, digest and
    token count are then computed on its output. Texts are not truncated. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    partition_path = f"{cache_dir}/tokenizer_digest={vocabulary.digest}"
    content = normalize(sanitize_text()) if normalize else sanitize_text()
    texts = docs.select("doc_id", content.alias("content")).withColumns(
        {
            "row_hash": F.xxhash64("doc_id"),
            "content_digest": F.unhex(F.sha2("content", 256)),
        }
    )
    doc_digests = stage_to_parquet(
        texts.select(
            "doc_id", *_ROW_KEY, F.octet_length("content").cast("long").alias("n_bytes")
        )
    )

    distinct_digests = doc_digests.groupBy("content_digest").agg(
        F.min("row_hash").alias("row_hash")
    )
    cache_misses = stage_to_parquet(
        distinct_digests.join(
            _read_cached_counts(partition_path, doc_digests),
            "content_digest",
            "left_anti",
        )
    )
    if not cache_misses.isEmpty():
        # Whether the miss rate is very high or very low, one of the two Bloom filters avoids shuffling most texts.
        skipped_rows = doc_digests.join(cache_misses, _ROW_KEY, "left_anti")
        uncached_texts = bloom_anti_join(
            bloom_prefilter(texts, cache_misses, _ROW_KEY), skipped_rows, _ROW_KEY
        )
        count_udf = make_text_udf(spark, _count, "n_tokens long", vocabulary)
        new_entries = uncached_texts.select(
            "content_digest", count_udf("content")["n_tokens"].alias("n_tokens")
        )
        new_entries.distinct().write.mode("append").parquet(partition_path)

    counts = _read_cached_counts(partition_path, doc_digests).distinct()
    return salted_lookup(doc_digests, counts, ["content_digest"]).select(
        "doc_id", "n_bytes", "n_tokens", "content_digest"
    )


def _read_cached_counts(partition_path: str, digests: DataFrame) -> DataFrame:
    """Read the cache entries for ``digests``, plus a few Bloom filter false positives.

    Prefiltering keeps a small batch from shuffling the entire cache.
    """
    spark = digests.sparkSession
    if Files(spark).exists(partition_path):
        return bloom_prefilter(
            spark.read.schema(CACHE_SCHEMA).parquet(partition_path),
            digests,
            ["content_digest"],
        )
    return create_local_dataframe(spark, [], CACHE_SCHEMA)


def _count(vocabulary: Vocabulary, texts: pa.Array) -> dict[str, list[int]]:
    return {"n_tokens": [len(ids) for ids in vocabulary.encode(texts.to_pylist())]}
