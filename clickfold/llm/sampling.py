"""Size-limited sampling of labeled texts for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfold.llm.columns import sanitize_text
from clickfold.operators.joins import KEY_LOAD, lookup
from clickfold.runtime import checkpointed, stage_to_parquet


def sample_training_data(
    docs: DataFrame, labels_df: DataFrame, max_rows: int, max_characters: int
) -> DataFrame:
    """Return (label, place, text) for a random sample of the ``docs`` labeled in ``labels_df`` (doc_id, label).

    Each label gets at most ``max_rows`` distinct, untruncated texts totaling at most ``max_characters``. ``place`` is
    the sampling rank, which depends only on the IDs. Rows with a null ID or label are never sampled. Empty texts,
    duplicate texts and texts longer than half of ``max_characters`` are dropped after sampling. Only sampled texts
    are shuffled.
    """
    sampled_ids_df = _sample_ids_per_label(
        labels_df.filter("doc_id IS NOT NULL AND label IS NOT NULL"), max_rows
    )
    sampled_ids_df = checkpointed(
        sampled_ids_df.groupBy("doc_id").agg(
            F.min(F.struct("label", "place")).alias("draw")
        )
    )
    texts_df = lookup(docs.select("doc_id", "text"), sampled_ids_df, ["doc_id"]).filter(
        "draw IS NOT NULL"
    )
    texts_df = texts_df.select("draw.*", sanitize_text().alias("text")).filter(
        F.length("text").between(1, max_characters // 2)
    )
    deduplicated_df = texts_df.groupBy("label", "text").agg(
        F.min("place").alias("place")
    )

    cumulative_chars = F.sum(F.length("text")).over(
        Window.partitionBy("label").orderBy("place", "text")
    )
    capped_df = deduplicated_df.withColumn("so_far", cumulative_chars).filter(
        F.col("so_far") <= max_characters
    )
    return stage_to_parquet(capped_df.select("label", "place", "text"))


def _sample_ids_per_label(labels_df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` IDs with the lowest hashes per label, with their rank as ``place``.

    Even the top rows from each input file would overload the single task that ranks a label. To avoid this, rows are
    counted per label first, then prefiltered with a hash threshold that leaves about twice ``max_rows`` to rank.
    """
    label_counts_df = checkpointed(
        labels_df.groupBy("label").agg(
            F.count("*").alias("rows"), F.count("*").alias(KEY_LOAD)
        )
    )
    expected_rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("rows")
    candidates_df = lookup(labels_df, label_counts_df, ["label"]).filter(
        expected_rank <= 2 * max_rows + 50
    )
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    return (
        candidates_df.select("label", "doc_id")
        .distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= max_rows)
    )
