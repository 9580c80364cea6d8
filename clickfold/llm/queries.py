"""Queries that run the corpus operators with production settings, given a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.llm import (
    decontamination,
    language,
    license_scan,
    mixing,
    quality,
    secret_scan,
    simhash,
    toxicity,
    url_filter,
)
from clickfold.llm.token_counts import count_tokens
from clickfold.llm.vocabulary import load_vocabulary
from clickfold.runtime import new_scratch_folder, stage_to_parquet

TOKENIZER = "piece_bpe_32k.model"
FERTILITY_TOKENIZERS = (TOKENIZER, "byte_bpe_multi_50k.tiktoken")
CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout set, whose labels are excluded from training to measure accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def token_counts(
    spark: SparkSession, data_dir: str, cache: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens and flag context overflow. Create a new cache if ``cache`` is not set."""
    vocabulary = load_vocabulary(spark, TOKENIZER)
    counts_df = count_tokens(
        read_table(spark, data_dir),
        vocabulary,
        cache or new_scratch_folder(spark, "token-cache"),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, with its source's size and target."""
    word_counts_df = stage_to_parquet(
        mixing.with_word_counts(read_table(spark, data_dir)).select(
            "doc_id", "source", "size"
        )
    )
    mixed_df = mixing.mix_sources(
        word_counts_df, mixing.cyclic_weights(SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked ``benchmark`` items, and best-matching item."""
    docs = read_table(spark, data_dir)
    leaks_df = decontamination.find_leaks(
        docs,
        decontamination.split_benchmark_items(read_table(spark, data_dir, "benchmark")),
    )
    best_match = F.max(
        F.struct("bm25", "question_overlap", "answer_overlap", "item_id")
    ).alias("best")
    joined_df = docs.select("doc_id").join(
        leaks_df.groupBy("doc_id").agg(best_match, F.count("*").alias("n")),
        "doc_id",
        "left",
    )
    return joined_df.select(
        "doc_id",
        F.isnotnull("n").alias("contaminated"),
        F.zeroifnull("n").alias("n_leaks"),
        "best.*",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's known-pattern secret spans, plus all spans as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    pattern_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    return secret_scan.scan_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on ``labels``, excluding the holdout set."""
    docs = read_table(spark, data_dir)
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "likelihood_gap",
        "passage_gap",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and tokenizer metrics, and whether it passes the base rules and outlier checks."""
    vocabularies = [load_vocabulary(spark, name) for name in FERTILITY_TOKENIZERS]
    return quality.evaluate_quality(read_table(spark, data_dir), vocabularies).select(
        "doc_id",
        *quality.COUNT_COLUMNS,
        "base_failed",
        "kept",
        "script",
        *quality.METRIC_COLUMNS,
        F.array_join("outside", ",").alias("outside"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's untrimmed host, path, matching rule and verdict. Pages that match no rule are allowed."""
    rules_df = url_filter.create_rule_table(spark, URL_RULES)
    return url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"), rules_df, trim_hosts=False
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum ID among its near-duplicates."""
    groups_df = simhash.find_near_duplicates(
        read_table(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license and Dice coefficient (null if none), plus all matched licenses."""
    best_match = F.get("licenses", 0)
    return license_scan.scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            best_match[name].alias(name)
            for name in ("license", "dice", "shared_bigrams")
        ),
        F.array_join("licenses.license", ",").alias("all_licenses"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language and its probability, excluding the holdout set from training."""
    docs = read_table(spark, data_dir)
    model = language.train_language_model(docs.filter(~is_held_out()))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )
