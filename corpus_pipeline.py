"""Build a training data mix from raw documents.

Each stage takes a Spark session, the output of the previous stage, and the input table directory. All stages except
the last preserve their input columns. See the operators' docstrings for null and duplicate handling;
every stage accepts empty input.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.llm import (
    decontamination,
    language,
    mixing,
    queries,
    secret_scan,
    simhash,
)
from clickfold.runtime import build_session, new_scratch_folder, scratch_scope
from clickfold.sources.files import Files, parent_of


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or for which no corpus language has a probability above 50%."""
    return language.filter_by_language(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a test item from the ``benchmark`` table."""
    benchmark_items = decontamination.split_benchmark_items(
        queries.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.decontaminate(docs, benchmark_items)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for redacted documents. No rows are dropped."""
    scanned_df = secret_scan.scan_secrets(
        docs.select(F.struct("*").alias("row"), "text")
    )
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    redacted_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", text_length)
    )
    output_row = F.when(F.size("secrets") > 0, redacted_row).otherwise(F.col("row"))
    return (
        secret_scan.redact_secrets(scanned_df)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Adds ``size`` and ``copy`` columns."""
    weights = mixing.cyclic_weights(queries.SOURCE_WEIGHTS)
    mixed_df = mixing.mix_sources(
        mixing.with_word_counts(docs), weights, max_epochs=queries.MAX_EPOCHS
    )
    return mixing.explode_copies(mixed_df)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    folder: str | None = None,
    after_stage: Callable[[str, DataFrame], None] | None = None,
) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as the input to the next.

    Outputs are written to ``folder``, by default a new directory in the shared scratch location. Passing the folder of
    a failed run resumes after its last completed stage, provided the input tables are the same. ``after_stage`` is
    called with each stage's name and output.

    A stage's temporary tables are deleted when it ends, and each output written by this run is deleted once the next
    is complete, so at most two copies of the corpus are stored at a time.
    """
    fs = Files(spark)
    folder = folder or new_scratch_folder(spark, "corpus")
    _register_input_tables(fs, folder, fs.qualified(sf_dir))
    input_path = f"{sf_dir}/documents.parquet"
    num_completed = 0
    for stage_number, (name, _) in enumerate(STAGES, 1):
        if success_markers := fs.matching(f"{folder}/{name}-*/_SUCCESS"):
            input_path = parent_of(success_markers[0])
            num_completed = stage_number

    previous_output_path = None
    for name, stage in STAGES[num_completed:]:
        output_path = fs.new_folder(folder, name)
        with scratch_scope(spark):
            stage(spark, spark.read.parquet(input_path), sf_dir).write.parquet(
                output_path
            )
        if previous_output_path:
            fs.remove_own(previous_output_path)
        input_path = previous_output_path = output_path
        if after_stage:
            after_stage(name, spark.read.parquet(input_path))
    return spark.read.parquet(input_path)


def _register_input_tables(fs: Files, folder: str, tables: str) -> None:
    """Record the input path ``tables`` in ``folder``, so a run cannot resume from another corpus's outputs."""
    marker_path = f"{folder}/input.txt"
    if not fs.exists(marker_path):
        fs.create_text(marker_path, tables)
    elif (recorded_tables := fs.read_text(marker_path)) != tables:
        raise ValueError(
            f"{folder} holds a run over {recorded_tables}, not over {tables}"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, printing each stage's document count and the final output path."""
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "folder", help="where the stages write; give the same one again to resume"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    mixed_df = run(
        spark,
        args.tables,
        args.folder,
        lambda name, docs: print(f"{docs.count()} documents after {name}"),
    )
    print(f"{mixed_df.count()} documents in {args.folder}/{STAGES[-1][0]}-*")


if __name__ == "__main__":
    main()
