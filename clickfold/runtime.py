"""Spark session setup, shared scratch storage and helpers for running jobs."""

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickfold.sources.files import Files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression costs more than planning a small run.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every run and micro-batch generates the same few hundred classes; the default cache keeps only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Staging folders that the innermost active scratch scope, if any, will delete on exit.
_STAGED_FOLDERS: ContextVar[list[str]] = ContextVar("staged_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, the one set by ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("clickfold").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="clickfold-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return Files.new_folder(
        get_shared_folder(spark).rstrip("/"), f"clickfold-{purpose}"
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so they are computed once and survive executor loss."""
    context = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return rows.checkpoint()


def stage_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table. Use this instead of :func:`checkpointed` in iterative jobs.

    A checkpoint inherits its plan's size estimate, which every join multiplies. After a dozen iterations the
    estimate has millions of digits and planning takes longer than execution. Reading from Parquet resets the
    estimate to the actual size.
    """
    folder = new_scratch_folder(rows.sparkSession, "stage")
    _STAGED_FOLDERS.get([]).append(folder)
    return _write_and_read_back(rows, folder)


@contextmanager
def staging(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stage_to_parquet`, but delete the table on exit, so a stream does not leak one per micro-batch."""
    folder = new_scratch_folder(rows.sparkSession, "stage")
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        Files(rows.sparkSession).remove_own(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all tables the block created with :func:`stage_to_parquet`, including in parallel steps.

    This covers steps submitted through :func:`run_in_parallel`. Any results derived from the staged tables must be
    written or collected within the block.
    """
    folders: list[str] = []
    token = _STAGED_FOLDERS.set(folders)
    try:
        yield
    finally:
        _STAGED_FOLDERS.reset(token)
        for folder in folders:
            Files(spark).remove_own(folder)


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to keep the cluster utilized.

    Returns their results in order. A failure is raised only after every step has finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame through Arrow, so the optimizer knows its size and no Python worker is needed."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
