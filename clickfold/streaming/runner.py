"""File stream sources, and a sink that applies each micro-batch to a store exactly once."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from clickfold.schemas import VISITOR_CLICK_SCHEMA
from clickfold.sources.store import Store, StoreError

# Late clicks must not be dropped, so state is never evicted and has to be kept on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# The settings are session-scoped, so threads must not start queries concurrently.
_QUERY_START_LOCK = threading.Lock()


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that accepts files of any age. By default Spark skips files a week older than the newest seen."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_click_stream(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType = VISITOR_CLICK_SCHEMA,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``paths`` as a stream with the given schema."""
    reader = (
        create_file_stream_reader(spark)
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
    )
    # The file source requires a directory or a glob, and a path may be a single file, so convert each to a glob.
    path_parts = (
        path.rstrip("/").rpartition("/")
        for path in ([paths] if isinstance(paths, str) else paths)
    )
    return reduce(
        DataFrame.union,
        (
            reader.parquet(f"{parent}{sep}{{{name}}}")
            for parent, sep, name in path_parts
        ),
    )


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STATE_STORE_SETTINGS`` for keys the session has not set. A query copies them at startup."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def write_stream_to_store(
    stream_df: DataFrame,
    root: str,
    name: str,
    process_batch: Callable[[Store, DataFrame], None],
    interval: str | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start a query that uses ``process_batch`` to apply each micro-batch to the store at ``root`` exactly once.

    The batch id is committed with the tables, so a batch that Spark replays after a crash is skipped.
    With an ``interval`` such as '5 minutes' the query runs until stopped; otherwise it stops after processing all
    available input. Its checkpoint is kept in the store under ``name``. ``after_batch`` is called with each batch id
    after the commit.
    """
    last_batch_key = f"last batch of {name}"
    checkpoint_path = f"{root}/streams/{name}"
    snapshot = Store(stream_df.sparkSession, root)
    if last_batch_key in snapshot.marks and not snapshot.files.exists(
        f"{checkpoint_path}/offsets/{snapshot.marks[last_batch_key]}"
    ):
        raise StoreError(
            f"the progress in {checkpoint_path} is lost or stale, so clicks would be skipped or counted twice"
        )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, root)
        if batch_id > store.marks.get(last_batch_key, -1):
            process_batch(store, batch_df)
            store.marks[last_batch_key] = batch_id
            store.publish()
            if after_batch:
                after_batch(batch_id)
        else:
            # A stateful query commits its state only if the batch is fully evaluated.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .option("checkpointLocation", checkpoint_path)
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _QUERY_START_LOCK, _use_state_store_settings(stream_df.sparkSession):
        return writer.trigger(**trigger).start()
