"""Storage usage of the tables in a store."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.sources.store import Store


def summarize_storage_usage(store: Store, tables: Sequence[str]) -> DataFrame:
    """Return each table's ``live_rows``, plus the ``disk_rows`` and ``bytes_kept`` of all its files in the store.

    Superseded files are counted until they are reclaimed. Adopted input files are not counted.
    """

    def measure_table(table: str) -> DataFrame:
        folder = f"{store.root}/{table}"
        rows = store.read(table).selectExpr("true AS live")
        size_bytes = 0
        if store.files.exists(folder):
            reader = store.spark.read.schema(store.checked_schema(table)).option(
                "recursiveFileLookup", True
            )
            rows = rows.union(reader.parquet(folder).selectExpr("false"))
            size_bytes = store.files.size(folder)
        return rows.agg(
            F.lit(table).alias("table_name"),
            F.count_if("live").alias("live_rows"),
            F.count_if(~F.col("live")).alias("disk_rows"),
            F.lit(size_bytes).cast("long").alias("bytes_kept"),
        )

    return reduce(DataFrame.union, map(measure_table, tables))
