"""Read named Parquet tables with their declared schemas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickfold import schemas
from clickfold.runtime import create_local_dataframe


class Tables:
    """A set of tables, each backed by the Parquet files or directories listed for it in ``paths``."""

    def __init__(
        self,
        spark: SparkSession,
        paths: dict[str, list[str]],
        click_schema: StructType = schemas.VISITOR_CLICK_SCHEMA,
    ) -> None:
        self.spark = spark
        self.paths = paths
        self.click_schema = click_schema

    def locations(self, table: str) -> list[str]:
        """Return the files and directories that make up ``table``."""
        return self.paths.get(table, [])

    def read(self, table: str) -> DataFrame:
        """Read ``table`` with its declared schema. Returns an empty DataFrame if the table has no files."""
        return self.scan(table, self.locations(table))

    def scan(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read only the given ``paths`` of ``table``, using the same schema as :meth:`read`."""
        return self._scan(paths, schemas.get_table_schema(table, self.click_schema))

    def read_only(
        self, table: str, url_id: int | None = None, owner_id: int | None = None
    ) -> DataFrame:
        """Read ``table``, optionally filtered by ``url_id`` and ``owner_id``."""
        df = (
            self.read(table)
            if url_id is None
            else self.scan(table, self.link_locations(table, url_id))
        )
        filters = {"url_id": url_id, "owner_id": owner_id}
        return reduce(
            DataFrame.where,
            (
                F.col(name) == value
                for name, value in filters.items()
                if value is not None
            ),
            df,
        )

    def link_locations(self, table: str, url_id: int) -> list[str]:
        """Return the :meth:`locations` that may contain rows for ``url_id``."""
        return self.locations(table)

    def read_whole(self, table: str) -> DataFrame:
        """Read all columns of a raw click table: declared columns with their declared types, then any extra ones."""
        click_schema = schemas.extend_click_schema(
            schemas.CLICK_SCHEMA, self.checked_schema(table), table
        )
        return self._scan(
            self.locations(table), schemas.get_table_schema(table, click_schema)
        )

    def checked_schema(self, table: str) -> StructType:
        """Infer the schema of ``table`` from its files. Raises ``SchemaError`` if a declared column is missing."""
        reader = self.spark.read.option(
            "mergeSchema", table in schemas.RAW_TABLE_EXTRA_FIELDS
        )
        actual_schema = reader.parquet(*self.paths[table]).schema
        schemas.require_columns(actual_schema, schemas.get_table_schema(table), table)
        return actual_schema

    def dictionary(self, dimensions: Sequence[str] = schemas.DIMENSIONS) -> DataFrame:
        """Return the union of the dictionary tables for ``dimensions`` as (dimension, value_id, value)."""
        dictionary_dfs = (
            self.read(schemas.DICTIONARY_TABLES[name]).select(
                F.lit(name).alias("dimension"), "value_id", "value"
            )
            for name in dimensions
        )
        return reduce(DataFrame.union, dictionary_dfs)

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )


def open_folder_tables(spark: SparkSession, folder: str) -> Tables:
    """Open a plain directory that stores each table as ``<name>.parquet``."""
    table_names = (*schemas.RAW_TABLE_EXTRA_FIELDS, *schemas.FIXED_TABLE_SCHEMAS)
    return Tables(spark, {name: [f"{folder}/{name}.parquet"] for name in table_names})
