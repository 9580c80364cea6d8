"""JDBC access to the URL shortener's database, and its table and column name mappings."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Maps each store table to its application table and a {application column: store column} mapping.
# The application keeps a separate counter table for each dimension.
APPLICATION_TABLES = {
    "click_queue": (
        "stats",
        {
            "id": "click_id",
            "urlid": "url_id",
            "urluserid": "owner_id",
            "date": "clicked_at",
            "referer": "referrer",
        },
    ),
    "run_log": (
        "t_last_stat",
        {"id": "run_id", "last_statid": "last_click_id", "date": "run_at"},
    ),
    "time_counts": (
        "t_click_url",
        {"urlid": "url_id", "userid": "owner_id", "type": "grain", "date": "bucket"},
    ),
    "browser_counts": (
        "t_click_browser",
        {"urlid": "url_id", "userid": "owner_id", "browser": "value_id"},
    ),
    "os_counts": (
        "t_click_os",
        {"urlid": "url_id", "userid": "owner_id", "os": "value_id"},
    ),
    "country_counts": (
        "t_click_country",
        {"urlid": "url_id", "userid": "owner_id", "country": "value_id"},
    ),
    "referrer_counts": (
        "t_click_referrer",
        {"urlid": "url_id", "userid": "owner_id", "referrer": "value_id"},
    ),
    "dict_browser": ("t_browser", {"id": "value_id", "name": "value"}),
    "dict_os": ("t_os", {"id": "value_id", "name": "value"}),
    "dict_country": ("t_country", {"id": "value_id", "name": "value"}),
    "dict_referrer": ("t_referrer", {"id": "value_id", "url": "value"}),
}


@dataclass(frozen=True)
class Database:
    """A database accessed over JDBC. Its driver must be on Spark's classpath.

    Attributes:
        prefix: Site-specific prefix for every table name.
        options: Additional options for Spark's JDBC source, such as ``user`` and ``password``.
        connections: Maximum number of tasks that may use the database concurrently.
    """

    spark: SparkSession
    url: str
    prefix: str = ""
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url, preferTimestampNTZ=True, **self.options
        )

    def read(self, table: str, key: str, above: int | None = None) -> DataFrame:
        """Read ``table`` in parallel, range-partitioned on its indexed integer column ``key``.

        Only keys greater than ``above``, up to the maximum at call time, are read. A retried task therefore sees
        the same rows even while the application keeps inserting.
        """
        table_name = f"{self.prefix}{table}"
        key_filter = "" if above is None else f" WHERE {key} > {above:d}"
        bounds_query = (
            f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table_name}{key_filter}"
        )
        lo, hi = self._reader().option("query", bounds_query).load().first()
        reader = self._reader().option("dbtable", table_name)
        if lo is None:
            return reader.load().limit(0)
        rows = reader.options(
            partitionColumn=key,
            lowerBound=lo,
            upperBound=hi,
            numPartitions=self.connections,
        ).load()
        return rows.filter(rows[key].between(lo, hi))

    def write(self, table: str, rows: DataFrame) -> None:
        """Create ``table`` from ``rows``. The table must not already exist."""
        write_options = {
            "url": self.url,
            "dbtable": f"{self.prefix}{table}",
            "numPartitions": self.connections,
        }
        rows.write.format("jdbc").options(**write_options, **self.options).save()
