"""The statistics store: versioned Parquet tables under one root directory, committed atomically.

Incrementing counters is not idempotent and one run updates ten tables, so each run must commit atomically.
Jobs therefore write only to new directories, using ordinary Spark writes, and then publish a small manifest
that lists the directories of each table::

    <root>/time_counts/v42-<token>/link_bucket=7/part-*.parquet
    <root>/click_archive/v42-<token>/week_number=2828/part-*.parquet
    <root>/click_queue/v42-<token>/id_block=3/part-*.parquet
    <root>/versions/000000000/042.json

The manifest also records the min and max click id of each raw directory, so a run can skip those outside its range.
Files are never overwritten. A store supports one writer at a time and any number of readers.
"""

import json
import re
import time
from collections.abc import Collection, Sequence
from dataclasses import astuple
from functools import partial
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickfold import schemas
from clickfold.operators.batches import (
    EMPTY_ID_RANGE,
    IdRange,
    covering_range,
    id_range,
    scan_click_range,
)
from clickfold.runtime import run_in_parallel, create_local_dataframe
from clickfold.sources import layout
from clickfold.sources.files import Files
from clickfold.sources.tables import Tables, open_folder_tables

VERSIONS_PER_FOLDER = 1000
_VERSION_FILE_PATTERN = re.compile(r"/(\d+)/(\d+)\.json$")
_PARTITION_PATTERN = re.compile(
    rf"/(?:{layout.LINK_BUCKET}|{layout.WEEK_NUMBER})=(-?\d+)$"
)


class StoreError(RuntimeError):
    """Raised when the store's state does not allow a job to run safely."""


def partition_of(folder: str) -> int | None:
    """Parse the link bucket or archive week from a path. None means it may hold any partition, e.g. imported data."""
    match = _PARTITION_PATTERN.search(folder)
    return int(match[1]) if match else None


class Store(Tables):
    """A snapshot of a store, by default the latest version, plus any changes made through this instance.

    Attributes:
        marks: Job metadata committed atomically with the tables, such as the last micro-batch id.
        stamps: Per-table guarantees recorded by the last writer. Any change to a table clears its entry.
        id_ranges: The click id range of each raw table directory, where known.
        link_buckets: The number of hash buckets used to partition the counters by link.
        inputs: The source files and directories that the store was initialized from.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        super().__init__(spark, {}, schemas.CLICK_SCHEMA)
        self.files = Files(spark)
        self.root = self.files.qualified(str(root))
        self.version = self._newest_version() if version is None else version
        self.published_at = 0.0
        self.marks: dict[str, Any] = {}
        self.stamps: dict[str, str] = {}
        self.id_ranges: dict[str, IdRange] = {}
        self.link_buckets = layout.LINK_BUCKETS
        self.inputs: list[str] = []
        if self.version:
            self._load(
                json.loads(self.files.read_text(self.version_file(self.version)))
            )

    def version_file(self, version: int) -> str:
        """Return the manifest path for ``version``. With 1,000 per directory, two short listings find the latest."""
        return f"{self.root}/versions/{version // VERSIONS_PER_FOLDER:09d}/{version % VERSIONS_PER_FOLDER:03d}.json"

    def _newest_version(self) -> int:
        for folder in self.files.last_to_first(f"{self.root}/versions/*"):
            for path in self.files.last_to_first(f"{folder}/*.json"):
                folder_index, file_index = map(
                    int, _VERSION_FILE_PATTERN.search(path).groups()
                )
                return folder_index * VERSIONS_PER_FOLDER + file_index
        return 0

    def _load(self, manifest: dict[str, Any]) -> None:
        def resolve_path(path: str) -> str:
            return path if urlsplit(path).scheme else f"{self.root}/{path}"

        self.published_at, self.marks, self.stamps = (
            manifest["published_at"],
            manifest["marks"],
            manifest["stamps"],
        )
        self.link_buckets, self.inputs = manifest["link_buckets"], manifest["inputs"]
        self.click_schema = StructType.fromJson(manifest["click_schema"])
        self.paths = {
            table: list(map(resolve_path, paths))
            for table, paths in manifest["paths"].items()
        }
        self.id_ranges = {
            resolve_path(path): IdRange(*bounds)
            for path, bounds in manifest["id_ranges"].items()
        }

    def publish(self) -> None:
        """Commit all changes atomically. Raises ``StoreError`` if a concurrent writer has committed first."""
        relative_paths = {
            path: path.removeprefix(f"{self.root}/")
            for paths in self.paths.values()
            for path in paths
        }
        manifest = {
            "published_at": time.time(),
            "marks": self.marks,
            "stamps": self.stamps,
            "link_buckets": self.link_buckets,
            "inputs": self.inputs,
            "click_schema": self.click_schema.jsonValue(),
            "paths": {
                table: [relative_paths[path] for path in paths]
                for table, paths in self.paths.items()
            },
            "id_ranges": {
                relative_paths[path]: astuple(ids)
                for path, ids in self.id_ranges.items()
                if path in relative_paths
            },
        }
        conflict_error = StoreError(
            f"another job changed {self.root} during this one; nothing was published"
        )
        if self._newest_version() != self.version:
            raise conflict_error
        try:
            self.files.create_text(
                self.version_file(self.version + 1), json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise conflict_error from error
        self.version, self.published_at = self.version + 1, manifest["published_at"]

    def locations(self, table: str) -> list[str]:
        """Return the paths of ``table``. Managed tables start empty; external tables must be supplied."""
        if table in schemas.EXTERNAL_TABLES and table not in self.paths:
            raise StoreError(f"{self.root} holds no {table}")
        return super().locations(table)

    def checked_schema(self, table: str) -> StructType:
        """Return the recorded schema of ``table``, which was already validated on ingestion."""
        return schemas.get_table_schema(table, self.click_schema)

    def accept_columns(
        self, incoming_schema: StructType, table: str = "click_queue"
    ) -> None:
        """Validate the schema of incoming raw clicks and merge any new columns into the store's click schema."""
        schemas.require_columns(incoming_schema, schemas.get_table_schema(table), table)
        self.click_schema = schemas.extend_click_schema(
            self.click_schema, incoming_schema, table
        )

    def require_empty(self) -> None:
        """Raise ``StoreError`` if the store already has a published version."""
        if self.version:
            raise StoreError(f"{self.root} already holds a store")

    def adopt(self, source: Tables, tables: Sequence[str], copy: bool = False) -> None:
        """Initialize an empty store by importing existing tables.

        Without ``copy``, source files are referenced in place until a job rewrites them and must not change until then.
        """
        self.require_empty()
        if isinstance(source, Store):
            self.link_buckets, self.id_ranges = source.link_buckets, dict(
                source.id_ranges
            )
        source_schemas = run_in_parallel(
            self.spark, *(partial(source.checked_schema, table) for table in tables)
        )
        for table, schema in zip(tables, source_schemas):
            if table in schemas.RAW_TABLE_EXTRA_FIELDS:
                self.accept_columns(schema, table)
            self.paths[table] = [
                self.files.qualified(path) for path in source.locations(table)
            ]
            self.inputs += self.paths[table]

        def copy_if_needed(table: str) -> None:
            # Partition columns encoded in directory names would be lost once more paths are added to the table.
            if copy or any(
                any(self.files.last_to_first(f"{path}/*=*"))
                for path in self.paths[table]
            ):
                self.replace(table, self.read(table))

        run_in_parallel(
            self.spark, *(partial(copy_if_needed, table) for table in tables)
        )

    def folders(
        self,
        table: str,
        partitions: Collection[int] | None = None,
        ids: IdRange | None = None,
    ) -> list[str]:
        """Return the directories of ``table``, pruned by partition (link bucket or week) and click id range."""
        return [
            folder
            for folder in self.locations(table)
            if (
                partitions is None
                or partition_of(folder) is None
                or partition_of(folder) in partitions
            )
            and (ids is None or self.id_ranges.get(folder, ids) & ids)
        ]

    def buckets_of(self, links_df: DataFrame) -> set[int]:
        """Return the distinct link buckets of the ``url_id`` values in ``links_df``."""
        return {
            bucket
            for (bucket,) in links_df.select(layout.link_bucket(self.link_buckets))
            .distinct()
            .collect()
        }

    def link_locations(self, table: str, url_id: int) -> list[str]:
        """Return the directories of ``table`` that may contain the bucket of ``url_id``."""
        link_df = create_local_dataframe(
            self.spark,
            [{"url_id": url_id}],
            StructType([StructField("url_id", LongType())]),
        )
        return self.folders(
            table, set(link_df.select(layout.link_bucket(self.link_buckets)).first())
        )

    def read_ids(
        self, table: str, ids: IdRange, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the rows of a raw table within a click id range, skipping directories outside that range."""
        return scan_click_range(
            self.scan(table, self.folders(table, partitions, ids)), ids
        )

    def queued_ids(self) -> IdRange:
        """Return the queue's min and max click id. Only imported directories are scanned, and the result is cached."""
        folders = self.locations("click_queue")
        if unindexed_folders := [
            folder for folder in folders if folder not in self.id_ranges
        ]:
            self.id_ranges |= dict.fromkeys(
                unindexed_folders, id_range(self.scan("click_queue", unindexed_folders))
            )
        return covering_range(self.id_ranges[folder] for folder in folders)

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the contents of ``table`` with ``df``."""
        self.swap(table, self.paths.get(table, []), df)

    def append(
        self, table: str, df: DataFrame, ids: IdRange | None = None
    ) -> DataFrame:
        """Append ``df`` to ``table`` and return a DataFrame over the written files. See :meth:`swap` for ``ids``."""
        return self.scan(table, self.swap(table, [], df, ids))

    def swap(
        self,
        table: str,
        old_paths: Collection[str],
        df: DataFrame | None,
        ids: IdRange | None = None,
    ) -> list[str]:
        """Remove ``old_paths`` from ``table``, write ``df`` in their place if given, and return the new paths.

        Counters are partitioned by link bucket and the archive by week. Clicks known to lie within ``ids`` are
        partitioned into blocks of that range.
        """
        new_paths, old_paths = [] if df is None else self._write(table, df, ids), set(
            old_paths
        )
        self.paths[table] = [
            folder for folder in self.paths.get(table, []) if folder not in old_paths
        ] + new_paths
        self.stamps.pop(table, None)
        return new_paths

    def pack(self, table: str, target_bytes: int = layout.TARGET_FILE_BYTES) -> None:
        """Compact the small files of ``table``, preserving bucket and week partitions and skipping large files."""
        if small_file_paths := [
            path
            for path in self.locations(table)
            if self.files.mean_file_size(path) < target_bytes / 4
        ]:
            total_bytes = sum(map(self.files.size, small_file_paths))
            self.swap(
                table,
                small_file_paths,
                layout.pack(
                    self.scan(table, small_file_paths), total_bytes, target_bytes
                ),
            )

    def _write(self, table: str, df: DataFrame, ids: IdRange | None) -> list[str]:
        folder = self.files.new_folder(f"{self.root}/{table}", f"v{self.version + 1}")
        df, partition_columns = layout.add_partition_column(
            df.to(self.checked_schema(table)), table, self.link_buckets, ids
        )
        # An Observation has no per-partition metrics, and would force a sort even if all rows go to one partition.
        observation = (
            Observation()
            if table in schemas.RAW_TABLE_EXTRA_FIELDS and not partition_columns
            else None
        )
        if observation:
            df = df.observe(observation, *_row_count_and_id_range_aggs())
        df.write.partitionBy(*partition_columns).parquet(folder)
        if table in schemas.RAW_TABLE_EXTRA_FIELDS:
            written_paths = self._measure(folder, partition_columns, observation)
        else:
            written_paths = (
                self.files.matching(f"{folder}/*=*") if partition_columns else [folder]
            )
        if not written_paths:
            self.files.remove_own(folder)
        return written_paths

    def _measure(
        self,
        folder: str,
        partition_columns: Sequence[str],
        observation: Observation | None,
    ) -> list[str]:
        """Record the id range of a new raw directory, or of each of its few partitions, and return the non-empty paths.

        The ids are read back only if the write had no ``observation``.
        """
        if observation:
            stats = [observation.get.values()]
        else:
            schema = StructType(
                [
                    StructField(name, LongType())
                    for name in ("click_id", *partition_columns)
                ]
            )
            stats = (
                self.spark.read.schema(schema)
                .parquet(folder)
                .groupBy(*partition_columns)
                .agg(*_row_count_and_id_range_aggs())
                .collect()
            )
        ranges_by_path = {}
        for *partition_values, row_count, min_id, max_id in stats:
            if row_count:
                path = "/".join(
                    [
                        folder,
                        *(
                            f"{column}={value}"
                            for column, value in zip(
                                partition_columns, partition_values
                            )
                        ),
                    ]
                )
                ranges_by_path[path] = (
                    EMPTY_ID_RANGE if min_id is None else IdRange(min_id, max_id)
                )
        self.id_ranges.update(ranges_by_path)
        return sorted(ranges_by_path)


def _row_count_and_id_range_aggs() -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.min("click_id").alias("lo"),
        F.max("click_id").alias("hi"),
    ]


def open_store(spark: SparkSession, root: str) -> Store:
    """Open the store at ``root``. Raises if none exists, so a mistyped path is not treated as a site with no clicks."""
    store = Store(spark, root)
    if not store.version:
        raise StoreError(f"{root} holds no store")
    return store


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the tables in ``folder``, which may be a store or a plain directory of ``<name>.parquet`` tables."""
    store = Store(spark, folder)
    return store if store.version else open_folder_tables(spark, folder)
