"""File operations through the Hadoop FileSystem API, supporting any URI that Spark can write to."""

import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

# Files and folders created by this process. Nothing else is ever deleted.
_CREATED_PATHS: set[str] = set()


def parent_of(path: str) -> str:
    """Return the parent folder of ``path``."""
    return path.rpartition("/")[0]


class Files:
    """Hadoop FileSystem wrapper that never overwrites files and deletes only paths created by this process."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def mean_file_size(self, path: str) -> float:
        """Return the mean size in bytes of the files at or under ``path``."""
        fs, hadoop_path = self._resolve(path)
        summary = fs.getContentSummary(hadoop_path)
        return summary.getLength() / max(summary.getFileCount(), 1)

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob, sorted by name."""
        return list(self.last_to_first(pattern))[::-1]

    def last_to_first(self, pattern: str) -> Iterator[str]:
        """Iterate over the paths that match a glob in reverse name order, fetching each lazily from the JVM."""
        fs, hadoop_path = self._resolve(pattern)
        statuses = fs.globStatus(hadoop_path) or ()
        return (
            statuses[i].getPath().toString() for i in reversed(range(len(statuses)))
        )

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        """Read a small file as bytes."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a UTF-8 text file with :meth:`create_bytes`."""
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file. Raises ``FileExistsError`` if it already exists."""
        fs, hadoop_path = self._resolve(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)
        _CREATED_PATHS.add(path)

    @staticmethod
    def new_folder(parent: str, name: str) -> str:
        """Register and return a unique path under ``parent`` for the caller to write: ``name`` plus a random suffix."""
        path = f"{parent}/{name}-{uuid.uuid4().hex}"
        _CREATED_PATHS.add(path)
        return path

    @staticmethod
    def is_own(path: str) -> bool:
        """Return whether ``path`` was created by this process, or is a partition of a folder that was."""
        folder, _, name = path.rpartition("/")
        return path in _CREATED_PATHS or (folder in _CREATED_PATHS and "=" in name)

    def remove_own(self, path: str) -> None:
        """Delete a file or folder created by this process. Raises ``PermissionError`` for any other path."""
        if not self.is_own(path):
            raise PermissionError(f"{path} was not made by this process")
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)
        _CREATED_PATHS.discard(path)
