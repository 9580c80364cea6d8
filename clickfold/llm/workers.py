"""Running vectorised Python over a text column, in slices of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import clickfold
from clickfold.llm.arrays import slice_by_cost
from clickfold.runtime import new_scratch_folder
from clickfold.sources.files import Files

# Text that is worked on at once. Working memory is some tens of times this, or times a single text that is longer.
SLICE_BYTES = 1 << 18
# What a row counts for besides its text, so that a slice also has a bounded number of rows.
ROW_BYTES = 64
PACKAGE_ARCHIVE = "clickfold-code.zip"
# Spark refuses a second file of that name, so two threads must not ship it at once.
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was submitted as an archive already."""
    context = spark.sparkContext
    package = Path(clickfold.__file__).parent
    with _SHIP_LOCK:
        if package.is_dir() and not any(
            path.endswith(PACKAGE_ARCHIVE) for path in context.listFiles
        ):
            files = Files(spark)
            path = f"{new_scratch_folder(spark, 'code')}/{PACKAGE_ARCHIVE}"
            files.create_bytes(path, _zip_package(package))
            context.addPyFile(files.qualified(path))


def _zip_package(package: Path) -> bytes:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return content.getvalue()


def make_text_udf(
    spark: SparkSession,
    compute: Callable[..., Mapping[str, Any]],
    schema: str,
    *state: Any,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Turn ``compute(*state, texts, *other columns)`` into a function from columns to a struct column.

    ``compute`` gets Arrow arrays without null texts, and returns one array for each field of ``schema``. The
    ``state`` is broadcast, so its size must be bounded; each worker process unpickles it once.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(state)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.struct(fields))]
        for part in slice_by_cost(
            pc.binary_length(columns[0]).to_numpy() + ROW_BYTES, slice_bytes
        ):
            found = compute(*shared.value, *(column[part] for column in columns))
            arrays = [pa.array(found[field.name], field.type) for field in fields]
            parts.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(parts)

    apply.__name__ = compute.__name__
    return F.arrow_udf(apply, result_type)
