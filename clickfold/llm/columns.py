"""Column expressions shared by the corpus operators. All of them run in the JVM, without Python UDFs."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Sanitize the input text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_struct_fields(df: DataFrame, record: Column) -> DataFrame:
    """Add the fields of the struct ``record`` to ``df``, replacing any columns with the same names.

    The struct is passed through a generator (``explode``) so that a later filter on a field does not recompute it.
    """
    packed_df = df.select(
        F.struct("*").alias("row"), F.explode(F.array(record)).alias("record")
    )
    return unpack_structs(packed_df, "row", F.col("record"))


def unpack_structs(packed_df: DataFrame, row_col: str, record: Column) -> DataFrame:
    """Flatten the structs ``row_col`` and ``record`` into columns, in that order. On name conflicts, use ``record``."""
    structs_df = packed_df.select(F.col(row_col).alias("row"), record.alias("record"))
    record_fields = {
        name.lower() for name in structs_df.schema["record"].dataType.names
    }
    retained_fields = (
        name
        for name in structs_df.schema["row"].dataType.names
        if name.lower() not in record_fields
    )
    return structs_df.select(
        *(F.col("row")[name].alias(name) for name in retained_fields), "record.*"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark has no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def nested_literal(value: Any, schema: str) -> Column:
    """Build a single literal from nested lists and dicts, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan of the integer array ``values``: 0, then the running ``combine`` result per element.

    Appending to an array copies it, so results are accumulated in blocks of about sqrt(n) elements.
    """

    def scan(arr: Column) -> Column:
        block_size = F.sqrt(F.size(arr)).cast("int") + 1

        def append_block(blocks: Column, start: Column) -> Column:
            block = F.aggregate(
                F.slice(arr, start, block_size),
                F.slice(F.element_at(blocks, -1), -1, 1),
                lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
            )
            return F.array_append(blocks, F.slice(block, 2, block_size))

        block_starts = F.sequence(
            F.lit(1), F.greatest(F.size(arr), F.lit(1)), block_size
        )
        return F.flatten(
            F.aggregate(
                block_starts, nested_literal([[0]], "array<array<int>>"), append_block
            )
        )

    return let(values, scan)
