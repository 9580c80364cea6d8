"""Helpers for comparing Spark results against DuckDB reference queries over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats are compared with a small tolerance."""
    actual = _sort_table(result_df.toArrow())
    expected = _sort_table(run_sql(data_dir, sql))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows, data_dir
    for field in expected.schema:
        actual_column = actual[field.name]
        expected_column = expected[field.name]
        message = f"{field.name} on {data_dir}"
        if pa.types.is_floating(field.type):
            assert actual_column.is_null() == expected_column.is_null(), message
            np.testing.assert_allclose(
                actual_column.drop_null(),
                expected_column.drop_null(),
                rtol=1e-12,
                err_msg=message,
            )
        else:
            assert actual_column.to_pylist() == expected_column.to_pylist(), message
