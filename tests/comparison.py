"""Helpers for comparing a job's result with its DuckDB reference query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    non_float_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in non_float_cols])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, with a float tolerance for summation order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_rows(actual), _sort_rows(expected)
    ):
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            mismatches = [(left, right) for left, right in pairs if left != right]
            assert not mismatches, f"{name}: {mismatches[:5]}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(sql, data_dir))
