"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.statements import expand_dependencies

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def query_duckdb(data_dir: str, sql: str, uses: str | None = None) -> list[tuple]:
    """Run `sql` in DuckDB and return its rows. It may reference the statements named in `uses`."""
    return (
        connect_duckdb(data_dir)
        .execute(expand_dependencies(f"-- uses: {uses}\n{sql}") if uses else sql)
        .fetchall()
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same schema and rows as the result of `sql` in DuckDB."""
    result = connect_duckdb(data_dir).execute(sql)
    assert df.dtypes == [
        (name, DUCKDB_TO_SPARK_TYPES[str(dtype)])
        for name, dtype, *_ in result.description
    ]
    assert_rows_equal(df, result.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, counting duplicates. Floats match within `tolerance`."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = row == expected_row or all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        )
        assert matches, f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row]
    return non_floats, floats


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if not (isinstance(a, float) and isinstance(b, float)):
        return a == b
    return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12) or (a != a and b != b)
