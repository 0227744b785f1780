"""Helpers for comparing results as multisets of rows, ignoring order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallydesk.queries.sql import get_expected_sql

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def collect_sorted_rows(result) -> list[tuple]:
    """Collect a DataFrame or iterable as sorted tuples, ignoring small floating-point differences when sorting."""
    if isinstance(result, DataFrame):
        result = zip(
            *[column.to_pylist() for column in result.toArrow().columns], strict=True
        )
    return sorted(map(tuple, result), key=_row_sort_key)


def assert_same_rows(actual, expected) -> None:
    left_rows = collect_sorted_rows(actual)
    right_rows = collect_sorted_rows(expected)
    for left, right in zip(left_rows, right_rows, strict=False):
        assert left == right or all(
            _is_close(*values) for values in zip(left, right, strict=True)
        ), (left, right)
    assert len(left_rows) == len(right_rows), (
        left_rows[len(right_rows) :][:5],
        right_rows[len(left_rows) :][:5],
    )


def create_duckdb_connection(data_dir) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def run_reference_sql(query_name: str, data_dir) -> list[dict]:
    """Run the named reference query against `data_dir` and return its rows as dicts."""
    with create_duckdb_connection(data_dir) as connection:
        result = connection.sql(get_expected_sql(query_name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_matches_sql(actual: DataFrame, query_name: str, data_dir) -> None:
    """Assert that `actual` has the same columns, types and rows as the named reference query run on `data_dir`."""
    with create_duckdb_connection(data_dir) as connection:
        expected = connection.sql(get_expected_sql(query_name))
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types, strict=True)), (
            actual.dtypes,
            types,
        )
        assert_same_rows(actual, expected.fetchall())


def _row_sort_key(row: tuple) -> str:
    return repr(
        [
            round(value, 6) + 0.0 if isinstance(value, float | int) else value
            for value in row
        ]
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
