"""Helpers for comparing Spark results with each other, with expected rows, and with DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tapehouse.schemas import TABLE_SCHEMAS
from tapehouse.sql_definitions import with_shared_ctes


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the raw tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def query_rows(data_dir: str, statement: str) -> list[tuple]:
    """Return the rows of a statement that may reference the shared CTEs, such as ``trades``."""
    return run_sql(data_dir, with_shared_ctes(statement))[1]


def _flatten(value) -> list:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return ["(", *(leaf for item in value for leaf in _flatten(item)), ")"]
    return [value]


def _sort_key(row: list) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-10)
    return type(left) is type(right) and left == right


def _sort_rows(rows: DataFrame | Iterable) -> list[list]:
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(_flatten, collected_rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows in any order, with a tolerance for floats only."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert matches, f"found {actual_row[1:-1]}, expected {expected_row[1:-1]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, statement: str) -> None:
    columns, rows = run_sql(data_dir, statement)
    assert actual.columns == columns
    assert_same_rows(actual, rows)
