"""DataFrame assertions that ignore row order and allow a floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    rounded_floats = [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]
    return exact_values, rounded_floats


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable, tolerance: float = 1e-8
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    expected_rows = expected.collect() if isinstance(expected, DataFrame) else expected
    left, right = (
        sorted(map(tuple, rows), key=_sort_key)
        for rows in (actual.collect(), expected_rows)
    )
    mismatches = [
        pair for pair in zip(left, right) if not _values_match(*pair, tolerance)
    ]
    assert len(left) == len(
        right
    ), f"{len(left)} rows instead of {len(right)}: {mismatches[:1]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(left)} rows differ, such as {mismatches[0]}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns and rows as the DuckDB result of ``sql``."""
    expected = connect_duckdb(data_dir).execute(sql)
    assert actual.columns == [column[0] for column in expected.description]
    assert_rows_equal(actual, expected.fetchall())
