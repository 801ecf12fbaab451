"""Result assertions that ignore row order, treat NaNs as equal, and compare floats with tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match DuckDB's result for ``sql``; return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types)), (
            actual.dtypes,
            types,
        )
        expected_rows = expected.fetchall()
    assert_rows_equal(actual, expected_rows)
    return len(expected_rows)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            row, expected_row
        ), f"got {row}, expected {expected_row}; {len(actual_rows)} and {len(expected_rows)} rows"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Sort by non-float columns first, so that rounding errors can't misalign the compared rows."""
    normalized_rows = [
        _normalize_value(row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]

    def sort_key(row: tuple) -> tuple[list[str], list[str]]:
        non_float_key = ["" if isinstance(cell, float) else repr(cell) for cell in row]
        return non_float_key, [
            f"{cell + 0.0:.7g}" for cell in row if isinstance(cell, float)
        ]

    return sorted(normalized_rows, key=sort_key)


def _normalize_value(cell):
    if isinstance(cell, tuple | list):
        return tuple(map(_normalize_value, cell))
    return cell.astimezone(UTC) if isinstance(cell, datetime) else cell


def _values_equal(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_equal, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
