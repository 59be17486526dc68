"""Compare results with each other and with DuckDB, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wickline.plans.sql import build_statement
from wickline.schemas import TABLES


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    table = df.toArrow()
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*[column.to_pylist() for column in table])
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in (Path(data_dir, f"{name}.parquet") for name in TABLES):
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, query_name: str, columns: str = "*") -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .sql(f"SELECT {columns} FROM ({build_statement(query_name)})")
        .fetchall()
    )


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    connection = connect_duckdb(data_dir)
    expected = connection.sql(build_statement(query_name))
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    actual_rows, expected_rows = (
        sorted(
            (
                collect_rows(result)
                if isinstance(result, DataFrame)
                else map(tuple, result)
            ),
            key=_sort_key,
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so that floating-point rounding cannot change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.8e}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b) -> bool:
    if isinstance(a, tuple | list) and isinstance(b, tuple | list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
