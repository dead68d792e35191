"""Helpers that compare results with expected rows or with a reference SQL query run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from aquifold.catalogue import build_sql_query
from aquifold.sources.tables import SCHEMAS


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return list(zip(*columns))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point noise cannot change the order."""
    rounded_floats = [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]
    return (
        repr([float if isinstance(value, float) else value for value in row]),
        rounded_floats,
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. Float tolerance is 1e-9."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} rows for {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched rows: {(actual_rows[len(expected_rows):] or expected_rows[len(actual_rows):])[:3]}"


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw table in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_definition(
    result: DataFrame, query_name: str, folder: str | Path
) -> int:
    """Assert that ``result`` has the same columns and rows as the reference SQL query, and return the row count."""
    with connect_duckdb(folder) as connection:
        reference = connection.sql(build_sql_query(query_name))
        assert result.columns == reference.columns
        expected = reference.fetchall()
    assert_rows_equal(result, expected)
    return len(expected)
