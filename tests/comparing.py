"""Helpers for comparing results with each other and with their reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from athlytics.definitions import sql_definition
from athlytics.schema import TABLE_SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `tables_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(tables_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_reference_sql(
    tables_dir: str, name: str, query: str = "SELECT * FROM defined"
) -> list[tuple]:
    """Run `query` with the named SQL definition available as the CTE `defined`, and return its rows."""
    return (
        connect(tables_dir)
        .sql(f"WITH defined AS ({sql_definition(name)}) {query}")
        .fetchall()
    )


def assert_matches_reference_sql(result: DataFrame, tables_dir: str, name: str) -> None:
    connection = connect(tables_dir)
    expected = connection.sql(sql_definition(name))
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates. Floats use a tolerance, and NaN equals NaN."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        exact_values = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return exact_values, [
            f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=floats_last_key,
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
