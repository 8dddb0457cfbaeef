"""Helpers for comparing Spark results against reference SQL queries run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each extract in `source_dir`."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def sql_rows(sql: str, source_dir: str) -> list[tuple]:
    with connect(source_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that rows are equal as multisets, or as lists if `ordered`. Floats are compared with a tolerance."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    df: DataFrame, sql: str, source_dir: str, ordered: bool = False
) -> None:
    """Assert that `df` has the same column names, column types and rows as the result of `sql`."""
    with connect(source_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, types)
        ), f"{df.dtypes} != {expected.columns} {types}"
        assert_same_rows(df, expected.fetchall(), ordered)


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.9e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
