"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet extract in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC datetimes."""

    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return list(
        zip(
            *(
                map(strip_timezone, column.to_pylist())
                for column in df.toArrow().columns
            )
        )
    )


def _sort_key(row: tuple) -> tuple:
    exact_key = [repr(value) for value in row if not isinstance(value, float)]
    return exact_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert (
            df.dtypes == expected_dtypes
        ), f"found {df.dtypes}, expected {expected_dtypes}"
        assert_same_rows(df, expected.fetchall())
