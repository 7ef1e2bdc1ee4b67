"""Helpers for validating Spark results against DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from timbreline import schemas
from timbreline.queries.directory import all_queries, expected_sql, has_sql
from timbreline.sources.snapshot import Snapshot

TABLES = (
    schemas.CATALOG,
    schemas.CORPUS,
    schemas.SEARCH_LOG,
    schemas.TERMS,
    schemas.CANDIDATES,
    schemas.INSTRUMENTS,
    schemas.STAGING,
    schemas.PROGRESS,
    schemas.TRENDS,
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(snapshot_dir, f"{table.name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table.name)
    return connection


def _sort_key(row: tuple) -> list:
    return [
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-14)
    return left == right


def assert_matches_sql(result_df: DataFrame, sql: str, snapshot_dir: str) -> None:
    """Assert that the DataFrame matches the SQL result's column names, types and rows, ignoring row order."""
    relation = connect_duckdb(snapshot_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert result_df.dtypes == list(
        zip(relation.columns, expected_types, strict=True)
    ), f"{result_df.dtypes} != {expected_types}"
    expected = sorted(relation.fetchall(), key=_sort_key)
    actual = sorted(map(tuple, result_df.collect()), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def check_query(name: str, snapshot: Snapshot) -> None:
    """Run a registered query to completion and validate it against its reference SQL, if any."""
    result_df = all_queries()[name](snapshot.spark, snapshot.folder)
    if has_sql(name):
        assert_matches_sql(result_df, expected_sql(name), snapshot.folder)
    else:
        result_df.collect()
