"""Helpers for comparing results with expected rows or a job's reference SQL run in DuckDB."""

from __future__ import annotations

import contextlib
import io
import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from airshed.plans.definitions import build_sql_definition
from airshed.sources.tables import create_local_df

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(folder: str | os.PathLike) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(
            f"create view {path.stem} as select * from read_parquet('{path}')"
        )
    return connection


def assert_matches_reference(
    result_df: DataFrame, name: str, folder: str | os.PathLike
) -> None:
    """Assert that the schema and rows match the named SQL definition run on the folder's tables."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(build_sql_definition(name))
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(collect_rows(result_df), expected.fetchall())


def create_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame that can be read without a Python worker."""
    return create_local_df(spark, rows, ddl)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, tolerating rounding in floating-point sums."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for found, wanted in zip(actual, expected):
        rows_match = len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        )
        assert rows_match, f"found {tuple(found)}, expected {tuple(wanted)}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: Sequence) -> tuple[str, str]:
    non_floats = [None if isinstance(value, float) else value for value in row]
    return repr(non_floats), " ".join(
        f"{value:.5g}" for value in row if isinstance(value, float)
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return found == wanted
