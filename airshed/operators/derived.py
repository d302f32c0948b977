"""Helpers for filtering and joining on expensive derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Stop downstream filters and joins from recomputing `columns`, which move to the end.

    Predicate pushdown inlines the full expression of each column that a filter references, and
    every join adds such a filter on its join keys. Spark cannot inline a generator's output, so
    the columns are passed through a single-row generator. Filters on other columns are still
    pushed down.
    """
    column_list = ", ".join(f"`{name}`" for name in columns)
    return df.selectExpr(
        f"* except ({column_list})", f"inline(array(struct({column_list})))"
    )


def filter_derived_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`, computed once via `with_pushdown_barrier`."""
    all_not_null = " and ".join(f"`{name}` is not null" for name in columns)
    return with_pushdown_barrier(df, *columns).filter(all_not_null)
