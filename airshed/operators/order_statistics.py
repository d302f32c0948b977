"""Exact medians and ranks for groups that are too large for a single task.

Spark's `median` and `rank` process a whole group in one task. This module buckets the values into
narrow ranges instead: a small table of range counts gives each range's row offset, so rows only
need to be sorted within their own range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, log1p, shiftright, signum

from airshed.functions.statistics import null_unless
from airshed.operators.joins import join_null_safe

# Ranges are log-scaled: each spans about 0.1% of its values' magnitude, or about 0.001 near zero.
_RANGES_PER_UNIT = 1024


def with_median(
    groups_df: DataFrame,
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    output_col: str,
) -> DataFrame:
    """Add the exact median of each group's non-null values, or null if it has none.

    `histogram_df` holds the frequency (`count_col`) of each `value_col` per `keys`. It is read
    twice, so materialize it if it is expensive to compute. For an even number of values, the
    median is the mean of the middle two.
    """
    offset = col("rows_before")
    group_size = col("group_rows")

    def build_median_conditions(size_col: str) -> list[Column]:
        median_indices = (shiftright(group_size - 1, 1), shiftright(group_size, 1))
        return [
            (offset <= index) & (index < offset + col(size_col))
            for index in median_indices
        ]

    contains_low, contains_high = build_median_conditions("range_rows")
    non_null_df = histogram_df.filter(isnotnull(value_col))
    cumulative_df = _with_cumulative_counts(
        non_null_df,
        keys,
        col(value_col),
        count_col,
        in_ranges=contains_low | contains_high,
    )
    low, high = (
        F.max(null_unless(value_col, condition))
        for condition in build_median_conditions(count_col)
    )
    medians_df = cumulative_df.groupBy(*keys).agg(((low + high) / 2).alias(output_col))
    return join_null_safe(groups_df, medians_df, keys, "left")


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], score: Column, output_col: str
) -> DataFrame:
    """Add each row's rank by descending `score` within `keys`. Null scores get a null rank.

    The rank is 1 plus the number of rows in the group with a higher score. `df` is read three
    times, so materialize it if it is expensive to compute.
    """
    scored_df = df.withColumn("rank_score", score)
    histogram_df = (
        scored_df.filter("rank_score is not null").groupBy(*keys, "rank_score").count()
    )
    ranks_df = _with_cumulative_counts(
        histogram_df, keys, -col("rank_score"), "count"
    ).select(
        *keys, "rank_score", (col("rows_before") + 1).cast("int").alias(output_col)
    )
    return join_null_safe(scored_df, ranks_df, [*keys, "rank_score"], "left").drop(
        "rank_score"
    )


def _with_cumulative_counts(
    histogram_df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    count_col: str,
    in_ranges: Column | None = None,
) -> DataFrame:
    """Add `rows_before` (the exclusive cumulative count per group) and `group_rows` (its total).

    If `in_ranges` is given, only entries in ranges matching that predicate are sorted and returned.
    """
    signed_log = signum(sort_key) * log1p(F.abs(sort_key))
    bucketed_df = histogram_df.withColumn(
        "value_range", floor(signed_log * _RANGES_PER_UNIT)
    )
    group_window = Window.partitionBy(*keys)
    ranges_df = (
        bucketed_df.groupBy(*keys, "value_range")
        .agg(F.sum(count_col).alias("range_rows"))
        .select(
            *keys,
            "value_range",
            _exclusive_running_sum(
                "range_rows", group_window.orderBy("value_range")
            ).alias("rows_before"),
            F.sum("range_rows").over(group_window).alias("group_rows"),
        )
    )
    if in_ranges is not None:
        ranges_df = ranges_df.filter(in_ranges)
    offset_in_range = _exclusive_running_sum(
        count_col, Window.partitionBy(*keys, "value_range").orderBy(sort_key)
    )
    return join_null_safe(bucketed_df, ranges_df, [*keys, "value_range"]).withColumn(
        "rows_before", col("rows_before") + offset_in_range
    )


def _exclusive_running_sum(count_col: str, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(count_col).over(cumulative_window) - col(count_col)
