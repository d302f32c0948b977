"""Grouping optimised for sort-based aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def group_by_hash(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Compute `df.groupBy(*keys).agg(*aggregates)`, with faster sort-based aggregation.

    Spark sorts when aggregating strings, structs and sets. Sorting is fast when the leading column
    has high cardinality, unlike a category or a state, so a hash of the keys is put first.
    """
    hashed_df = df.withColumn("key_hash", xxhash64(*keys))
    return hashed_df.groupBy("key_hash", *keys).agg(*aggregates).drop("key_hash")
