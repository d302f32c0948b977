"""Join helpers: broadcast, skew-aware, null-safe and prefix joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    equal_null,
    length,
    lit,
    pmod,
    sort_array,
    startswith,
    struct,
    substring,
    xxhash64,
)

from airshed.sizing import estimate_size_bytes

BROADCAST_LIMIT_BYTES = 16 * 2**20
NUM_SALTS = 1024


def broadcast_if_small(
    lookup_df: DataFrame, size_proxy_df: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if the lookup's estimated size is within `BROADCAST_LIMIT_BYTES`.

    Larger lookups use a shuffle join, where adaptive query execution (AQE) handles skewed keys.
    If the lookup's size is proportional to a stored table, pass that table as `size_proxy_df`:
    its size is known, whereas Spark's estimates for join or generator output are unreliable.
    """
    size_bytes = estimate_size_bytes(
        lookup_df if size_proxy_df is None else size_proxy_df
    )
    return broadcast(lookup_df) if size_bytes <= BROADCAST_LIMIT_BYTES else lookup_df


def join_aggregates(
    df: DataFrame, aggregates_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates back to their rows, tolerating heavily skewed keys.

    AQE only splits skewed partitions when both sides of a join come directly from a shuffle. An
    aggregate grouped by the join keys would reuse its partitioning, so it is rebalanced first.
    This also gives Spark its actual size, so a small aggregate is broadcast.
    """
    return df.join(aggregates_df.hint("rebalance"), list(keys), how)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting each key into `NUM_SALTS` buckets by hashing `salt_col`.

    The lookup may be as large as `df`: it is replicated only for the salts present for each key.
    """
    salted_df = df.withColumn("key_salt", pmod(xxhash64(salt_col), lit(NUM_SALTS)))
    replicated_df = (
        salted_df.select(*keys, "key_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "key_salt"], how).drop("key_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join on `keys` using null-safe equality."""
    aliases = {key: f"right_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    """Null-safe semi join `df` on all columns of `keys_df`, or return `df` if that is None."""
    return (
        df if keys_df is None else join_null_safe(df, keys_df, keys_df.columns, "semi")
    )


def with_prefix_matches(
    df: DataFrame,
    text: str,
    prefixes_df: DataFrame,
    prefix_col: str,
    value: str,
    into: str,
) -> DataFrame:
    """Add an array of the distinct `value`s of all prefixes matching `text`, longest prefix first.

    A `startswith` join would compare every row with every prefix. This uses an equi-join on the
    first N characters instead, where N is the shortest prefix length, and never duplicates rows.
    """
    stem_length = prefixes_df.agg(F.min(length(prefix_col))).first()[0] or 0
    candidate = struct(col(prefix_col).alias("prefix"), col(value).alias("value"))
    candidates_df = prefixes_df.groupBy(
        substring(prefix_col, 1, stem_length).alias("stem")
    ).agg(sort_array(collect_list(candidate), asc=False).alias("options"))
    matches = F.filter("options", lambda option: startswith(text, option["prefix"]))
    join_condition = substring(text, 1, stem_length) == col("stem")
    return (
        df.join(broadcast_if_small(candidates_df, prefixes_df), join_condition, "left")
        .withColumn(into, coalesce(array_distinct(matches["value"]), array()))
        .drop("stem", "options")
    )
