"""Column expressions for parsing object storage keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, substr, substring_index, when

from airshed.functions import ColumnOrName, as_column


def strip_prefix(key: ColumnOrName, prefix: str) -> Column:
    """Remove `prefix` from the start of the key, if present."""
    key = as_column(key)
    return when(key.startswith(prefix), substr(key, lit(len(prefix) + 1))).otherwise(
        key
    )


def top_level_folder(key: ColumnOrName) -> Column:
    """Return the part of the key before the first slash, or the whole key if it has none."""
    return substring_index(key, "/", 1)


def infer_cadence(category: ColumnOrName) -> Column:
    """Return `daily` or `hourly` if the category name contains it (`daily` first), else null."""
    category = as_column(category)
    return when(category.contains("daily"), "daily").when(
        category.contains("hourly"), "hourly"
    )
