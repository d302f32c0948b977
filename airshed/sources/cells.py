"""Stored tables partitioned by month and key bucket, so that updates rewrite little data.

Partitioning by month keeps partitions from growing with history, and hash bucketing keeps them
from growing with the number of sites.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, year, zeroifnull

from airshed.sources.partitions import Partition, build_partition_path
from airshed.sources.store import Store, StoredTable

MONTH_BUCKET_COLUMNS = ("month", "bucket")


def define_month_bucket_table(name: str, schema: str) -> StoredTable:
    """Define a stored table with `schema` plus the partition columns `month` and `bucket`."""
    return StoredTable(name, f"{schema}, month int, bucket int", MONTH_BUCKET_COLUMNS)


def with_month_bucket(
    df: DataFrame, store: Store, date_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Add the `month` of `date_col` (e.g. 201907, or 0 if null) and the `bucket` of `key_cols`."""
    month = zeroifnull(year(date_col) * 100 + F.month(date_col))
    return df.withColumns(
        {"month": month, "bucket": pmod(F.hash(*key_cols), store.key_buckets)}
    )


def cell_of(partition: Partition) -> tuple[int, int]:
    """Parse a partition path into its month index (months since January of year 0) and bucket."""
    month, bucket = map(int, re.findall(r"\d+", partition))
    return month // 100 * 12 + month % 100 - 1, bucket


def expand_to_adjacent_months(
    partitions: Iterable[Partition], *, before: int = 0, after: int = 0
) -> set[Partition]:
    """Extend each partition by `before` earlier and `after` later months of the same bucket."""
    return {
        build_partition_path(
            month=adjacent_month // 12 * 100 + adjacent_month % 12 + 1, bucket=bucket
        )
        for month, bucket in map(cell_of, partitions)
        for adjacent_month in range(month - before, month + after + 1)
    }
