"""Hive-style partition paths for Parquet data."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

# A partition is identified by its relative path, such as `category=co/year=2019`. An unpartitioned
# table has the single partition "".
Partition = str

# Characters that are escaped as %XX in partition paths, and the placeholder for null values.
_RESERVED_CHARS_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def build_partition_path(**values: object) -> Partition:
    """Return the partition path that Spark writes to for the given column values."""

    def escape_value(value: object) -> str:
        if value is None or value == "":
            return _NULL_PARTITION_VALUE
        return _RESERVED_CHARS_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", str(value)
        )

    return "/".join(
        f"{column}={escape_value(value)}" for column, value in values.items()
    )


def collect_partitions(df: DataFrame, partition_cols: Sequence[str]) -> set[Partition]:
    """Collect the distinct partition paths of the rows in `df`."""
    return {
        build_partition_path(**row.asDict())
        for row in df.select(*partition_cols).distinct().collect()
    }
