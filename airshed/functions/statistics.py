"""Aggregation helpers shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    get,
    lit,
    shiftright,
    when,
    xxhash64,
)

from airshed.functions import ColumnOrName, as_column


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round to 9 decimals so that summation order cannot affect a threshold comparison."""
    return F.round(value, 9)


def total(value: ColumnOrName, where: ColumnOrName | None = None) -> Column:
    """Sum the rows matching `where`, returning 0 instead of null if there are no values."""
    return coalesce(
        F.sum(value if where is None else null_unless(value, where)), lit(0)
    )


def null_unless(value: ColumnOrName, where: ColumnOrName) -> Column:
    """Return the value if `where` is true and null otherwise, so that aggregates skip it."""
    return when(as_column(where), as_column(value))


def digest(*columns: ColumnOrName, where: ColumnOrName | None = None) -> Column:
    """Compute a checksum of the columns, independent of row order, as a numeric string."""
    return F.abs(total(xxhash64(*columns).cast("decimal(28)"), where)).cast("string")


def sorted_median(values: ColumnOrName) -> Column:
    """Return the median of a sorted array, averaging the two middle values for an even length."""
    size = array_size(values)
    low, high = (get(values, shiftright(index, 1)) for index in (size - 1, size))
    return (low + high) / 2


def sorted_percentile(values: ColumnOrName, percent: int) -> Column:
    """Return the nearest-rank percentile of a sorted array, or null if it is empty."""
    return get(values, ceil(array_size(values) * percent / 100).cast("int") - 1)
