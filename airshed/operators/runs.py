"""Detection of consecutive runs in time series (gaps and islands).

Each series is sorted in a single task. Callers first aggregate it to one row per hour or day, so
its length is bounded by the time span rather than by data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, equal_null, lag, row_number


def with_run_number(
    df: DataFrame,
    series_keys: Sequence[str],
    start: Column,
    *,
    end: Column | None = None,
    max_step: int | None = 1,
    constant: Sequence[str] = (),
) -> DataFrame:
    """Add a `run` column that numbers the runs of each series, starting at 1.

    Rows are points at the integer position `start`, or possibly overlapping intervals from `start`
    to `end`. A new run begins when the gap to the next row exceeds `max_step` (None disables this
    check) or when any of the `constant` columns changes.
    """
    series_window = Window.partitionBy(*series_keys).orderBy("run_position")
    continues_run = row_number().over(series_window) > 1
    if max_step is not None:
        preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
        max_previous_end = F.max("run_position" if end is None else end).over(
            preceding_window
        )
        continues_run &= col("run_position") - max_previous_end <= max_step
    for name in constant:
        continues_run &= equal_null(name, lag(name).over(series_window))
    cumulative_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.withColumn("run_position", start)
        .withColumn("starts_run", ~continues_run)
        .withColumn("run", count_if("starts_run").over(cumulative_window))
        .drop("run_position", "starts_run")
    )
