"""Daily summaries of each monitor, derived from its current hourly samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    datediff,
    lead,
    lit,
    size,
    transform,
)

from airshed.functions.dates import HOURS_PER_DAY
from airshed.functions.statistics import null_unless, round_for_comparison
from airshed.plans.monitors.days import MONITOR_DAY_KEY, read_monitor_days
from airshed.plans.readings.measurements import MONITOR_KEY
from airshed.plans.readings.parameters import WIND_DIRECTION
from airshed.sources.output import Destination, Output
from airshed.sources.tables import Source

WINDOW_HOURS = 8
MIN_WINDOW_SAMPLES = 6


def monitor_day_summary(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Write each monitor's daily mean, peak and maximum 8-hour mean (used to rate ozone and CO).

    A rolling window starts at every hour of the day, may extend into the next day, and needs at
    least six samples. Wind direction is excluded because arithmetic means do not apply to angles.
    """
    monitor_days_df = read_monitor_days(spark, source).filter(
        col("parameter_code") != WIND_DIRECTION
    )
    return Output(spark, output).write_by_year(
        "monitor_days", summarise_monitor_days(monitor_days_df), "record_date"
    )


def summarise_monitor_days(monitor_days_df: DataFrame) -> DataFrame:
    """Compute summary statistics for each packed monitor-day with at least one valid sample."""
    monitor_window = Window.partitionBy(*MONITOR_KEY).orderBy("record_date")
    has_next_day = (
        datediff(lead("record_date").over(monitor_window), "record_date") == 1
    )
    next_day_samples = coalesce(
        null_unless(lead("samples").over(monitor_window), has_next_day), array()
    )
    rolling_windows = (
        F.slice("two_days", hour + 1, WINDOW_HOURS) for hour in range(HOURS_PER_DAY)
    )
    valid_windows = F.filter(
        transform(array(*rolling_windows), array_compact),
        lambda window: size(window) >= MIN_WINDOW_SAMPLES,
    )
    valid_samples = array_compact("samples")
    max_value = array_max("samples")
    return (
        monitor_days_df.filter(max_value.isNotNull())
        .withColumn("two_days", concat("samples", next_day_samples))
        .withColumn("means", transform(valid_windows, _array_mean))
        .select(
            *MONITOR_DAY_KEY,
            size(valid_samples).cast("long").alias("samples"),
            round_for_comparison(_array_mean(valid_samples)).alias("mean_value"),
            max_value.alias("max_value"),
            (array_position("samples", max_value) - 1).cast("int").alias("max_hour"),
            size("means").cast("long").alias("valid_windows"),
            round_for_comparison(array_max("means")).alias("max_8h_mean"),
        )
    )


def _array_mean(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x) / size(values)
