"""Checks for hourly instrument faults that would bias county values: gaps, stuck values, spikes.

Windows are partitioned by monitor and run over deduplicated samples, at most one per hour, so
partition size does not grow with the network or with resent files. Most samples are filtered out
using their own day's array and never reach a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_repeat,
    array_size,
    bit_count,
    col,
    concat,
    count,
    count_if,
    date_add,
    dayofmonth,
    get,
    lag,
    last_day,
    lead,
    lit,
    sort_array,
    trunc,
    unix_date,
    when,
)

from airshed.functions.dates import HOURS_PER_DAY, add_hours
from airshed.functions.statistics import (
    null_unless,
    sorted_median,
    round_for_comparison,
)
from airshed.operators.runs import with_run_number
from airshed.plans.monitors.days import read_monitor_days, explode_valid_samples
from airshed.plans.readings.measurements import MONITOR_KEY
from airshed.plans.readings.parameters import PM25
from airshed.sources.tables import Source


def monitor_completeness(
    spark: SparkSession, source: Source, *, complete_hours: int = 18
) -> DataFrame:
    """Report monthly completeness per monitor, so that sparse data is not mistaken for clean air.

    A day is complete if it has at least `complete_hours` valid samples.
    """
    monthly_df = (
        read_monitor_days(spark, source)
        .withColumn("valid", array_size(array_compact("samples")))
        .groupBy(*MONITOR_KEY, trunc("record_date", "month").alias("month_start"))
        .agg(
            F.sum(bit_count("hours")).alias("reported_hours"),
            F.sum("valid").alias("valid_hours"),
            count_if(col("valid") >= complete_hours).alias("complete_days"),
        )
    )
    hours_in_month = 24 * dayofmonth(last_day("month_start"))
    return monthly_df.withColumn("completeness", col("valid_hours") / hours_in_month)


def monitor_outages(
    spark: SparkSession, source: Source, *, min_hours: int = 6
) -> DataFrame:
    """Find gaps of at least `min_hours` between consecutive valid samples of a monitor."""
    has_previous_sample, has_next_sample = (
        _get_same_day_value(offset).isNotNull() for offset in (-1, 1)
    )
    boundaries_df = _read_samples(spark, source).filter(
        ~(has_previous_sample & has_next_sample)
    )
    monitor_window = Window.partitionBy(*MONITOR_KEY).orderBy("hour_number")
    missing_hours = col("hour_number") - lag("hour_number").over(monitor_window) - 1
    gaps_df = boundaries_df.withColumn("follows_sample", has_previous_sample).select(
        *MONITOR_KEY,
        add_hours("sample_time", -missing_hours).alias("first_missing"),
        add_hours("sample_time", -1).alias("last_missing"),
        null_unless(missing_hours, ~col("follows_sample")).alias("missing_hours"),
        lag("sample_value").over(monitor_window).alias("value_before"),
        col("sample_value").alias("value_after"),
    )
    return gaps_df.filter(col("missing_hours") >= min_hours)


def stuck_sensor_runs(
    spark: SparkSession, source: Source, *, min_hours: int = 6
) -> DataFrame:
    """Find runs where a monitor reported the same value for at least `min_hours` in a row."""
    value = col("sample_value")
    is_day_boundary = col("hour").isin(0, HOURS_PER_DAY - 1)
    is_run_candidate = (
        is_day_boundary
        | (value == _get_same_day_value(-1))
        | (value == _get_same_day_value(1))
    )
    candidates_df = _read_samples(spark, source).filter(is_run_candidate)
    return (
        with_run_number(
            candidates_df, MONITOR_KEY, col("hour_number"), constant=["sample_value"]
        )
        .groupBy(*MONITOR_KEY, "run")
        .agg(
            F.min("sample_time").alias("first_hour"),
            F.max("sample_time").alias("last_hour"),
            count("*").alias("run_hours"),
            F.max("sample_value").alias("sample_value"),
        )
        .filter(col("run_hours") >= min_hours)
        .drop("run")
    )


def pm25_spike_flags(
    spark: SparkSession,
    source: Source,
    *,
    min_excess: float = 100.0,
    hours_around: int = 3,
    min_neighbours: int = 4,
) -> DataFrame:
    """Flag isolated PM2.5 samples that exceed their neighbours' median by more than `min_excess`.

    Real smoke lasts for hours and also raises neighbouring samples, whereas a spike inflates the
    daily maximum on its own. Neighbours are the monitor's other samples within `hours_around`
    hours on either side.
    """
    if not 1 <= hours_around <= HOURS_PER_DAY:
        raise ValueError(
            f"hours_around must be from 1 to {HOURS_PER_DAY}, not {hours_around}"
        )
    monitor_window = Window.partitionBy(*MONITOR_KEY).orderBy("record_date")

    def get_adjacent_day_samples(day_offset: int) -> Column:
        is_adjacent = lead("record_date", day_offset).over(monitor_window) == date_add(
            "record_date", day_offset
        )
        null_samples = array_repeat(lit(None).cast("double"), HOURS_PER_DAY)
        return when(
            is_adjacent, lead("samples", day_offset).over(monitor_window)
        ).otherwise(null_samples)

    monitor_days_df = read_monitor_days(spark, source, *PM25).withColumn(
        "three_days",
        concat(get_adjacent_day_samples(-1), "samples", get_adjacent_day_samples(1)),
    )
    is_spike_candidate = array_max("samples") - array_min("three_days") >= min_excess
    sample_position = col("hour") + HOURS_PER_DAY + 1
    neighbour_slices = (
        F.slice("three_days", sample_position + offset, hours_around)
        for offset in (-hours_around, 1)
    )
    return (
        explode_valid_samples(monitor_days_df.filter(is_spike_candidate))
        .withColumn("others", sort_array(array_compact(concat(*neighbour_slices))))
        .select(
            *MONITOR_KEY,
            add_hours("record_date", col("hour")).alias("sample_time"),
            "sample_value",
            array_size("others").alias("neighbours"),
            sorted_median("others").alias("local_median"),
        )
        .withColumn(
            "excess", round_for_comparison(col("sample_value") - col("local_median"))
        )
        .filter((col("neighbours") >= min_neighbours) & (col("excess") > min_excess))
    )


def _read_samples(spark: SparkSession, source: Source) -> DataFrame:
    hour = col("hour")
    return explode_valid_samples(read_monitor_days(spark, source)).withColumns(
        {
            "sample_time": add_hours("record_date", hour),
            "hour_number": unix_date("record_date").cast("long") * HOURS_PER_DAY + hour,
        }
    )


def _get_same_day_value(hour_offset: int) -> Column:
    """Return the value `hour_offset` hours from this sample; null if missing or on another day."""
    return get("samples", col("hour") + hour_offset)
