"""Measurement precision of collocated monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, stddev_samp, year

from airshed.functions.statistics import round_for_comparison
from airshed.plans.readings.measurements import (
    MEASUREMENT_COLUMNS,
    SITE_KEY,
    to_measurements,
)
from airshed.plans.readings.parameters import DAILY
from airshed.sizing import SHUFFLE_PARTITIONS_SETTING
from airshed.sources.tables import Source, read_in_small_tasks

# Regulatory precision goal for PM2.5 samplers, as a coefficient of variation.
PRECISION_GOAL = 0.10


def collocated_monitor_precision(
    spark: SparkSession, source: Source, *, goal: float = PRECISION_GOAL
) -> DataFrame:
    """Measure agreement between collocated monitors per site, parameter and year.

    A day is included if at least two monitors report a positive daily mean. `variation` is the
    root mean square of the daily coefficients of variation (standard deviation / mean). A site
    that misses the `goal` cannot reliably classify days that are close to a threshold.
    """
    site_year_key = (*SITE_KEY, "parameter_code", "year")
    columns = (*MEASUREMENT_COLUMNS, DAILY.mean, "site_num", "poc")
    readings_df = read_in_small_tasks(spark, source, DAILY.table, *columns)
    num_partitions = int(readings_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    monitor_means_df = (
        to_measurements(readings_df, DAILY)
        .filter("site_num is not null and poc is not null")
        .withColumn("year", year("record_date"))
        # Most groups have a single row, so map-side aggregation saves nothing. All three groupBys
        # reuse this shuffle, so set the partition count to stop AQE from coalescing it by size.
        .repartition(num_partitions, *site_year_key)
        .groupBy(*site_year_key, "record_date", "poc")
        .agg(round_for_comparison(avg("value")).alias("level"))
        .filter("level > 0")
    )
    daily_variation_df = monitor_means_df.groupBy(*site_year_key, "record_date").agg(
        (stddev_samp("level") / avg("level")).alias("variation"),
        (F.max("level") - F.min("level")).alias("gap"),
    )
    rms_variation = round_for_comparison(sqrt(avg(col("variation") ** 2)))
    return (
        daily_variation_df.filter("variation is not null")
        .groupBy(*site_year_key)
        .agg(
            count("*").alias("days"),
            rms_variation.alias("variation"),
            F.max("gap").alias("largest_gap"),
            (rms_variation <= goal).alias("meets_goal"),
        )
    )
