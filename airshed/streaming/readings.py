"""Streaming jobs that incrementally update county aggregates from hourly readings."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, window

from airshed.functions.statistics import round_for_comparison, total
from airshed.operators import rollup
from airshed.operators.derived import filter_derived_not_null
from airshed.plans.readings.measurements import (
    MEASUREMENT_COLUMNS,
    sample_time,
    to_measurements,
)
from airshed.plans.readings.parameters import HIGH_PM25_THRESHOLD, HOURLY, PM25, Cadence
from airshed.plans.readings.stored_county_days import TABLES_BY_MONTH_BUCKET
from airshed.sources.cells import (
    MONTH_BUCKET_COLUMNS,
    define_month_bucket_table,
    with_month_bucket,
)
from airshed.sources.output import Destination, Output
from airshed.sources.partitions import collect_partitions
from airshed.sources.scratch import materialize
from airshed.sources.store import Store
from airshed.sources.tables import Source
from airshed.streaming.arrivals import (
    BACKLOG_BATCHES,
    read_table_stream,
    apply_stream_to_store,
)

ROLLING_MEANS = define_month_bucket_table(
    "rolling_means",
    "stcountyfp string, window_start timestamp_ntz, samples bigint,"
    " mean_pm25 double, max_pm25 double, is_high boolean, total_pm25 double",
)


def stream_hourly_county_rollup(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Incrementally roll up hourly readings to county days, matching the batch rollup's output.

    Each batch logs the number of readings it processed and county days it upserted.
    """
    run = Output(spark, output)
    columns = (*rollup.READING_COLUMNS, HOURLY.mean)
    readings = read_table_stream(run, source, HOURLY.table, *columns, batches=batches)
    return TABLES_BY_MONTH_BUCKET.read(
        apply_stream_to_store(run, readings, _update_county_days)
    )


def stream_pm25_rolling_mean(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    threshold: float = HIGH_PM25_THRESHOLD,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Maintain each county's mean PM2.5 over 24-hour windows that slide every six hours.

    Windows never close, so Spark's state store would hold all of them in memory. Instead, the
    stored table keeps each window's sum and count, and each batch updates the windows it affects.
    """
    run = Output(spark, output)
    samples = read_pm25_sample_stream(run, source, batches).selectExpr(
        "stcountyfp", "sample_time", "1L samples", "value total_pm25", "value max_pm25"
    )
    store = apply_stream_to_store(
        run, samples, functools.partial(_update_rolling_means, threshold=threshold)
    )
    return store.read(ROLLING_MEANS).drop("total_pm25", *MONTH_BUCKET_COLUMNS)


def read_pm25_sample_stream(
    run: Output, source: Source, batches: int, *columns: str
) -> DataFrame:
    """Stream hourly PM2.5 measurements with a non-null `sample_time`, plus any extra `columns`."""
    samples = read_pm25_stream(run, source, HOURLY, batches, "time_local", *columns)
    return filter_derived_not_null(
        samples.withColumn("sample_time", sample_time()), "sample_time"
    )


def read_pm25_stream(
    run: Output, source: Source, cadence: Cadence, batches: int, *columns: str
) -> DataFrame:
    """Stream PM2.5 measurements for the given cadence, plus any extra `columns`."""
    required_columns = (*MEASUREMENT_COLUMNS, cadence.mean, *columns)
    is_pm25 = col("parameter_code").isin(*PM25)
    readings = read_table_stream(
        run, source, cadence.table, *required_columns, where=is_pm25, batches=batches
    )
    return to_measurements(readings, cadence)


def _update_county_days(store: Store, readings: DataFrame) -> DataFrame:
    site_days_df = rollup.aggregate_site_days(readings, HOURLY.mean, HOURLY.peak)
    return TABLES_BY_MONTH_BUCKET.add(store, site_days_df).agg(
        total("rec_count").alias("rows_in"),
        count_distinct(struct(*rollup.GROUP_KEYS)).alias("rows_out"),
    )


def _update_rolling_means(store: Store, samples: DataFrame, threshold: float) -> None:
    aggs = [
        F.sum("samples").alias("samples"),
        F.sum("total_pm25").alias("total_pm25"),
        F.max("max_pm25").alias("max_pm25"),
    ]
    # Pre-aggregate by county and hour before expanding each row into its four sliding windows.
    window_key = ["stcountyfp", "window_start"]
    delta_df = (
        samples.groupBy("stcountyfp", "sample_time")
        .agg(*aggs)
        .withColumn(
            "window_start", window("sample_time", "24 hours", "6 hours")["start"]
        )
        .groupBy(*window_key)
        .agg(*aggs)
    )
    delta_df = materialize(
        with_month_bucket(delta_df, store, "window_start", ["stcountyfp"]), "windows"
    )
    existing_df = store.read(
        ROLLING_MEANS, collect_partitions(delta_df, MONTH_BUCKET_COLUMNS)
    ).join(delta_df, window_key, "semi")
    mean = round_for_comparison(col("total_pm25") / col("samples"))
    merged_df = (
        delta_df.unionByName(existing_df.select(*delta_df.columns))
        .groupBy(*window_key, *MONTH_BUCKET_COLUMNS)
        .agg(*aggs)
        .withColumns({"mean_pm25": mean, "is_high": mean > threshold})
    )
    store.upsert(ROLLING_MEANS, merged_df, delta_df, window_key)
