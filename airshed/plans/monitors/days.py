"""Hourly samples packed into one row per monitor and day, with revisions resolved.

Deduplicating to the latest row per monitor and hour would shuffle and sort every sample. Instead,
each day's samples are aggregated map-side into a 24-element array. This shuffles one row instead
of 24, and the row size is fixed no matter how many duplicates an hour has.

A packed row has `hours`, a bitmask where bit h is set if hour h was reported, and `samples`, the
array of 24 values. A value is null if its hour was not reported or it could not be parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, expr, lit, posexplode

from airshed.functions.counties import county_code
from airshed.functions.dates import HOURS_PER_DAY
from airshed.functions.parsing import parse_hour, parse_iso_date, parse_double
from airshed.operators.derived import with_pushdown_barrier, filter_derived_not_null
from airshed.plans.readings.measurements import MONITOR_KEY
from airshed.plans.readings.parameters import HOURLY, PM25
from airshed.sources.cells import define_month_bucket_table
from airshed.sources.schemas import MERGED_HOURLY, table_ddl
from airshed.sources.store import Store
from airshed.sources.tables import Source, has_explicit_table, resolve_table, read_table

MONITOR_DAY_KEY = (*MONITOR_KEY, "record_date")
MONITOR_DDL = table_ddl(HOURLY.table, *MONITOR_KEY)

# All data merged by `hourly_revision_upsert`, in packed form. Unlike the current samples table,
# it retains every delivery, which makes merges order-independent.
DELIVERED_DAYS = define_month_bucket_table(
    "delivered_days",
    f"{MONITOR_DDL}, record_date date, landed_at timestamp_ntz, hours int, samples array<double>",
)


def read_monitor_days(
    spark: SparkSession, source: Source, *parameter_codes: str
) -> DataFrame:
    """Read the current `hours` and `samples` per monitor-day, optionally filtered by parameter."""
    parameter_filter = (
        col("parameter_code").isin(*parameter_codes) if parameter_codes else lit(True)
    )
    if has_explicit_table(source, MERGED_HOURLY):
        store = Store(spark, resolve_table(source, MERGED_HOURLY))
        return keep_latest_samples(
            merge_simultaneous_deliveries(
                store.table(DELIVERED_DAYS.name).filter(parameter_filter)
            )
        )
    columns = (*MONITOR_KEY, "date_local", "time_local", HOURLY.mean, "landed_at")
    readings_df = read_table(spark, source, HOURLY.table, *columns)
    return keep_latest_samples(to_delivered_days(readings_df.filter(parameter_filter)))


def compute_county_hourly_pm25(spark: SparkSession, source: Source) -> DataFrame:
    """Average current PM2.5 across monitors into 24 hourly `samples` per county and day."""
    return (
        read_monitor_days(spark, source, *PM25)
        .groupBy(county_code().alias("stcountyfp"), "record_date")
        .agg(build_hourly_array("avg(samples[{hour}])").alias("samples"))
    )


def to_delivered_days(readings_df: DataFrame) -> DataFrame:
    """Pack readings into one row per monitor, day and `landed_at`.

    Readings without a complete monitor key or a valid time are dropped. If a delivery has
    duplicates for an hour, the largest value is kept.
    """
    parsed_columns = {
        "hour": parse_hour("time_local"),
        "value": parse_double(HOURLY.mean),
    }
    packed_df = (
        with_pushdown_barrier(
            readings_df.dropna(subset=list(MONITOR_KEY)).withColumns(parsed_columns),
            *parsed_columns,
        )
        .filter("hour is not null")
        .groupBy(*MONITOR_KEY, "date_local", "landed_at")
        .agg(
            expr("bit_or(shiftleft(1, hour))").alias("hours"),
            build_hourly_array("max(if(hour = {hour}, value, null))").alias("samples"),
        )
    )
    dated_df = packed_df.withColumn("record_date", parse_iso_date("date_local")).drop(
        "date_local"
    )
    return filter_derived_not_null(dated_df, "record_date")


def merge_simultaneous_deliveries(delivered_days_df: DataFrame) -> DataFrame:
    """Merge separately packed rows that share a monitor, day and `landed_at`."""
    return delivered_days_df.groupBy(*MONITOR_DAY_KEY, "landed_at").agg(
        bit_or("hours").alias("hours"),
        build_hourly_array("max(samples[{hour}])").alias("samples"),
    )


def keep_latest_samples(
    delivered_days_df: DataFrame, *extra_aggregations: Column
) -> DataFrame:
    """Keep the latest delivered value for each hour of each monitor-day, even if it is null."""
    return delivered_days_df.groupBy(*MONITOR_DAY_KEY).agg(
        bit_or("hours").alias("hours"),
        build_hourly_array("max_by(samples[{hour}], {landed_at})").alias("samples"),
        *extra_aggregations,
    )


def build_hourly_array(sql_template: str) -> Column:
    """Build an array column by expanding a SQL template for each `{hour}` of the day.

    `{landed_at}` expands to the row's arrival time if the row reports that hour, otherwise null.
    """
    hourly_exprs = (
        sql_template.format(
            hour=hour, landed_at=f"if(bit_get(hours, {hour}) = 1, landed_at, null)"
        )
        for hour in range(HOURS_PER_DAY)
    )
    return expr(f"array({', '.join(hourly_exprs)})")


def explode_valid_samples(packed_df: DataFrame) -> DataFrame:
    """Explode packed days into one row per `hour` with a non-null `sample_value`."""
    exploded_df = packed_df.select(
        "*", posexplode("samples").alias("hour", "sample_value")
    )
    return exploded_df.filter("sample_value is not null")
