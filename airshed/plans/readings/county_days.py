"""Typed daily aggregates per county, used as input to the exposure estimates and models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct

from airshed.functions.statistics import null_unless, round_for_comparison
from airshed.plans.readings.measurements import SITE_KEY, read_measurements
from airshed.plans.readings.parameters import (
    HIGH_PM25_THRESHOLD,
    PM25,
    POLLUTANTS,
    WEATHER,
)
from airshed.sources.output import Destination, Output
from airshed.sources.tables import Source, has_explicit_table, read_table

COUNTY_DAY_KEY = ["stcountyfp", "record_date"]

# Maps each output column name to the parameter codes aggregated into it.
NamedParameters = Mapping[str, Sequence[str]]


def pm25_county_day(
    spark: SparkSession, source: Source, *, threshold: float = HIGH_PM25_THRESHOLD
) -> DataFrame:
    """Average both PM2.5 methods into one value per county and day, and flag the high days.

    As in the rollup, all readings are weighted equally. A day at exactly `threshold` is not high.
    If the source provides a precomputed `pm25_county_day` table, it is used instead, so downstream
    analyses avoid scanning the raw readings.
    """
    if has_explicit_table(source, "pm25_county_day"):
        county_days_df = read_table(spark, source, "pm25_county_day")
    else:
        measurements_df = read_measurements(spark, source, "site_num", parameters=PM25)
        county_days_df = measurements_df.groupBy(*COUNTY_DAY_KEY).agg(
            round_for_comparison(avg("value")).alias("pm25"),
            count_distinct("site_num").alias("site_count"),
            count("*").alias("rec_count"),
        )
    is_high = col("pm25") > threshold
    return county_days_df.select(
        *COUNTY_DAY_KEY, "pm25", is_high.alias("is_high"), "site_count", "rec_count"
    )


def county_day_wide(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Pivot the main pollutants and weather into a wide county-day table, and write it by year."""
    wide_df = compute_county_day_means(spark, source, {**POLLUTANTS, **WEATHER})
    return Output(spark, output).write_by_year(
        "county_day_wide", wide_df, "record_date"
    )


def compute_county_day_means(
    spark: SparkSession, source: Source, codes_by_column: NamedParameters
) -> DataFrame:
    """Compute the mean of each parameter group for every county-day with a matching reading."""
    measurements_df = read_measurements(
        spark, source, parameters=_flatten_parameter_codes(codes_by_column)
    )
    return measurements_df.groupBy(*COUNTY_DAY_KEY).agg(
        *_build_mean_aggregations(codes_by_column)
    )


def compute_site_day_means(
    spark: SparkSession, source: Source, codes_by_column: NamedParameters
) -> DataFrame:
    """Compute the same means as `compute_county_day_means`, grouped by site and day."""
    measurements_df = read_measurements(
        spark, source, "site_num", parameters=_flatten_parameter_codes(codes_by_column)
    )
    site_measurements_df = measurements_df.filter("site_num is not null")
    return site_measurements_df.groupBy(*SITE_KEY, "record_date").agg(
        *_build_mean_aggregations(codes_by_column)
    )


def _flatten_parameter_codes(codes_by_column: NamedParameters) -> list[str]:
    return [code for codes in codes_by_column.values() for code in codes]


def _build_mean_aggregations(codes_by_column: NamedParameters) -> list[Column]:
    parameter_code = col("parameter_code")
    return [
        round_for_comparison(
            avg(null_unless("value", parameter_code.isin(*codes)))
        ).alias(name)
        for name, codes in codes_by_column.items()
    ]
