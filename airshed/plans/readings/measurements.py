"""Typed views of the raw readings, shared across analyses."""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from airshed.functions.counties import county_code
from airshed.functions.dates import add_hours
from airshed.functions.geo import POSITION_COLUMNS, is_valid_coordinate
from airshed.functions.parsing import parse_hour, parse_iso_date, parse_double
from airshed.operators.derived import with_pushdown_barrier, filter_derived_not_null
from airshed.plans.readings.parameters import DAILY, HOURLY, Cadence
from airshed.sources.tables import Source, read_table

SITE_KEY = ("state_code", "county_code", "site_num")
MONITOR_KEY = (*SITE_KEY, "parameter_code", "poc")
MEASUREMENT_COLUMNS = ("state_code", "county_code", "parameter_code", "date_local")


def sample_time() -> Column:
    """Build a local timestamp from `record_date` and `time_local`; null for a malformed hour."""
    return add_hours("record_date", parse_hour("time_local"))


def has_sample_time() -> Column:
    """Check whether both the date and the hour of a raw hourly reading are well formed."""
    return (
        parse_iso_date("date_local").isNotNull() & parse_hour("time_local").isNotNull()
    )


def any_null(*columns: str) -> Column:
    return functools.reduce(operator.or_, map(isnull, columns))


def to_measurements(
    readings_df: DataFrame, cadence: Cadence, parameters: Sequence[str] | None = None
) -> DataFrame:
    """Keep readings that have a parameter code, a county, a valid date and a numeric mean.

    Adds `stcountyfp`, `record_date` and `value`. Duplicates and revisions are retained.
    """
    parameter_code = col("parameter_code")
    parsed_columns = {
        "stcountyfp": county_code(),
        "record_date": parse_iso_date("date_local"),
        "value": parse_double(cadence.mean),
    }
    filtered_df = readings_df.filter(
        parameter_code.isNotNull()
        if parameters is None
        else parameter_code.isin(*parameters)
    )
    county_readings_df = filtered_df.filter(
        "state_code is not null and county_code is not null"
    )
    return filter_derived_not_null(
        county_readings_df.withColumns(parsed_columns), "record_date", "value"
    )


def read_measurements(
    spark: SparkSession,
    source: Source,
    *extra_columns: str,
    parameters: Sequence[str] | None = None,
    cadence: Cadence = DAILY,
) -> DataFrame:
    """Read a readings table, including any `extra_columns`, and apply `to_measurements`."""
    columns = (*MEASUREMENT_COLUMNS, cadence.mean, *extra_columns)
    return to_measurements(
        read_table(spark, source, cadence.table, *columns), cadence, parameters
    )


def filter_valid_positions(readings_df: DataFrame) -> DataFrame:
    """Parse the coordinates as doubles and keep only the readings where they are valid."""
    parsed_df = readings_df.withColumns(
        {name: parse_double(name) for name in POSITION_COLUMNS}
    )
    return with_pushdown_barrier(parsed_df, *POSITION_COLUMNS).filter(
        is_valid_coordinate(*POSITION_COLUMNS)
    )


def union_cadences(build_df: Callable[[Cadence], DataFrame]) -> DataFrame:
    """Union the daily and hourly results of `build_df`, tagged with a `cadence` column."""
    daily_df, hourly_df = (
        build_df(cadence).withColumn("cadence", lit(cadence.name))
        for cadence in (DAILY, HOURLY)
    )
    return daily_df.unionByName(hourly_df)
