"""Data quality checks for readings: profiling, validation and reconciliation."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
    year,
)

from airshed.functions.counties import county_code
from airshed.functions.geo import POSITION_COLUMNS, is_valid_coordinate
from airshed.functions.parsing import parse_iso_date, parse_double
from airshed.functions.statistics import null_unless, round_for_comparison, total
from airshed.operators.joins import broadcast_if_small
from airshed.plans.landing.categories import with_categories
from airshed.plans.readings.measurements import (
    SITE_KEY,
    any_null,
    has_sample_time,
    union_cadences,
    read_measurements,
    sample_time,
)
from airshed.plans.readings.parameters import CADENCES, HOURLY, Cadence
from airshed.sources.output import Destination, Output
from airshed.sources.tables import Source, read_in_small_tasks, read_table
from airshed.threads import run_concurrently


def category_parameter_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each category by parameter and unit to detect misrouted files and malformed values.

    A row counts as misfiled if the category map would not have routed its file to its category.
    """
    keys = ("category", "parameter_code", "units_of_measure")

    def read_measures(cadence: Cadence) -> DataFrame:
        columns = (*keys, "source_file", "date_local", cadence.mean)
        readings = read_table(spark, source, cadence.table, *columns)
        return readings.withColumnRenamed(cadence.mean, "measure")

    file_stats = (
        union_cadences(read_measures)
        .withColumns(
            {
                "value": parse_double("measure"),
                "record_date": parse_iso_date("date_local"),
            }
        )
        .groupBy("cadence", *keys, "source_file")
        .agg(
            count("*").alias("rows"),
            count("measure").alias("filled"),
            count("value").alias("numeric"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min("record_date").alias("first_date"),
            F.max("record_date").alias("last_date"),
        )
    )
    is_misfiled = ~array_contains("categories", col("category"))
    return (
        with_categories(file_stats, source, "source_file")
        .groupBy("cadence", *keys)
        .agg(
            F.sum("rows").alias("row_count"),
            count("source_file").alias("file_count"),
            total("rows", is_misfiled).alias("misfiled_rows"),
            F.sum(col("rows") - col("filled")).alias("null_values"),
            F.sum(col("filled") - col("numeric")).alias("malformed_values"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def readings_validate_load(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Write valid readings as typed tables and quarantine invalid ones with their verdict.

    Returns row and file counts per verdict. The counts come from the written data, so their total
    can be used to verify that every input row landed in exactly one output.
    """
    run = Output(spark, output)
    counties = read_known_counties(spark, source)
    load_tasks = (
        functools.partial(_validate_and_load, run, source, cadence, counties)
        for cadence in CADENCES
    )
    daily, hourly = run_concurrently(spark, *load_tasks)
    return (
        daily.union(hourly)
        .groupBy("cadence", "category", "verdict")
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_file").alias("file_count"),
        )
    )


def _validate_and_load(
    run: Output, source: Source, cadence: Cadence, counties: DataFrame
) -> DataFrame:
    """Write one cadence's valid and quarantined rows, and return each row's lineage and verdict."""
    validated = with_validation_result(
        read_in_small_tasks(run.spark, source, cadence.table), cadence, counties
    )
    typed = cast_readings(validated.filter("verdict = 'ok'").drop("verdict"), cadence)
    rejected = drop_parsed_columns(validated.filter("verdict != 'ok'"), cadence)
    valid, quarantined = run_concurrently(
        run.spark,
        # Readings are in arrival order, so each task writes to only a few category/year partitions.
        lambda: run.write(
            f"{cadence.name}_readings", typed, ["category", "year"], regroup=False
        ),
        lambda: run.write(f"{cadence.name}_quarantine", rejected),
    )
    lineage_columns = (lit(cadence.name).alias("cadence"), "category", "source_file")
    return quarantined.select(*lineage_columns, "verdict").union(
        valid.select(*lineage_columns, lit("ok"))
    )


def read_known_counties(spark: SparkSession, source: Source) -> DataFrame:
    zip_counties = read_table(spark, source, "zip_counties", "stcountyfp")
    return broadcast_if_small(zip_counties.distinct(), zip_counties)


def with_validation_result(
    readings: DataFrame, cadence: Cadence, counties: DataFrame
) -> DataFrame:
    """Add a `verdict` column with the first check that a reading fails, or `ok`.

    `counties` must have one row per known `stcountyfp`. The parsed numeric columns are added too
    (see `get_parsed_column_names`), so downstream steps do not have to parse the strings again.
    """
    parsed_columns = get_parsed_column_names(cadence)
    has_time = (
        has_sample_time()
        if cadence is HOURLY
        else parse_iso_date("date_local").isNotNull()
    )
    # Parse before the join: a filter on the verdict inlines every expression defined after the join.
    parsed = readings.withColumns(
        {
            parsed_name: parse_double(raw_name)
            for raw_name, parsed_name in parsed_columns.items()
        }
        | {"has_time": has_time}
    )
    has_position = is_valid_coordinate(
        parsed_columns["latitude"], parsed_columns["longitude"]
    )
    verdict = (
        when(any_null(*SITE_KEY, "parameter_code"), "missing_key")
        .when(isnull("stcountyfp"), "unknown_county")
        .when(~col("has_time"), "bad_time")
        .when(~has_position.eqNullSafe(True), "bad_position")
        .when(
            any_null(parsed_columns[cadence.mean], parsed_columns[cadence.peak]),
            "bad_value",
        )
    )
    return parsed.join(counties, county_code() == col("stcountyfp"), "left").select(
        *readings.columns,
        *parsed_columns.values(),
        verdict.otherwise("ok").alias("verdict"),
    )


def get_parsed_column_names(cadence: Cadence) -> dict[str, str]:
    """Map each raw numeric string column to the parsed column added by `with_validation_result`."""
    return {
        raw_name: f"{raw_name}_number"
        for raw_name in (*POSITION_COLUMNS, cadence.mean, cadence.peak)
    }


def drop_parsed_columns(validated: DataFrame, cadence: Cadence) -> DataFrame:
    return validated.drop(*get_parsed_column_names(cadence).values())


def cast_readings(readings: DataFrame, cadence: Cadence) -> DataFrame:
    """Cast readings that passed `with_validation_result` to their target types.

    The date has already been validated, so a plain cast is enough.
    """
    record_date = col("date_local").try_cast("date")
    columns = {
        raw_name: col(parsed_name)
        for raw_name, parsed_name in get_parsed_column_names(cadence).items()
    }
    columns.update(
        stcountyfp=county_code(), record_date=record_date, year=year(record_date)
    )
    typed = drop_parsed_columns(readings.withColumns(columns), cadence)
    if cadence is HOURLY:
        typed = typed.withColumn("sample_time", sample_time())
    return typed.drop("date_local", "time_local")


def daily_hourly_reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile county days from daily summaries with those from hourly samples, per year.

    Reports the number of days each cadence covers and the absolute difference between their means.
    """
    keys = ("parameter_code", "stcountyfp")
    measurements = union_cadences(
        lambda cadence: read_measurements(spark, source, cadence=cadence).select(
            *keys, "record_date", "value"
        )
    )
    county_days = measurements.groupBy(*keys, "record_date").agg(
        *(
            avg(null_unless("value", col("cadence") == cadence.name)).alias(
                cadence.name
            )
            for cadence in CADENCES
        )
    )
    abs_diff = F.abs(col("daily") - col("hourly"))
    return county_days.groupBy(*keys, year("record_date").alias("year")).agg(
        count(abs_diff).alias("both_days"),
        count_if(isnull("hourly")).alias("daily_only_days"),
        count_if(isnull("daily")).alias("hourly_only_days"),
        round_for_comparison(avg(abs_diff)).alias("mean_abs_gap"),
        round_for_comparison(F.max(abs_diff)).alias("max_abs_gap"),
    )
