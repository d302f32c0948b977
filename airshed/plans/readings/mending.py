"""Recovers quarantined readings whose errors can be corrected unambiguously."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
)

from airshed.functions.geo import POSITION_COLUMNS, is_valid_coordinate
from airshed.functions.parsing import parse_iso_date
from airshed.functions.statistics import null_unless
from airshed.operators.joins import broadcast_if_small
from airshed.plans.monitors.sites import site_location_history
from airshed.plans.readings.measurements import MONITOR_KEY, SITE_KEY
from airshed.plans.readings.parameters import CADENCES, HOURLY, Cadence
from airshed.plans.readings.quality import (
    cast_readings,
    read_known_counties,
    get_parsed_column_names,
    with_validation_result,
    drop_parsed_columns,
)
from airshed.sources.datasets import publish_unpartitioned
from airshed.sources.output import Destination, Output
from airshed.sources.scratch import materialize
from airshed.sources.tables import Source, read_table
from airshed.threads import run_concurrently

CODE_DIGITS = {"state_code": 2, "county_code": 3}

_MONTH_DAY_YEAR_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(\d{4})\z"


def quarantine_repair(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Repair the readings that fail validation, then revalidate them.

    Zero-pads codes, normalizes month/day/year dates and decimal commas, and replaces invalid
    coordinates with the site's location on that date. Rows that now pass are written as typed
    tables; the rest stay quarantined with their original values and new verdict. A rerun overwrites
    both outputs. Returns every revalidated row with its `old_verdict` and `verdict`.
    """
    run = Output(spark, output)
    counties = read_known_counties(spark, source)
    history = site_location_history(spark, source)
    repair_tasks = (
        functools.partial(_repair_readings, run, source, cadence, counties, history)
        for cadence in CADENCES
    )
    daily, hourly = run_concurrently(spark, *repair_tasks)
    return daily.union(hourly)


def _repair_readings(
    run: Output,
    source: Source,
    cadence: Cadence,
    counties: DataFrame,
    history: DataFrame,
) -> DataFrame:
    readings = read_table(run.spark, source, cadence.table)
    rejected = with_validation_result(readings, cadence, counties).filter(
        "verdict != 'ok'"
    )
    rejected = materialize(
        rejected.withColumnRenamed("verdict", "old_verdict"), "quarantine"
    )
    parsed_columns = get_parsed_column_names(cadence)
    repairable_columns = (*CODE_DIGITS, "date_local", *parsed_columns)
    rejected = rejected.withColumn("original", struct(*repairable_columns))
    repaired = _with_imputed_position(
        _with_repaired_text(rejected, cadence), cadence, history
    )
    repaired = drop_parsed_columns(repaired, cadence)
    revalidated = materialize(
        with_validation_result(repaired, cadence, counties), "mended"
    )

    valid = revalidated.filter("verdict = 'ok'").drop(
        "original", "old_verdict", "verdict"
    )
    valid = valid.withColumn("mended", lit(True))
    publish_unpartitioned(
        run, f"{cadence.name}_recovered", cast_readings(valid, cadence)
    )
    restored = revalidated.withColumns(
        {name: col("original")[name] for name in repairable_columns}
    )
    invalid = restored.filter("verdict != 'ok'").select(*readings.columns, "verdict")
    publish_unpartitioned(run, f"{cadence.name}_quarantine", invalid)

    return revalidated.select(
        lit(cadence.name).alias("cadence"),
        "source_file",
        *MONITOR_KEY,
        "date_local",
        (
            "time_local"
            if cadence is HOURLY
            else lit(None).cast("string").alias("time_local")
        ),
        *(
            null_unless(parsed_columns[name], _has_valid_position(cadence)).alias(name)
            for name in POSITION_COLUMNS
        ),
        col(parsed_columns[cadence.mean]).alias("value"),
        "old_verdict",
        "verdict",
    )


def _with_repaired_text(readings: DataFrame, cadence: Cadence) -> DataFrame:
    """Normalize dates, codes and decimal separators.

    Most fields of a rejected reading are valid, so a cheap check guards each regex.
    """
    month, day, year = (
        regexp_extract("date_local", _MONTH_DAY_YEAR_PATTERN, group)
        for group in (1, 2, 3)
    )
    iso_date = concat_ws("-", year, lpad(month, 2, "0"), lpad(day, 2, "0"))
    repairs = {
        "date_local": null_unless("reordered", parse_iso_date("reordered").isNotNull())
    }
    for code, digits in CODE_DIGITS.items():
        needs_padding = (octet_length(code) < digits) & col(code).rlike(r"\A\d+\z")
        repairs[code] = null_unless(lpad(code, digits, "0"), needs_padding)
    for measure in (cadence.mean, cadence.peak):
        with_decimal_point = regexp_replace(measure, r"\A([+-]?\d+),(\d+)\z", "$1.$2")
        repairs[measure] = null_unless(with_decimal_point, col(measure).contains(","))
    return (
        readings.withColumn(
            "reordered", null_unless(iso_date, col("date_local").contains("/"))
        )
        .withColumns({name: coalesce(repair, name) for name, repair in repairs.items()})
        .drop("reordered")
    )


def _with_imputed_position(
    readings: DataFrame, cadence: Cadence, history: DataFrame
) -> DataFrame:
    location_period = struct(*POSITION_COLUMNS, "valid_from", "valid_to")
    periods_by_site = history.groupBy(*SITE_KEY).agg(
        collect_list(location_period).alias("stays")
    )
    date = parse_iso_date("date_local")

    def contains_date(period: Column) -> Column:
        return (period.valid_from <= date) & (
            period.valid_to.isNull() | (date < period.valid_to)
        )

    imputed_position = {
        name: coalesce(col("stay")[name].cast("string"), name)
        for name in POSITION_COLUMNS
    }
    return (
        readings.join(
            broadcast_if_small(periods_by_site, history), list(SITE_KEY), "left"
        )
        .withColumn(
            "stay",
            null_unless(
                get(F.filter("stays", contains_date), 0), ~_has_valid_position(cadence)
            ),
        )
        .withColumns(imputed_position)
        .select(*readings.columns)
    )


def _has_valid_position(cadence: Cadence) -> Column:
    """Return whether the coordinates parsed by the most recent validation are valid."""
    parsed_columns = get_parsed_column_names(cadence)
    return is_valid_coordinate(
        parsed_columns["latitude"], parsed_columns["longitude"]
    ).eqNullSafe(True)
