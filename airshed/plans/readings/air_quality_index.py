"""The Air Quality Index (AQI), the common scale used to report all pollutants to the public."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    struct,
    when,
)

from airshed.functions.counties import county_code
from airshed.functions.parsing import parse_iso_date, parse_double
from airshed.functions.statistics import null_unless, round_for_comparison
from airshed.plans.monitors.days import read_monitor_days
from airshed.plans.monitors.summaries import summarise_monitor_days
from airshed.plans.readings.county_days import COUNTY_DAY_KEY
from airshed.plans.readings.measurements import MEASUREMENT_COLUMNS
from airshed.plans.readings.parameters import DAILY, POLLUTANTS
from airshed.sources.output import Destination, Output
from airshed.sources.tables import Source, read_table

# Upper AQI bound of each range. The last range is extrapolated beyond its bound.
AQI_BREAKPOINTS = (50, 100, 150, 200, 300, 400, 500)
# Level of concern for the lower ranges; all higher ranges are "hazardous".
AQI_CATEGORIES = (
    "good",
    "moderate",
    "unhealthy_for_sensitive_groups",
    "unhealthy",
    "very_unhealthy",
)


@dataclass(frozen=True)
class AqiScale:
    """Concentration breakpoints for one `measure` of a pollutant.

    Concentrations are truncated to multiples of 1 / `steps_per_unit`. `limits` holds the upper
    concentration bound of each range. The first `unrated` ranges produce no AQI.
    """

    pollutant: str
    measure: str
    steps_per_unit: int
    limits: tuple[float, ...]
    unrated: int = 0


# US AQI breakpoints as of 2018 to 2020, in the same units as the readings: micrograms per cubic
# metre for particulate matter, ppm for ozone and CO, and ppb for NO2 and SO2. Under this
# definition 8-hour ozone is capped at an AQI of 300, and higher values come from the 1-hour peak.
AQI_SCALES = (
    AqiScale("pm25", "mean", 10, (12.0, 35.4, 55.4, 150.4, 250.4, 350.4, 500.4)),
    AqiScale("pm10", "mean", 1, (54, 154, 254, 354, 424, 504, 604)),
    AqiScale("ozone", "peak_8h", 1000, (0.054, 0.070, 0.085, 0.105, 0.200)),
    AqiScale(
        "ozone", "peak", 1000, (0, 0.124, 0.164, 0.204, 0.404, 0.504, 0.604), unrated=2
    ),
    AqiScale("co", "peak_8h", 10, (4.4, 9.4, 12.4, 15.4, 30.4, 40.4, 50.4)),
    AqiScale("no2", "peak", 1, (53, 100, 360, 649, 1249, 1649, 2049)),
    AqiScale("so2", "peak", 1, (35, 75, 185, 304, 604, 804, 1004)),
)


def county_air_quality_index(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Compute and write the AQI and main pollutant for each county and day.

    As in public reports, the AQI is the maximum over all readings and pollutants; ties go to the
    first pollutant alphabetically. 8-hour means come from the hourly samples and from daily
    summaries with an 8-hour sample duration. Negative values are clamped to 0, and the index is
    extrapolated beyond 500.
    """
    code_to_pollutant = {
        code: name for name, codes in POLLUTANTS.items() for code in codes
    }
    max_concentrations_df = (
        _read_concentrations(spark, source, list(code_to_pollutant))
        .replace(code_to_pollutant, subset="parameter_code")
        .groupBy(county_code().alias("stcountyfp"), "record_date", "parameter_code")
        .agg(*(F.max(name).alias(name) for name in ("mean", "peak", "peak_8h")))
        .withColumnRenamed("parameter_code", "pollutant")
    )
    sub_indices = (
        null_unless(_compute_aqi(scale), col("pollutant") == scale.pollutant)
        for scale in AQI_SCALES
    )
    pollutant_sort_key = struct((-col("aqi")).alias("less_aqi"), "pollutant")
    daily_aqi_df = (
        max_concentrations_df.withColumn("aqi", greatest(*sub_indices))
        .dropna(subset=[*COUNTY_DAY_KEY, "aqi"])
        .groupBy(*COUNTY_DAY_KEY)
        .agg(
            F.max("aqi").alias("aqi"),
            F.min(pollutant_sort_key)["pollutant"].alias("main_pollutant"),
            count("*").alias("pollutants"),
        )
    )
    category_cases = (
        when(col("aqi") <= aqi_high, name)
        for name, aqi_high in zip(AQI_CATEGORIES, AQI_BREAKPOINTS)
    )
    categorised_df = daily_aqi_df.withColumn(
        "concern", coalesce(*category_cases, lit("hazardous"))
    )
    return Output(spark, output).write_by_year(
        "air_quality_index", categorised_df, "record_date"
    )


def _read_concentrations(
    spark: SparkSession, source: Source, parameter_codes: list[str]
) -> DataFrame:
    """Read `mean`, `peak` and `peak_8h` for each monitor-day, with nulls where unavailable."""
    key_columns = ("state_code", "county_code", "parameter_code")
    columns = (*MEASUREMENT_COLUMNS, DAILY.mean, DAILY.peak, "sample_duration")
    reported_df = read_table(spark, source, DAILY.table, *columns).select(
        *key_columns,
        parse_iso_date("date_local").alias("record_date"),
        parse_double(DAILY.mean).alias("mean"),
        parse_double(DAILY.peak).alias("peak"),
        null_unless(parse_double(DAILY.peak), col("sample_duration") == "8 HOUR").alias(
            "peak_8h"
        ),
    )
    summaries_df = summarise_monitor_days(
        read_monitor_days(spark, source, *POLLUTANTS["ozone"], *POLLUTANTS["co"])
    )
    derived_df = summaries_df.selectExpr(
        *key_columns, "record_date", "max_value peak", "max_8h_mean peak_8h"
    )
    parameter_filter = col("parameter_code").isin(parameter_codes)
    return reported_df.filter(parameter_filter).unionByName(
        derived_df, allowMissingColumns=True
    )


def _compute_aqi(scale: AqiScale) -> Column:
    """Convert a concentration to an AQI by linear interpolation between breakpoints."""
    scaled_limits = [round(limit * scale.steps_per_unit) for limit in scale.limits]
    scaled_conc = floor(
        round_for_comparison(col(scale.measure) * scale.steps_per_unit)
    ).cast("double")
    aqi = when(scaled_conc < 0, 0)
    conc_low = 0
    aqi_low = 0
    for conc_high, aqi_high in zip(scaled_limits, AQI_BREAKPOINTS):
        interpolated = F.round(
            aqi_low
            + (scaled_conc - conc_low)
            * (aqi_high - aqi_low)
            / max(conc_high - conc_low, 1)
        )
        aqi = aqi.when(scaled_conc <= conc_high, interpolated)
        conc_low, aqi_low = conc_high + 1, aqi_high + 1
    aqi = aqi.when(
        scaled_conc >= conc_low,
        interpolated if aqi_high == AQI_BREAKPOINTS[-1] else aqi_high,
    ).try_cast("int")
    return (
        null_unless(aqi, scaled_conc > scaled_limits[scale.unrated - 1])
        if scale.unrated
        else aqi
    )
