"""Exposure from hourly samples, which capture short-lived plumes that daily means smooth out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, year

from airshed.functions.counties import county_code
from airshed.functions.statistics import null_unless, round_for_comparison
from airshed.operators.joins import join_aggregates
from airshed.plans.counties.population import with_population
from airshed.plans.exposure.distribution import compute_pm25_distribution
from airshed.plans.exposure.smoke_days import (
    DEFAULT_SMOKE_RULE,
    SmokeRule,
    build_fire_days,
    with_recent_fires,
)
from airshed.plans.monitors.days import (
    compute_county_hourly_pm25,
    read_monitor_days,
    explode_valid_samples,
)
from airshed.plans.readings.county_days import COUNTY_DAY_KEY
from airshed.plans.readings.parameters import PM25
from airshed.sources.tables import Source


def exposed_person_hours(
    spark: SparkSession, source: Source, *, rule: SmokeRule = DEFAULT_SMOKE_RULE
) -> DataFrame:
    """Count high-PM2.5 hours, smoke hours and person-hours of exposure per county and year."""
    is_high = col("pm25") > rule.threshold
    is_smoke = is_high & (col("fires") > 0)
    county_days = compute_county_hourly_pm25(spark, source)
    county_years = (
        explode_valid_samples(with_recent_fires(county_days, source, rule.window_days))
        .withColumn("pm25", round_for_comparison("sample_value"))
        .groupBy("stcountyfp", year("record_date").alias("year"))
        .agg(
            count("*").alias("measured_hours"),
            count_if(is_high).alias("high_hours"),
            count_if(is_smoke).alias("smoke_hours"),
            F.max(null_unless("pm25", is_smoke)).alias("peak_smoke_pm25"),
        )
    )
    return with_population(county_years, source).select(
        *county_years.drop("peak_smoke_pm25").columns,
        (col("smoke_hours") * col("pop")).alias("person_hours"),
        "peak_smoke_pm25",
    )


def pm25_diurnal_profile(
    spark: SparkSession, source: Source, *, rule: SmokeRule = DEFAULT_SMOKE_RULE
) -> DataFrame:
    """Summarize each state's PM2.5 by hour of the day, with and without a recent large fire."""
    monitor_days = read_monitor_days(spark, source, *PM25).withColumn(
        "stcountyfp", county_code()
    )
    joined = join_aggregates(
        monitor_days,
        build_fire_days(spark, source, rule.window_days),
        COUNTY_DAY_KEY,
        "left",
    )
    samples = explode_valid_samples(joined).selectExpr(
        "state_code",
        "isnotnull(fires) after_fire",
        "hour hour_of_day",
        "sample_value pm25",
    )
    keys = ["state_code", "after_fire", "hour_of_day"]
    return compute_pm25_distribution(samples, keys, "samples", rule.threshold)
