"""Exposure attributed to nearby fires in any county, since smoke crosses county borders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from airshed.functions.geo import POSITION_COLUMNS, angle_between, bearing
from airshed.functions.statistics import null_unless
from airshed.operators.joins import broadcast_if_small
from airshed.operators.proximity import OTHER_POSITION
from airshed.plans.counties.population import with_population
from airshed.plans.counties.shapes import join_nearby_counties
from airshed.plans.exposure.smoke_days import (
    DEFAULT_SMOKE_RULE,
    SmokeRule,
    with_candidate_start_dates,
)
from airshed.plans.fires.typed import read_fires_with_position
from airshed.plans.monitors.wind import county_wind_daily
from airshed.plans.readings.county_days import COUNTY_DAY_KEY, pm25_county_day
from airshed.sources.scratch import materialize
from airshed.sources.tables import Source

SMOKE_RADIUS_KM = 100.0
# Fires closer than this to a county's centre count as upwind regardless of wind direction.
MIN_FIRE_DISTANCE_KM = 1.0


def exposure_by_distance(
    spark: SparkSession,
    source: Source,
    *,
    radius_km: float = SMOKE_RADIUS_KM,
    rule: SmokeRule = DEFAULT_SMOKE_RULE,
) -> DataFrame:
    """Attribute high-PM2.5 county days to recent large fires within `radius_km` of the centre."""
    nearest_fire = F.min(struct("distance_km", "fod_id"))
    county_days = (
        _with_nearby_fires(
            _get_high_pm25_days(spark, source, rule), source, radius_km, rule
        )
        .groupBy(*COUNTY_DAY_KEY, "pm25")
        .agg(
            count("*").alias("fires"),
            nearest_fire["fod_id"].alias("nearest_fod_id"),
            nearest_fire["distance_km"].alias("nearest_km"),
        )
    )
    return with_population(county_days, source)


def exposure_downwind(
    spark: SparkSession,
    source: Source,
    *,
    radius_km: float = SMOKE_RADIUS_KM,
    max_angle: float = 45.0,
    rule: SmokeRule = DEFAULT_SMOKE_RULE,
) -> DataFrame:
    """Classify high-PM2.5 county days by whether they were downwind of a nearby large fire.

    A fire is upwind if its bearing is within `max_angle` degrees of the day's measured wind
    direction (the direction the wind came from).
    """
    wind = county_wind_daily(spark, source).select(*COUNTY_DAY_KEY, "wind_direction")
    high_days = _get_high_pm25_days(spark, source, rule).join(
        wind, COUNTY_DAY_KEY, "left"
    )
    angle_to_wind = angle_between(
        bearing(OTHER_POSITION, POSITION_COLUMNS), "wind_direction"
    )
    upwind_fire_count = count_if(
        (col("distance_km") < MIN_FIRE_DISTANCE_KM) | (angle_to_wind <= max_angle)
    )
    wind_direction = F.max("wind_direction")
    downwind_status = (
        when(wind_direction.isNull(), "no_wind")
        .when(upwind_fire_count > 0, "downwind")
        .otherwise("not_downwind")
    )
    county_days = (
        _with_nearby_fires(high_days, source, radius_km, rule)
        .groupBy(*COUNTY_DAY_KEY)
        .agg(
            count("*").alias("fires"),
            wind_direction.alias("wind_direction"),
            null_unless(upwind_fire_count, wind_direction.isNotNull()).alias(
                "upwind_fires"
            ),
            downwind_status.alias("verdict"),
        )
    )
    return with_population(county_days, source)


def _get_high_pm25_days(
    spark: SparkSession, source: Source, rule: SmokeRule
) -> DataFrame:
    county_days = pm25_county_day(spark, source, threshold=rule.threshold)
    return county_days.filter("is_high").select(*COUNTY_DAY_KEY, "pm25")


def _with_nearby_fires(
    county_days: DataFrame, source: Source, radius_km: float, rule: SmokeRule
) -> DataFrame:
    """Return one row per county day and nearby fire, with the county centre in `OTHER_POSITION`.

    The county days are materialized first so that their size is known. If small enough, they
    are broadcast, which avoids shuffling the fires.
    """
    candidate_starts = materialize(
        with_candidate_start_dates(county_days, rule.window_days), "high-days"
    )
    large_fires = read_fires_with_position(county_days.sparkSession, source).filter(
        "is_large"
    )
    fires = large_fires.select("fod_id", "start_date", *POSITION_COLUMNS)
    return join_nearby_counties(fires, source, radius_km).join(
        broadcast_if_small(candidate_starts), ["stcountyfp", "start_date"]
    )
