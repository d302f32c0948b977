"""Inverse distance weighted (IDW) PM2.5 estimates for unmeasured counties, with validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    struct,
    year,
)

from airshed.functions.counties import county_code
from airshed.functions.geo import POSITION_COLUMNS
from airshed.functions.statistics import round_for_comparison, total
from airshed.plans.counties.population import with_population
from airshed.plans.counties.shapes import join_nearby_counties
from airshed.plans.exposure.smoke_days import (
    DEFAULT_SMOKE_RULE,
    SmokeRule,
    build_fire_days,
)
from airshed.plans.readings.county_days import COUNTY_DAY_KEY, pm25_county_day
from airshed.plans.readings.measurements import (
    SITE_KEY,
    read_measurements,
    filter_valid_positions,
)
from airshed.plans.readings.parameters import HIGH_PM25_THRESHOLD, PM25
from airshed.sources.tables import Source

SITE_RADIUS_KM = 100.0
# Shorter distances are clamped to this value to keep the weights finite.
MIN_WEIGHTING_DISTANCE_KM = 1.0


def pm25_county_interpolation(
    spark: SparkSession, source: Source, *, radius_km: float = SITE_RADIUS_KM
) -> DataFrame:
    """Estimate PM2.5 for unmeasured county days from the sites within `radius_km` of the centre.

    Each site's daily mean is weighted by the inverse square of its distance.
    """
    measured_keys = (
        read_measurements(spark, source, parameters=PM25)
        .select(*COUNTY_DAY_KEY)
        .distinct()
    )
    estimates = _compute_weighted_means(
        _join_sites_to_nearby_counties(spark, source, radius_km)
    )
    return estimates.join(measured_keys, COUNTY_DAY_KEY, "anti")


def pm25_interpolation_check(
    spark: SparkSession,
    source: Source,
    *,
    radius_km: float = SITE_RADIUS_KM,
    band_km: float = 25.0,
    threshold: float = HIGH_PM25_THRESHOLD,
) -> DataFrame:
    """Cross-validate the interpolation on measured county days, by year and nearest-site distance.

    Each county is estimated with its own sites held out. `high_days` counts the days measured as
    high, `found_high_days` the true positives and `false_high_days` the false positives.
    """
    other_county_sites = _join_sites_to_nearby_counties(
        spark, source, radius_km
    ).filter("site_county != stcountyfp")
    estimate = round_for_comparison("pm25_estimate")
    is_high = col("is_high")
    error = estimate - col("pm25")
    is_predicted_high = estimate > threshold
    distance_band = floor(col("nearest_km") / band_km) * float(band_km)
    return (
        _compute_weighted_means(other_county_sites)
        .join(pm25_county_day(spark, source, threshold=threshold), COUNTY_DAY_KEY)
        .groupBy(
            year("record_date").alias("year"), distance_band.alias("nearest_km_from")
        )
        .agg(
            count("*").alias("county_days"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mean_abs_error"),
            count_if(is_high).alias("high_days"),
            count_if(is_high & is_predicted_high).alias("found_high_days"),
            count_if(~is_high & is_predicted_high).alias("false_high_days"),
        )
    )


def exposed_population_gap_filled(
    spark: SparkSession,
    source: Source,
    *,
    radius_km: float = SITE_RADIUS_KM,
    rule: SmokeRule = DEFAULT_SMOKE_RULE,
) -> DataFrame:
    """Estimate yearly exposure, interpolating PM2.5 for post-fire days without a reading.

    The `measured_` columns match `exposed_population_national`, which treats a day without a
    reading as clean. `blind_person_days` covers post-fire days with neither a reading nor a
    reporting site within `radius_km`.
    """
    estimates = _compute_weighted_means(
        _join_sites_to_nearby_counties(spark, source, radius_km)
    )
    filled_pm25 = coalesce("pm25", round_for_comparison("pm25_estimate"))
    county_years = (
        build_fire_days(spark, source, rule.window_days)
        .join(
            pm25_county_day(spark, source, threshold=rule.threshold),
            COUNTY_DAY_KEY,
            "left",
        )
        .join(estimates, COUNTY_DAY_KEY, "left")
        .groupBy("stcountyfp", year("record_date").alias("year"))
        .agg(
            count_if("is_high").alias("measured"),
            count_if(filled_pm25 > rule.threshold).alias("smoky"),
            count_if(filled_pm25.isNull()).alias("blind"),
        )
    )
    pop = col("pop")
    return (
        with_population(county_years, source)
        .groupBy("year")
        .agg(
            total(pop, col("measured") > 0).alias("measured_exposed_pop"),
            total(pop, col("smoky") > 0).alias("exposed_pop"),
            F.sum(pop * col("measured")).alias("measured_person_days"),
            F.sum(pop * col("smoky")).alias("person_days"),
            F.sum(pop * col("blind")).alias("blind_person_days"),
        )
    )


def _join_sites_to_nearby_counties(
    spark: SparkSession, source: Source, radius_km: float
) -> DataFrame:
    """Return each site's daily `pm25` and `site_county`, once per county within `radius_km`."""
    readings = read_measurements(
        spark, source, "site_num", *POSITION_COLUMNS, parameters=PM25
    )
    # Collect daily values into an array so that distances are computed once per site position.
    site_positions = (
        filter_valid_positions(readings.filter("site_num is not null"))
        .groupBy(*SITE_KEY, *POSITION_COLUMNS, "record_date")
        .agg(avg("value").alias("pm25"))
        .groupBy(*SITE_KEY, *POSITION_COLUMNS)
        .agg(collect_list(struct("record_date", "pm25")).alias("days"))
        .withColumn("site_county", county_code())
    )
    site_county_pairs = join_nearby_counties(site_positions, source, radius_km)
    return site_county_pairs.select("*", inline("days")).drop("days")


def _compute_weighted_means(nearby_readings: DataFrame) -> DataFrame:
    weight = 1 / greatest("distance_km", lit(MIN_WEIGHTING_DISTANCE_KM)) ** 2
    return nearby_readings.groupBy(*COUNTY_DAY_KEY).agg(
        count("*").alias("points"),
        F.min("distance_km").alias("nearest_km"),
        (F.sum(weight * col("pm25")) / F.sum(weight)).alias("pm25_estimate"),
    )
