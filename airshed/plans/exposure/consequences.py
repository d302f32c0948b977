"""Analyses downstream of the exposure estimate: attributable mortality and monitor siting."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expm1,
    isnull,
    rank,
    when,
    year,
)

from airshed.functions.counties import extract_state_code
from airshed.functions.geo import POSITION_COLUMNS
from airshed.functions.statistics import total
from airshed.operators.joins import broadcast_if_small
from airshed.operators.proximity import nearest_within
from airshed.plans.counties.population import with_population
from airshed.plans.counties.shapes import compute_county_centres
from airshed.plans.exposure.smoke_days import DEFAULT_SMOKE_RULE, SmokeRule
from airshed.plans.exposure.statistics import MIN_BASELINE_DAYS, compute_excess_days
from airshed.plans.exposure.uncertainty import count_unmonitored_days
from airshed.plans.readings.measurements import (
    SITE_KEY,
    read_measurements,
    filter_valid_positions,
)
from airshed.plans.readings.parameters import PM25
from airshed.sources.tables import Source, read_table

DAYS_PER_YEAR = 365.25
AGE_GROUP_COUNT = 6


def smoke_attributable_deaths(
    spark: SparkSession,
    source: Source,
    *,
    yearly_death_rate: float = 0.0087,
    relative_risk: float = 1.0065,
    rule: SmokeRule = DEFAULT_SMOKE_RULE,
) -> DataFrame:
    """Estimate premature deaths attributable to excess PM2.5 from fires, per state and year.

    Daily mortality risk is multiplied by `relative_risk` for every 10 micrograms per cubic metre of
    `smoke_excess_pm25`, and the fraction (risk - 1) / risk of the day's expected deaths is
    attributed to smoke. The default is the short-term exposure estimate of Orellano et al. (2020).
    Expected deaths are the county's recorded deaths for that year, falling back to population times
    `yearly_death_rate` if any age group is missing or suppressed. The result is only an
    order-of-magnitude estimate. `unrated_days` counts days after a fire that have no baseline.
    """
    if relative_risk < 1:
        raise ValueError(f"relative_risk must be at least 1, but is {relative_risk}")
    attributable_fraction = -expm1(col("excess_pm25") * (-math.log(relative_risk) / 10))
    attributable_deaths = (
        coalesce("recorded", col("pop") * yearly_death_rate)
        * attributable_fraction
        / DAYS_PER_YEAR
    )
    return (
        compute_excess_days(spark, source, MIN_BASELINE_DAYS, rule)
        .withColumns(
            {
                "state_code": extract_state_code("stcountyfp"),
                "year": year("record_date"),
            }
        )
        .join(_read_recorded_deaths(spark, source), ["stcountyfp", "year"], "left")
        .groupBy("state_code", "year")
        .agg(
            count("excess_pm25").alias("rated_days"),
            count_if(isnull("excess_pm25")).alias("unrated_days"),
            total(col("excess_pm25") * col("pop")).alias("excess_dose"),
            total(attributable_deaths).alias("deaths"),
        )
    )


def _read_recorded_deaths(spark: SparkSession, source: Source) -> DataFrame:
    """Return recorded deaths per county and year, or null unless every age group has a count.

    If an age group has multiple counts, the highest is treated as final.
    """
    deaths_df = read_table(
        spark, source, "county_deaths", "stcountyfp", "year", "age_from", "deaths"
    )
    county_years_df = (
        deaths_df.filter("deaths >= 0")
        .groupBy("stcountyfp", "year", "age_from")
        .agg(F.max("deaths").alias("deaths"))
        .groupBy("stcountyfp", "year")
        .agg(when(count("*") == AGE_GROUP_COUNT, F.sum("deaths")).alias("recorded"))
    )
    return broadcast_if_small(county_years_df, deaths_df)


def monitor_siting_priority(
    spark: SparkSession,
    source: Source,
    *,
    window_days: int = DEFAULT_SMOKE_RULE.window_days,
    radius_km: float = 150.0,
) -> DataFrame:
    """Rank each state's counties by the coverage gap a new daily PM2.5 monitor would have filled.

    The gap is `blind_person_days`: population times the days after a large fire with no reading.
    `nearest_site_km` is the distance from the county's centre to the nearest site that has ever
    measured PM2.5, or null beyond `radius_km`. If that site is close, it may only need to sample
    more often.
    """
    unmonitored_df = (
        count_unmonitored_days(spark, source, window_days)
        .groupBy("stcountyfp")
        .agg(F.sum("days").alias("fire_days"), F.sum("blind").alias("blind_days"))
        .filter("blind_days > 0")
    )
    centres_df = compute_county_centres(read_table(spark, source, "county_shapes"))
    readings_df = read_measurements(
        spark, source, "site_num", *POSITION_COLUMNS, parameters=PM25
    )
    sites_df = (
        readings_df.filter("site_num is not null")
        .select(*SITE_KEY, *POSITION_COLUMNS)
        .distinct()
    )
    nearest_site_df = nearest_within(
        centres_df,
        filter_valid_positions(sites_df),
        radius_km,
        probe_id="stcountyfp",
        label="site_num",
    )
    priority_window = Window.partitionBy("state").orderBy(desc("blind_person_days"))
    return (
        with_population(
            centres_df.drop(*POSITION_COLUMNS).join(unmonitored_df, "stcountyfp"),
            source,
        )
        .withColumn("blind_person_days", col("blind_days") * col("pop"))
        .join(
            nearest_site_df.selectExpr("stcountyfp", "distance_km nearest_site_km"),
            "stcountyfp",
            "left",
        )
        .withColumn("state_rank", rank().over(priority_window))
    )
