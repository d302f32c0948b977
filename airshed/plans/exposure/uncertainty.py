"""Uncertainty of the exposure estimate: sensitivity analysis and monitoring coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    year,
)

from airshed.functions.counties import extract_state_code
from airshed.functions.statistics import null_unless, total
from airshed.plans.counties.population import with_population
from airshed.plans.exposure.smoke_days import (
    DEFAULT_SMOKE_RULE,
    build_fire_days,
    with_days_after_start,
)
from airshed.plans.fires.cleanse import read_county_fires
from airshed.plans.fires.typed import is_above_size_class
from airshed.plans.readings.county_days import COUNTY_DAY_KEY, pm25_county_day
from airshed.sources.tables import Source

# Maps each set of large fires being compared to the size class its fires must exceed.
SIZE_CLASS_THRESHOLDS = {"above_c": "C", "above_f": "F"}


def exposure_sensitivity(
    spark: SparkSession,
    source: Source,
    *,
    thresholds: tuple[int, ...] = (12, 35, 55, 150),
    windows: tuple[int, ...] = (1, 3, 7, 14),
) -> DataFrame:
    """Estimate yearly exposure for each combination of PM2.5 threshold, window and fire set.

    All scenarios share one join, which adds the days since the latest fire to each county day.
    """
    fire_starts = (
        read_county_fires(spark, source)
        .groupBy("stcountyfp", "start_date")
        .agg(
            *(
                bool_or(is_above_size_class(size)).alias(name)
                for name, size in SIZE_CLASS_THRESHOLDS.items()
            )
        )
    )
    days_since_fire = (
        with_days_after_start(fire_starts, 0, max(windows))
        .groupBy(*COUNTY_DAY_KEY)
        .agg(
            *(
                F.min(null_unless("lag_days", name)).alias(name)
                for name in SIZE_CLASS_THRESHOLDS
            )
        )
    )
    scenario_keys = ("year", "threshold", "window_days", "fire_set")
    county_years = (
        pm25_county_day(spark, source)
        .join(days_since_fire, COUNTY_DAY_KEY, "left")
        .withColumn("year", year("record_date"))
        .withColumn("threshold", explode(lit(sorted(set(thresholds)))))
        .groupBy("stcountyfp", "year", "threshold", *SIZE_CLASS_THRESHOLDS)
        .agg(count_if(col("pm25") > col("threshold")).alias("days"))
        .unpivot(
            ["stcountyfp", "year", "threshold", "days"],
            list(SIZE_CLASS_THRESHOLDS),
            "fire_set",
            "lag",
        )
        .withColumn("window_days", explode(lit(sorted(set(windows)))))
        .groupBy("stcountyfp", *scenario_keys)
        .agg(total("days", col("lag") <= col("window_days")).alias("days"))
    )
    return (
        with_population(county_years, source)
        .groupBy(*scenario_keys)
        .agg(
            F.sum("days").alias("smoke_days"),
            total("pop", col("days") > 0).alias("exposed_pop"),
            F.sum(col("pop") * col("days")).alias("person_days"),
        )
    )


def unmonitored_population(
    spark: SparkSession,
    source: Source,
    *,
    window_days: int = DEFAULT_SMOKE_RULE.window_days,
) -> DataFrame:
    """Count, per state and year, the people whose county had large fires but no PM2.5 readings.

    `blind_days` counts post-fire county days without a reading. `blind_counties` and `blind_pop`
    cover counties with no reading on any post-fire day of the year.
    """
    is_unmonitored = col("blind") == col("days")
    return (
        with_population(count_unmonitored_days(spark, source, window_days), source)
        .groupBy(extract_state_code("stcountyfp").alias("state_code"), "year")
        .agg(
            F.sum("days").alias("fire_days"),
            F.sum("blind").alias("blind_days"),
            F.sum(col("blind") * col("pop")).alias("blind_person_days"),
            count_if(is_unmonitored).alias("blind_counties"),
            total("pop", is_unmonitored).alias("blind_pop"),
        )
    )


def count_unmonitored_days(
    spark: SparkSession, source: Source, window_days: int
) -> DataFrame:
    """Count the `days` after a large fire and those without PM2.5 (`blind`), per county and year."""
    return (
        build_fire_days(spark, source, window_days)
        .join(pm25_county_day(spark, source), COUNTY_DAY_KEY, "left")
        .groupBy("stcountyfp", year("record_date").alias("year"))
        .agg(count("*").alias("days"), count_if(isnull("rec_count")).alias("blind"))
    )
