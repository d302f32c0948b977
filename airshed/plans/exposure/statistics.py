"""County-level smoke statistics: excess PM2.5, episodes, annual levels and co-pollutants.

Medians and percentiles are computed over one county's daily values, so group sizes are bounded
by the number of dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    percentile,
    quarter,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from airshed.functions.statistics import (
    null_unless,
    sorted_percentile,
    round_for_comparison,
)
from airshed.operators.runs import with_run_number
from airshed.plans.exposure.smoke_days import (
    DEFAULT_SMOKE_RULE,
    SmokeRule,
    build_exposure_days,
    measured_days,
)
from airshed.plans.readings.county_days import COUNTY_DAY_KEY
from airshed.plans.readings.measurements import read_measurements
from airshed.plans.readings.parameters import PM25, WIND_DIRECTION
from airshed.sources.tables import Source

MIN_BASELINE_DAYS = 5


def smoke_excess_pm25(
    spark: SparkSession,
    source: Source,
    *,
    min_baseline_days: int = MIN_BASELINE_DAYS,
    rule: SmokeRule = DEFAULT_SMOKE_RULE,
) -> DataFrame:
    """Estimate excess PM2.5 and the resulting population dose for each post-fire county day.

    The baseline is the county's median on fire-free days in the same quarter, across all years.
    """
    return compute_excess_days(spark, source, min_baseline_days, rule).select(
        *COUNTY_DAY_KEY,
        "pm25",
        "baseline_days",
        "baseline_pm25",
        "excess_pm25",
        (col("excess_pm25") * col("pop")).alias("excess_dose"),
    )


def compute_excess_days(
    spark: SparkSession, source: Source, min_baseline_days: int, rule: SmokeRule
) -> DataFrame:
    """Return post-fire exposure days with their baseline and `excess_pm25`, floored at zero."""
    quarter_window = Window.partitionBy("stcountyfp", quarter("record_date"))
    fire_free_pm25 = null_unless("pm25", col("fires") == 0)
    baseline_days = count(fire_free_pm25).over(quarter_window)
    baseline = null_unless(
        percentile(fire_free_pm25, 0.5).over(quarter_window),
        baseline_days >= min_baseline_days,
    )
    difference = round_for_comparison(col("pm25") - col("baseline_pm25"))
    return (
        build_exposure_days(spark, source, rule)
        .withColumns({"baseline_days": baseline_days, "baseline_pm25": baseline})
        .filter("fires > 0")
        .withColumn("excess_pm25", when(difference < 0, 0.0).otherwise(difference))
    )


def smoke_episodes(
    spark: SparkSession, source: Source, *, rule: SmokeRule = DEFAULT_SMOKE_RULE
) -> DataFrame:
    """Find each county's runs of consecutive high-PM2.5 days that include a smoke day."""
    high_days = build_exposure_days(spark, source, rule).filter("is_high")
    earliest_peak = F.min(struct((-col("pm25")).alias("less_pm25"), "record_date"))
    return (
        with_run_number(high_days, ["stcountyfp"], unix_date("record_date"))
        .groupBy("stcountyfp", "run")
        .agg(
            F.min("record_date").alias("first_date"),
            F.max("record_date").alias("last_date"),
            count("*").alias("high_days"),
            count_if("is_smoke").alias("smoke_days"),
            avg("pm25").alias("mean_pm25"),
            F.max("pm25").alias("peak_pm25"),
            earliest_peak["record_date"].alias("peak_date"),
            F.sum("pop").alias("person_days"),
        )
        .filter("smoke_days > 0")
        .drop("run")
    )


def pm25_annual_statistics(
    spark: SparkSession, source: Source, *, rule: SmokeRule = DEFAULT_SMOKE_RULE
) -> DataFrame:
    """Compute each county's annual mean and 98th percentile PM2.5, with and without smoke days.

    `p98_three_year` is the three-year average used to assess compliance with the daily standard.
    It is null unless all three years have data.
    """
    smoke_free_pm25 = null_unless("pm25", ~col("is_smoke"))
    p98, p98_without_smoke = (
        sorted_percentile(sort_array(collect_list(column)), 98)
        for column in ("pm25", smoke_free_pm25)
    )
    county_years = (
        measured_days(spark, source, rule)
        .groupBy("stcountyfp", year("record_date").alias("year"))
        .agg(
            count("*").alias("measured_days"),
            count_if("is_high").alias("high_days"),
            count_if("is_smoke").alias("smoke_days"),
            avg("pm25").alias("mean_pm25"),
            p98.alias("p98_pm25"),
            avg(smoke_free_pm25).alias("mean_without_smoke"),
            p98_without_smoke.alias("p98_without_smoke"),
        )
    )
    three_year_window = (
        Window.partitionBy("stcountyfp").orderBy("year").rangeBetween(-2, 0)
    )
    p98_three_year = null_unless(
        avg("p98_pm25").over(three_year_window), count("*").over(three_year_window) == 3
    )
    return county_years.withColumn("p98_three_year", p98_three_year)


def copollutant_smoke_contrast(
    spark: SparkSession, source: Source, *, rule: SmokeRule = DEFAULT_SMOKE_RULE
) -> DataFrame:
    """Compare mean levels of other parameters on smoke, other high, fire-only and clear days.

    Wind direction is excluded because an arithmetic mean of angles is not meaningful.
    """
    day_kind = (
        when(col("is_smoke"), "smoke")
        .when(col("is_high"), "other_high")
        .when(col("fires") > 0, "fire_only")
        .otherwise("clear")
    )
    classified_days = measured_days(spark, source, rule).select(
        *COUNTY_DAY_KEY, day_kind.alias("day_kind")
    )
    mean_levels = (
        read_measurements(spark, source)
        .filter(~col("parameter_code").isin(*PM25, WIND_DIRECTION))
        .groupBy(*COUNTY_DAY_KEY, "parameter_code")
        .agg(avg("value").alias("level"))
        .join(classified_days, COUNTY_DAY_KEY)
        .groupBy("parameter_code", "day_kind")
        .agg(count("*").alias("county_days"), avg("level").alias("mean_level"))
    )
    clear_level = F.max(null_unless("mean_level", col("day_kind") == "clear"))
    ratio = try_divide(
        "mean_level", clear_level.over(Window.partitionBy("parameter_code"))
    )
    return mean_levels.withColumn("ratio_to_clear", ratio)
