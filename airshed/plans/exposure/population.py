"""Population exposed to smoke, aggregated by year, state, county and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    rank,
    trunc,
    try_divide,
    when,
    year,
)

from airshed.functions.counties import extract_state_code
from airshed.functions.statistics import null_unless, total
from airshed.operators.joins import broadcast_if_small
from airshed.plans.counties.population import with_population
from airshed.plans.counties.shapes import compute_county_centres
from airshed.plans.exposure.smoke_days import (
    DEFAULT_SMOKE_RULE,
    SmokeRule,
    build_exposure_days,
    measured_days,
)
from airshed.plans.readings.county_days import pm25_county_day
from airshed.sources.output import Destination, Output
from airshed.sources.scratch import materialize
from airshed.sources.tables import Source, read_table

# PM2.5 range per severity level in ug/m3: lower bound exclusive, upper bound inclusive.
SEVERITY_RANGES = {
    "good": (float("-inf"), 12.0),
    "moderate": (12.0, 35.0),
    "high": (35.0, 150.0),
    "severe": (150.0, float("inf")),
}
DAYS_PER_WEEK = 7


def exposed_population_national(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    rule: SmokeRule = DEFAULT_SMOKE_RULE,
) -> DataFrame:
    """Estimate the population exposed to wildfire-related high PM2.5 per year.

    `exposed_pop` counts a county's residents once, and `person_days` once per smoke day. For
    comparison, `monitored_pop` covers counties with any reading and `high_pop` those with any
    high-PM2.5 day.
    """
    yearly_exposure = (
        _aggregate_county_years(spark, source, rule)
        .groupBy("year")
        .agg(
            total("pop").alias("monitored_pop"),
            total("pop", col("high_days") > 0).alias("high_pop"),
            *_build_exposure_aggregations(),
        )
    )
    return Output(spark, output).write("exposed_population_national", yearly_exposure)


def exposed_population_by_state(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    rule: SmokeRule = DEFAULT_SMOKE_RULE,
) -> DataFrame:
    """Estimate each state's exposed population per year, with its exposed share and rank."""
    state_code = extract_state_code("stcountyfp").alias("state_code")
    county_population = read_table(spark, source, "county_population")
    state_population = county_population.groupBy(state_code).agg(
        F.sum("pop").alias("state_pop")
    )
    rank_window = Window.partitionBy("year").orderBy(desc("exposed_pop"))
    state_exposure = (
        _aggregate_county_years(spark, source, rule)
        .groupBy(state_code, "year")
        .agg(*_build_exposure_aggregations())
        .join(broadcast_if_small(state_population), "state_code", "left")
        .fillna(0, ["state_pop"])
        .withColumn("exposed_share", try_divide("exposed_pop", "state_pop"))
        .withColumn("year_rank", rank().over(rank_window))
    )
    return Output(spark, output).write("exposed_population_by_state", state_exposure)


def county_exposure_map(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    rule: SmokeRule = DEFAULT_SMOKE_RULE,
) -> DataFrame:
    """Write each county's yearly exposure and centre coordinates, for use in maps.

    `status` is one of `unmonitored`, `exposed` or `not_exposed`.
    """
    county_years = materialize(
        _aggregate_county_years(spark, source, rule).drop("pop"), "county-years"
    )
    years = county_years.agg(collect_set("year")).scalar()
    counties = with_population(
        compute_county_centres(read_table(spark, source, "county_shapes")), source
    )
    status = (
        when(col("measured_days") == 0, "unmonitored")
        .when(col("smoke_days") > 0, "exposed")
        .otherwise("not_exposed")
    )
    exposure_map = (
        counties.withColumn("years", years)
        .withColumn("year", explode("years"))
        .join(county_years, ["stcountyfp", "year"], "left")
        .fillna(0, ["measured_days", "smoke_days"])
        .select(
            "stcountyfp",
            "year",
            *counties.drop("stcountyfp").columns,
            "measured_days",
            "smoke_days",
            (col("smoke_days") * col("pop")).alias("person_days"),
            "peak_smoke_pm25",
            status.alias("status"),
        )
    )
    return Output(spark, output).write("county_exposure_map", exposure_map, ["year"])


def exposed_population_daily(
    spark: SparkSession, source: Source, *, rule: SmokeRule = DEFAULT_SMOKE_RULE
) -> DataFrame:
    """Compute the daily, rolling 7-day and year-to-date exposed population.

    Plain sums replace windowed distinct aggregations over counties. Each smoke day is carried
    forward until the county's next one, spanning at most a week, and a county enters the
    year-to-date total only on its first smoke day of the year.
    """
    county_window = Window.partitionBy("stcountyfp", "is_smoke").orderBy("record_date")
    days_until_next = datediff(lead("record_date").over(county_window), "record_date")
    span_days = when(
        col("is_smoke"), least(days_until_next, lit(DAYS_PER_WEEK))
    ).otherwise(1)
    previous_row_year = year(lag("record_date").over(county_window))
    is_original_date = col("offset") == 0
    is_smoke_day = col("is_smoke") & is_original_date
    daily_exposure = (
        build_exposure_days(spark, source, rule)
        .withColumns(
            {
                "span": span_days,
                "is_first": ~previous_row_year.eqNullSafe(year("record_date")),
            }
        )
        .withColumn("offset", expr("explode(sequence(0, span - 1))"))
        .groupBy(date_add("record_date", "offset").alias("record_date"))
        .agg(
            F.sum(null_unless("pop", is_original_date)).alias("monitored_pop"),
            count_if(is_smoke_day).alias("exposed_counties"),
            total("pop", is_smoke_day).alias("exposed_pop"),
            total("pop", "is_smoke").alias("week_exposed_pop"),
            total("pop", is_smoke_day & col("is_first")).alias("newly_exposed_pop"),
        )
        .filter("monitored_pop is not null")
    )
    year_to_date_window = Window.partitionBy(year("record_date")).orderBy("record_date")
    year_exposed_pop = F.sum("newly_exposed_pop").over(year_to_date_window)
    return daily_exposure.withColumn("year_exposed_pop", year_exposed_pop).drop(
        "newly_exposed_pop"
    )


def population_weighted_pm25(spark: SparkSession, source: Source) -> DataFrame:
    """Compute population-weighted mean PM2.5 and person-days by severity, per state and month."""
    pm25 = col("pm25")
    return (
        with_population(pm25_county_day(spark, source), source)
        .filter("pop > 0")
        .groupBy(
            extract_state_code("stcountyfp").alias("state_code"),
            trunc("record_date", "month").alias("month_start"),
        )
        .agg(
            F.sum("pop").alias("person_days"),
            (F.sum(pm25 * col("pop")) / F.sum("pop")).alias("weighted_pm25"),
            *(
                total("pop", (pm25 > lower) & (pm25 <= upper)).alias(
                    f"{name}_person_days"
                )
                for name, (lower, upper) in SEVERITY_RANGES.items()
            ),
        )
    )


def _aggregate_county_years(
    spark: SparkSession, source: Source, rule: SmokeRule
) -> DataFrame:
    county_years = (
        measured_days(spark, source, rule)
        .groupBy("stcountyfp", year("record_date").alias("year"))
        .agg(
            count("*").alias("measured_days"),
            count_if("is_high").alias("high_days"),
            count_if("is_smoke").alias("smoke_days"),
            F.max(null_unless("pm25", "is_smoke")).alias("peak_smoke_pm25"),
        )
    )
    return with_population(county_years, source)


def _build_exposure_aggregations() -> list[Column]:
    is_exposed = col("smoke_days") > 0
    return [
        count_if(is_exposed).alias("exposed_counties"),
        total("pop", is_exposed).alias("exposed_pop"),
        total(col("pop") * col("smoke_days")).alias("person_days"),
    ]
