"""Air quality impact of individual fires.

Fires with the same county and start date match the same readings, so the jobs work at that
grain. Those with per-fire output join the aggregates back to the fires at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, try_divide, year

from airshed.functions.statistics import null_unless, total
from airshed.operators.joins import join_aggregates
from airshed.operators.order_statistics import with_descending_rank
from airshed.plans.counties.population import with_population
from airshed.plans.exposure.distribution import compute_pm25_distribution
from airshed.plans.exposure.smoke_days import (
    DEFAULT_SMOKE_RULE,
    SmokeRule,
    to_fire_days,
    with_days_after_start,
    with_candidate_start_dates,
)
from airshed.plans.fires.cleanse import read_county_fires
from airshed.plans.readings.county_days import COUNTY_DAY_KEY, pm25_county_day
from airshed.plans.readings.parameters import HIGH_PM25_THRESHOLD
from airshed.sources.scratch import materialize
from airshed.sources.tables import Source

FIRE_START_KEY = ["stcountyfp", "start_date"]


def fire_exposure_ranking(
    spark: SparkSession, source: Source, *, rule: SmokeRule = DEFAULT_SMOKE_RULE
) -> DataFrame:
    """Allocate each smoke day's population to its fires, and rank fires per year by person-days.

    Allocation is proportional to acreage, or equal if none of the day's fires has a known size.
    """
    fires = read_county_fires(spark, source).select(
        "fod_id", *FIRE_START_KEY, "acres", "stat_cause_descr"
    )
    fires = materialize(fires, "fires")
    smoke_days = (
        pm25_county_day(spark, source, threshold=rule.threshold)
        .filter("is_high")
        .join(to_fire_days(fires, rule.window_days), COUNTY_DAY_KEY)
    )
    exposure_by_start = (
        with_candidate_start_dates(
            with_population(smoke_days, source), rule.window_days
        )
        .groupBy(*FIRE_START_KEY)
        .agg(
            count("*").alias("days"),
            F.max("pm25").alias("peak"),
            total(try_divide("pop", "acres")).alias("per_acre"),
            total(col("pop") / col("fires"), col("acres") == 0).alias("per_fire"),
        )
    )
    exposure_by_fire = (
        join_aggregates(fires, exposure_by_start, FIRE_START_KEY)
        .groupBy(
            "fod_id",
            year("start_date").alias("start_year"),
            col("stat_cause_descr").alias("cause"),
        )
        .agg(
            F.sum("days").alias("smoke_days"),
            F.max("peak").alias("peak_pm25"),
            F.sum(col("acres") * col("per_acre") + col("per_fire")).alias(
                "person_days"
            ),
        )
    )
    return with_descending_rank(
        materialize(exposure_by_fire, "shares"),
        ["start_year"],
        F.round("person_days", 3),
        "year_rank",
    )


def fire_before_after_pm25(
    spark: SparkSession,
    source: Source,
    *,
    window_days: int = DEFAULT_SMOKE_RULE.window_days,
) -> DataFrame:
    """Compare county PM2.5 before and after each large fire. The start date counts as after."""
    fires = materialize(
        read_county_fires(spark, source).select("fod_id", *FIRE_START_KEY), "fires"
    )
    lag = col("lag_days")
    before_pm25 = null_unless("pm25", lag < 0)
    after_pm25 = null_unless("pm25", lag >= 0)
    earliest_peak = F.max(
        null_unless(struct("pm25", (-lag).alias("earliness")), after_pm25.isNotNull())
    )
    stats_by_start = (
        with_days_after_start(
            fires.select(*FIRE_START_KEY).distinct(), -window_days, window_days
        )
        .join(pm25_county_day(spark, source), COUNTY_DAY_KEY, "left")
        .groupBy(*FIRE_START_KEY)
        .agg(
            count(before_pm25).alias("before_days"),
            count(after_pm25).alias("after_days"),
            avg(before_pm25).alias("before_pm25"),
            avg(after_pm25).alias("after_pm25"),
            earliest_peak["pm25"].alias("peak_pm25"),
            (-earliest_peak["earliness"]).alias("peak_lag"),
        )
    )
    return join_aggregates(fires, stats_by_start, FIRE_START_KEY).select(
        "fod_id", *stats_by_start.columns
    )


def fire_lag_response(
    spark: SparkSession,
    source: Source,
    *,
    days_before: int = 7,
    days_after: int = 14,
    threshold: float = HIGH_PM25_THRESHOLD,
) -> DataFrame:
    """Summarize county PM2.5 by fire size class and lag in days from the fire's start.

    Use this to choose how many days after a fire the smoke attribution window should cover.
    """
    fire_starts = (
        read_county_fires(spark, source)
        .select("fire_size_class", *FIRE_START_KEY)
        .distinct()
    )
    lagged_pm25 = with_days_after_start(fire_starts, -days_before, days_after).join(
        pm25_county_day(spark, source), COUNTY_DAY_KEY
    )
    return compute_pm25_distribution(
        lagged_pm25, ["fire_size_class", "lag_days"], "pairs", threshold
    )
