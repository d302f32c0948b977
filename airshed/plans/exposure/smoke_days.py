"""Smoke days: county days with high PM2.5 that follow the start of a large fire in the county.

Readings and fires are each aggregated to one row per county and day before they are joined.
Downstream tables are therefore bounded by the number of counties and dates, not the input size.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    isnotnull,
    when,
)

from airshed.functions.dates import explode_offsets
from airshed.functions.statistics import null_unless, round_for_comparison
from airshed.plans.counties.population import with_population
from airshed.plans.fires.cleanse import (
    read_county_fires,
    read_fire_reports,
    to_county_fires,
)
from airshed.plans.readings.county_days import COUNTY_DAY_KEY, pm25_county_day
from airshed.plans.readings.deliveries import PUBLICATION_CUTOFF, arrived_before
from airshed.plans.readings.measurements import read_measurements
from airshed.plans.readings.parameters import HIGH_PM25_THRESHOLD, PM25
from airshed.sources.output import Destination, Output
from airshed.sources.tables import Source

# PM2.5 differences within this tolerance are treated as floating-point error, not revisions.
RESTATEMENT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SmokeRule:
    """PM2.5 above `threshold` counts as smoke from a fire's start through `window_days` later."""

    threshold: float = HIGH_PM25_THRESHOLD
    window_days: int = 7

    def __post_init__(self) -> None:
        if self.window_days < 0:
            raise ValueError(
                f"window_days must not be negative, but is {self.window_days}"
            )


DEFAULT_SMOKE_RULE = SmokeRule()


def county_day_exposure(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    rule: SmokeRule = DEFAULT_SMOKE_RULE,
) -> DataFrame:
    """Write PM2.5, recent large fires and population per measured county day, partitioned by year."""
    exposure_days = build_exposure_days(spark, source, rule)
    return Output(spark, output).write_by_year(
        "county_day_exposure", exposure_days, "record_date"
    )


def exposure_restatement(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: dt.datetime = PUBLICATION_CUTOFF,
    rule: SmokeRule = DEFAULT_SMOKE_RULE,
) -> DataFrame:
    """Report how late-arriving readings and fire reports changed the smoke days as of `cutoff`.

    Each smoke day is classified as `added`, `removed`, `revised` or `unchanged`. The old and new
    values are computed in a single pass over each table.
    """
    daily_pm25 = (
        read_measurements(spark, source, "landed_at", parameters=PM25)
        .filter(col("date_local") < cutoff.date().isoformat())
        .groupBy(*COUNTY_DAY_KEY)
        .agg(
            round_for_comparison(
                avg(null_unless("value", arrived_before(cutoff)))
            ).alias("old_pm25"),
            round_for_comparison(avg("value")).alias("new_pm25"),
        )
    )
    reported_before_cutoff = arrived_before(cutoff, "reported_at")
    fire_starts = (
        to_county_fires(read_fire_reports(spark, source, "reported_at"), source)
        .groupBy("stcountyfp", "start_date")
        .agg(
            count_if(reported_before_cutoff).alias("old_fires"),
            count("*").alias("new_fires"),
        )
    )
    was_smoke, is_smoke = (
        (
            (col(f"{prefix}_pm25") > rule.threshold) & (col(f"{prefix}_fires") > 0)
        ).eqNullSafe(True)
        for prefix in ("old", "new")
    )
    pm25_changed = F.abs(col("new_pm25") - col("old_pm25")) > RESTATEMENT_TOLERANCE
    change_kind = (
        when(~was_smoke, "added")
        .when(~is_smoke, "removed")
        .when(pm25_changed | (col("old_fires") != col("new_fires")), "revised")
        .otherwise("unchanged")
    )
    return (
        daily_pm25.join(sum_over_window(fire_starts, rule.window_days), COUNTY_DAY_KEY)
        .filter(was_smoke | is_smoke)
        .select(
            *COUNTY_DAY_KEY,
            change_kind.alias("change_kind"),
            "old_pm25",
            "new_pm25",
            null_unless("old_fires", isnotnull("old_pm25")).alias("old_fires"),
            "new_fires",
        )
    )


def measured_days(spark: SparkSession, source: Source, rule: SmokeRule) -> DataFrame:
    """Return measured county days with `pm25`, `is_high`, recent `fires`, `acres` and `is_smoke`."""
    daily_pm25 = pm25_county_day(spark, source, threshold=rule.threshold)
    county_days = with_recent_fires(
        daily_pm25.select(*COUNTY_DAY_KEY, "pm25", "is_high"), source, rule.window_days
    )
    return county_days.withColumn("is_smoke", col("is_high") & (col("fires") > 0))


def build_exposure_days(
    spark: SparkSession, source: Source, rule: SmokeRule
) -> DataFrame:
    """Return `measured_days` with the county population added as `pop`."""
    return with_population(measured_days(spark, source, rule), source)


def with_recent_fires(
    county_days: DataFrame, source: Source, window_days: int
) -> DataFrame:
    """Add the count (`fires`) and total area (`acres`) of recent large fires to each county day."""
    fire_days = build_fire_days(county_days.sparkSession, source, window_days)
    return county_days.join(fire_days, COUNTY_DAY_KEY, "left").fillna(
        0, ["fires", "acres"]
    )


def build_fire_days(spark: SparkSession, source: Source, window_days: int) -> DataFrame:
    """Read all large fires and aggregate them to county days with `to_fire_days`."""
    return to_fire_days(read_county_fires(spark, source), window_days)


def to_fire_days(fires: DataFrame, window_days: int) -> DataFrame:
    """Return `fires` and `acres` totals for county days up to `window_days` after a fire's start."""
    fire_starts = fires.groupBy("stcountyfp", "start_date").agg(
        count("*").alias("fires"), F.sum("acres").alias("acres")
    )
    return sum_over_window(fire_starts, window_days)


def sum_over_window(fire_starts: DataFrame, window_days: int) -> DataFrame:
    """Sum each metric column per county day, over start dates up to `window_days` earlier."""
    metric_cols = fire_starts.drop("stcountyfp", "start_date").columns
    exploded = with_days_after_start(fire_starts, 0, window_days)
    return exploded.groupBy(*COUNTY_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )


def with_days_after_start(
    fire_starts: DataFrame, min_lag: int, max_lag: int
) -> DataFrame:
    """Explode rows by `lag_days` from `min_lag` to `max_lag`, inclusive.

    `record_date` is `start_date` plus the lag. Rows where it is null are dropped.
    """
    return (
        fire_starts.withColumn("lag_days", explode_offsets(min_lag, max_lag))
        .withColumn("record_date", date_add("start_date", "lag_days"))
        .dropna(subset=["record_date"])
    )


def with_candidate_start_dates(county_days: DataFrame, window_days: int) -> DataFrame:
    """Explode county days into one row per possible fire `start_date` in the lookback window."""
    exploded = county_days.withColumn("lag_days", explode_offsets(0, window_days))
    return exploded.withColumn("start_date", date_sub("record_date", "lag_days"))
