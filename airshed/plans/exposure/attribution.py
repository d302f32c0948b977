"""Validates the smoke rule against the event flags reported by monitor operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, bool_or, col, count_if, try_divide, when, year

from airshed.functions.counties import extract_state_code
from airshed.functions.statistics import round_for_comparison, total
from airshed.plans.counties.population import with_population
from airshed.plans.exposure.smoke_days import (
    DEFAULT_SMOKE_RULE,
    SmokeRule,
    with_recent_fires,
)
from airshed.plans.readings.county_days import COUNTY_DAY_KEY
from airshed.plans.readings.measurements import read_measurements
from airshed.plans.readings.parameters import PM25
from airshed.sources.tables import Source


def smoke_attribution_check(
    spark: SparkSession, source: Source, *, rule: SmokeRule = DEFAULT_SMOKE_RULE
) -> DataFrame:
    """Compare the smoke rule with operators' event flags on high-PM2.5 days, per state and year.

    A day is flagged if any of its readings is. Flagged days are `confirmed` (true positives) or
    `missed` (false negatives), and unflagged days that the rule attributes to a fire are `doubtful`
    (false positives). Person-days quantify the exposure on which the rule and the flags disagree.
    """
    event_type = col("event_type")
    event_flag = when(event_type.isin("Included", "Excluded"), True).when(
        event_type == "None", False
    )
    high_days_df = (
        read_measurements(spark, source, "event_type", parameters=PM25)
        .groupBy(*COUNTY_DAY_KEY)
        .agg(
            round_for_comparison(avg("value")).alias("pm25"),
            bool_or(event_flag).alias("is_flagged"),
        )
        .filter(col("pm25") > rule.threshold)
    )
    is_flagged = col("is_flagged")
    is_smoke = col("fires") > 0
    is_missed = is_flagged & ~is_smoke
    is_doubtful = ~is_flagged & is_smoke
    confirmed_count = count_if(is_flagged & is_smoke)
    state_code = extract_state_code("stcountyfp").alias("state_code")
    return (
        with_population(
            with_recent_fires(high_days_df, source, rule.window_days), source
        )
        .groupBy(state_code, year("record_date").alias("year"))
        .agg(
            confirmed_count.alias("confirmed_days"),
            count_if(is_missed).alias("missed_days"),
            count_if(is_doubtful).alias("doubtful_days"),
            count_if(~is_flagged & ~is_smoke).alias("other_days"),
            count_if(is_flagged.isNull()).alias("unlabelled_days"),
            try_divide(confirmed_count, confirmed_count + count_if(is_doubtful)).alias(
                "rule_precision"
            ),
            try_divide(confirmed_count, confirmed_count + count_if(is_missed)).alias(
                "rule_recall"
            ),
            total("pop", is_missed).alias("missed_person_days"),
            total("pop", is_doubtful).alias("doubtful_person_days"),
        )
    )
