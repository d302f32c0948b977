"""End-to-end pipeline from the publisher's archives and raw fire reports to exposure estimates."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, year

from airshed.functions.counties import MISSING_CODE, extract_state_code
from airshed.functions.parsing import parse_iso_date
from airshed.functions.statistics import digest, total
from airshed.plans.counties.population import with_population
from airshed.plans.exposure.smoke_days import (
    DEFAULT_SMOKE_RULE,
    SmokeRule,
    with_recent_fires,
)
from airshed.plans.fires.cleanse import (
    read_fire_reports,
    to_cleansed_fires,
    with_county_key,
)
from airshed.plans.fires.typed import is_above_size_class
from airshed.plans.landing.folder_rollup import (
    catalog_to_county_day,
    get_yearly_dataset,
)
from airshed.plans.readings.county_days import COUNTY_DAY_KEY
from airshed.plans.readings.parameters import PM25
from airshed.sources.datasets import publish_unpartitioned
from airshed.sources.output import Destination, Output
from airshed.sources.tables import Source, read_table
from airshed.threads import run_concurrently

# The rollups parse 32-bit floats. Round so that precision error cannot push a day over the threshold.
PM25_DECIMALS = 4


def catalog_to_exposure(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    target: str | None = None,
    rule: SmokeRule = DEFAULT_SMOKE_RULE,
) -> DataFrame:
    """Publish county days and cleansed fires, then derive exposure by year and state from them.

    `level` is `national` or `state`. Exposure is published only after both upstream datasets are
    complete. Stages with unchanged inputs are skipped, so the job is safe to restart or schedule.
    """
    run_output = Output(spark, output)
    lookup_dfs = (
        read_table(spark, source, name) for name in ("zip_counties", "county_shapes")
    )
    reports_df = read_fire_reports(spark, source).filter(is_above_size_class())
    fire_version = _fingerprint_inputs(reports_df, *lookup_dfs)
    cleansed_df = to_cleansed_fires(with_county_key(reports_df, source), source)
    county_days, fires_df = run_concurrently(
        spark,
        lambda: catalog_to_county_day(spark, source, run_output.folder, target=target),
        lambda: publish_unpartitioned(
            run_output, "fire_cleansed", cleansed_df, fire_version
        ),
    )

    population_df = read_table(spark, source, "county_population")
    input_tables = {"fire_cleansed": fires_df, "county_population": population_df}
    version = _fingerprint_inputs(
        get_yearly_dataset(run_output).versions(), fire_version, population_df, rule
    )
    return publish_unpartitioned(
        run_output, "exposure", _exposure(county_days, input_tables, rule), version
    )


def _fingerprint_inputs(*inputs: object) -> str:
    """Return a hash that changes when any DataFrame's rows or any other input value changes."""
    values = [
        (
            item.agg(digest(*item.columns)).first()[0]
            if isinstance(item, DataFrame)
            else item
        )
        for item in inputs
    ]
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def _exposure(
    county_days: DataFrame, input_tables: Source, rule: SmokeRule
) -> DataFrame:
    is_valid = ~col("stcountyfp").contains(MISSING_CODE) & (F.abs("mean") < math.inf)
    pm25 = F.round(
        F.sum(col("mean") * col("rec_count")) / F.sum("rec_count"), PM25_DECIMALS
    )
    daily_pm25_df = (
        county_days.filter(col("pcode").isin(*PM25) & is_valid)
        .withColumn("record_date", parse_iso_date("record_date"))
        .filter("record_date is not null")
        .groupBy(*COUNTY_DAY_KEY)
        .agg(pm25.alias("pm25"))
    )
    is_smoke = (col("pm25") > rule.threshold) & (col("fires") > 0)
    county_years_df = (
        with_recent_fires(daily_pm25_df, input_tables, rule.window_days)
        .groupBy("stcountyfp", year("record_date").alias("year"))
        .agg(count("*").alias("measured_days"), count_if(is_smoke).alias("smoke_days"))
        .withColumn("state_code", extract_state_code("stcountyfp"))
    )
    exposure_df = (
        with_population(county_years_df, input_tables)
        .groupingSets([["year"], ["state_code", "year"]], "state_code", "year")
        .agg(
            F.sum("measured_days").alias("measured_days"),
            F.sum("smoke_days").alias("smoke_days"),
            total("pop", col("smoke_days") > 0).alias("exposed_pop"),
            total(col("pop") * col("smoke_days")).alias("person_days"),
        )
    )
    return exposure_df.selectExpr(
        "if(state_code is null, 'national', 'state') as level", "*"
    )
