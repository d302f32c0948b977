"""Location history and location validation for monitoring sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, struct, unix_date, when

from airshed.functions.counties import county_code
from airshed.functions.geo import POSITION_COLUMNS
from airshed.functions.parsing import parse_iso_date
from airshed.operators.derived import filter_derived_not_null
from airshed.operators.runs import with_run_number
from airshed.plans.counties.shapes import with_geocoded_county
from airshed.plans.readings.measurements import (
    SITE_KEY,
    union_cadences,
    filter_valid_positions,
)
from airshed.plans.readings.parameters import DAILY
from airshed.sources.output import Destination, Output
from airshed.sources.tables import Source, read_table


def site_location_history(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Write an SCD Type 2 history of site positions, with a new version for every move.

    Each day's position comes from the reading with the latest `landed_at`. A version is valid from
    `valid_from` (inclusive) to `valid_to` (exclusive), which is null for the current version.
    """
    columns = (*SITE_KEY, *POSITION_COLUMNS, "date_local", "landed_at")
    readings_df = read_table(spark, source, DAILY.table, *columns).dropna(
        subset=list(SITE_KEY)
    )
    dated_df = filter_derived_not_null(
        readings_df.withColumn("record_date", parse_iso_date("date_local")),
        "record_date",
    )
    site_days_df = (
        filter_valid_positions(dated_df)
        .groupBy(*SITE_KEY, "record_date")
        .agg(F.max(struct("landed_at", *POSITION_COLUMNS)).alias("latest"))
        .select(*SITE_KEY, "record_date", "latest.*")
    )
    position_runs_df = with_run_number(
        site_days_df,
        SITE_KEY,
        unix_date("record_date"),
        max_step=None,
        constant=POSITION_COLUMNS,
    )
    versions_df = position_runs_df.groupBy(*SITE_KEY, "run", *POSITION_COLUMNS).agg(
        F.min("record_date").alias("valid_from"), count("*").alias("days_seen")
    )
    history_df = versions_df.select(
        *SITE_KEY,
        col("run").cast("int").alias("version"),
        *POSITION_COLUMNS,
        "valid_from",
        lead("valid_from")
        .over(Window.partitionBy(*SITE_KEY).orderBy("run"))
        .alias("valid_to"),
        "days_seen",
    )
    return Output(spark, output).write("site_history", history_df)


def site_location_check(spark: SparkSession, source: Source) -> DataFrame:
    """Validate that each reported site position lies in the county its readings are assigned to.

    The `verdict` is `no_position`, `outside` (not in any county), `ok` or `other_county`.
    """
    columns = (*SITE_KEY, *POSITION_COLUMNS)
    positions_df = (
        union_cadences(
            lambda cadence: read_table(spark, source, cadence.table, *columns)
        )
        .dropna(subset=list(SITE_KEY))
        .groupBy(*columns)
        .agg(count("*").alias("row_count"))
    )
    geocoded_fips = col("located.stcountyfp")
    verdict = (
        when(~col("has_position"), "no_position")
        .when(geocoded_fips.isNull(), "outside")
        .when(geocoded_fips == county_code(), "ok")
        .otherwise("other_county")
    )
    return with_geocoded_county(
        positions_df, read_table(spark, source, "county_shapes")
    ).select(
        *positions_df.columns,
        geocoded_fips.alias("located_stcountyfp"),
        verdict.alias("verdict"),
    )
