"""Build the cleansed table of large fires with start dates and county codes, and report rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from airshed.functions.counties import NOT_AVAILABLE, NOT_LOCATED, two_word_key
from airshed.functions.parsing import parse_iso_date
from airshed.functions.statistics import total
from airshed.operators.derived import with_pushdown_barrier
from airshed.operators.joins import broadcast_if_small
from airshed.plans.counties.lookup import (
    COUNTY_NAME_KEY,
    read_county_codes,
    read_county_lookup,
)
from airshed.plans.counties.shapes import with_geocoded_county
from airshed.plans.fires.locations import get_geocoded_county_name
from airshed.plans.fires.typed import (
    LARGEST_SMALL_CLASS,
    REPORT_COLUMNS,
    is_above_size_class,
    parse_acres_or_zero,
    parse_start_date,
)
from airshed.sources.output import Destination, Output
from airshed.sources.scratch import materialize
from airshed.sources.tables import Source, has_explicit_table, read_table

INPUT_COLUMNS = (*REPORT_COLUMNS, "fips_name")


def fire_cleanse(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    above_class: str = LARGEST_SMALL_CLASS,
) -> DataFrame:
    """Filter to large fires, parse start dates, geocode missing counties, and add county codes.

    Fires are joined to the county lookup on state and two-word name key, so a fire can be
    duplicated or dropped; `fire_cleanse_rejects` lists those. All output columns are strings.
    """
    run = Output(spark, output)
    run.require_new("fire_cleansed")
    large_fires_df = read_fire_reports(spark, source).filter(
        is_above_size_class(above_class)
    )
    keyed_df = materialize(with_county_key(large_fires_df, source), "fires")
    cleansed_df = run.write("fire_cleansed", to_cleansed_fires(keyed_df, source))
    run.audit("cleanse_log", keyed_df.agg(*_build_county_count_aggregations(lit(True))))
    return cleansed_df


def fire_cleanse_audit(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Count fires at each cleansing stage in a single pass and append the counts to an audit log."""
    run = Output(spark, output)
    counts_df = _read_reports_with_match_counts(spark, source).agg(
        count("*").alias("all_fires"),
        *_build_county_count_aggregations(is_above_size_class()),
        count_if(col("matches") > 0).alias("matched_fires"),
        total("matches").alias("output_rows"),
    )
    return run.audit("cleanse_audit", counts_df)


def fire_cleanse_rejects(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Write the fires that cleansing duplicates or drops, excluding those known to be small."""
    lookup_df = read_county_lookup(spark, source)
    states_df = lookup_df.select("state", lit(True).alias("is_known_state")).distinct()
    is_name_missing = isnull("fips_name")
    county_name = col("county_name")
    reason = (
        when(col("matches") > 1, "ambiguous")
        .when(isnull("fire_size_class"), "no_class")
        .when(is_name_missing & (county_name == NOT_AVAILABLE), "no_coordinates")
        .when(is_name_missing & (county_name == NOT_LOCATED), "outside_counties")
        .when(isnull("is_known_state"), "unknown_state")
        .otherwise("unknown_county")
    )
    rejects_df = (
        _read_reports_with_match_counts(spark, source)
        .filter(
            (isnull("fire_size_class") | is_above_size_class()) & (col("matches") != 1)
        )
        .join(broadcast_if_small(states_df), "state", "left")
        .select("fod_id", "state", "fips_name", "matches", reason.alias("reason"))
    )
    return Output(spark, output).write("fire_rejects", rejects_df)


def read_fire_reports(
    spark: SparkSession, source: Source, *extra_columns: str
) -> DataFrame:
    """Read the fire reports with the columns required for cleansing, plus `extra_columns`."""
    return read_table(spark, source, "wildfires", *INPUT_COLUMNS, *extra_columns)


def with_county_key(
    reports_df: DataFrame, source: Source, where: Column | None = None
) -> DataFrame:
    """Add `county_name` (reported, or geocoded as a fallback) and its join key, `county_key`.

    The key is null, and so never matches, for reports that have neither a county name nor
    coordinates, and for rows that do not satisfy `where`.
    """
    row_filter = lit(True) if where is None else where
    is_name_missing = isnull("fips_name")
    shapes_df = read_table(reports_df.sparkSession, source, "county_shapes")
    has_name = ~is_name_missing | (col("county_name") != NOT_AVAILABLE)
    keyed_df = (
        with_geocoded_county(reports_df, shapes_df, where=row_filter & is_name_missing)
        .withColumn("county_name", coalesce("fips_name", get_geocoded_county_name()))
        .withColumn(
            "county_key", when(row_filter & has_name, two_word_key("county_name"))
        )
        .drop("located", "has_position")
    )
    return with_pushdown_barrier(keyed_df, "county_key")


def to_cleansed_fires(keyed_df: DataFrame, source: Source) -> DataFrame:
    """Join reports that have a `county_key` to the county lookup and select the cleansed schema."""
    lookup_df = broadcast_if_small(read_county_lookup(keyed_df.sparkSession, source))
    return keyed_df.join(lookup_df, COUNTY_NAME_KEY).select(
        col("fod_id").cast("string"),
        "fire_name",
        "fire_year",
        "discovery_doy",
        coalesce(parse_start_date().cast("string"), lit(NOT_AVAILABLE)).alias(
            "start_date"
        ),
        "stat_cause_descr",
        "fire_size",
        "fire_size_class",
        "latitude",
        "longitude",
        "countyname",
        "stcountyfp",
        "state",
    )


def read_county_fires(spark: SparkSession, source: Source) -> DataFrame:
    """Read county fires from `fire_cleansed` if provided, else derive them with `to_county_fires`."""
    if not has_explicit_table(source, "fire_cleansed"):
        return to_county_fires(read_fire_reports(spark, source), source)
    cleansed_df = (
        read_table(spark, source, "fire_cleansed")
        .filter("stcountyfp is not null")
        .distinct()
    )
    return cleansed_df.withColumns(
        {"start_date": parse_iso_date("start_date"), "acres": parse_acres_or_zero()}
    )


def to_county_fires(reports_df: DataFrame, source: Source) -> DataFrame:
    """Return cleansed fires for analysis, with one row per large fire and `stcountyfp`.

    `start_date` is a nullable date, and `acres` is 0 when the size is unknown. The lookup is
    deduplicated before the join, which avoids shuffling the fires.
    """
    codes_df = broadcast_if_small(read_county_codes(reports_df.sparkSession, source))
    typed_columns = {"start_date": parse_start_date(), "acres": parse_acres_or_zero()}
    keyed_df = with_county_key(reports_df.filter(is_above_size_class()), source)
    return with_pushdown_barrier(
        keyed_df.join(codes_df, COUNTY_NAME_KEY).withColumns(typed_columns),
        "start_date",
    )


def _read_reports_with_match_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Read all reports and add `matches`, the number of cleansed rows each one produces."""
    key_counts_df = read_county_lookup(spark, source).groupBy(*COUNTY_NAME_KEY).count()
    return (
        with_county_key(
            read_fire_reports(spark, source), source, where=is_above_size_class()
        )
        .join(broadcast_if_small(key_counts_df), COUNTY_NAME_KEY, "left")
        .withColumn("matches", zeroifnull("count"))
    )


def _build_county_count_aggregations(is_large: Column) -> list[Column]:
    needs_geocoding = is_large & isnull("fips_name")
    county_name = col("county_name")
    return [
        count_if(is_large).alias("large_fires"),
        count_if(is_large & isnotnull("fips_name")).alias("with_county"),
        count_if(needs_geocoding).alias("missing_county"),
        count_if(needs_geocoding & (county_name != NOT_AVAILABLE)).alias("fetched"),
        count_if(needs_geocoding & (county_name == NOT_LOCATED)).alias(
            "geocode_errors"
        ),
    ]
