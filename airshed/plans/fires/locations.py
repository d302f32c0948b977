"""Resolve each fire's county from its coordinates and its reported county name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    lit,
    when,
    zeroifnull,
)

from airshed.functions.counties import (
    NOT_AVAILABLE,
    NOT_LOCATED,
    normalize_text,
    two_word_key,
    full_name_key,
)
from airshed.functions.geo import POSITION_COLUMNS
from airshed.operators.derived import filter_derived_not_null
from airshed.operators.joins import broadcast_if_small
from airshed.plans.counties.lookup import (
    COUNTY_NAME_KEY,
    read_county_codes,
    read_county_lookup,
)
from airshed.plans.counties.shapes import with_geocoded_county
from airshed.plans.fires.typed import (
    is_above_size_class,
    parse_acres_or_zero,
    parse_start_date,
)
from airshed.sources.tables import Source, read_table

_LOCATION_COLUMNS = ("fod_id", "state", "fips_name", *POSITION_COLUMNS)


def fire_reverse_geocode(spark: SparkSession, source: Source) -> DataFrame:
    """Reverse geocode each fire's coordinates to a county using a spatial join.

    `county` is `NA` if the coordinates are invalid, and `ERROR` if no county contains them.
    """
    reports_df = read_table(spark, source, "wildfires", "fod_id", *POSITION_COLUMNS)
    return with_geocoded_county(
        reports_df, read_table(spark, source, "county_shapes")
    ).select(
        "fod_id",
        get_geocoded_county_name().alias("county"),
        "located.state",
        "located.stcountyfp",
    )


def fire_county_resolve(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each large fire to at most one county code; cleansing may yield several or none.

    Full county names are matched, ignoring case and whitespace. `method` is `name` if there is
    exactly one candidate, otherwise `location` if geocoding succeeds, otherwise `unresolved`.
    """
    candidates_df = (
        read_county_lookup(spark, source)
        .withColumns(
            {
                "state": normalize_text("state"),
                "county_key": full_name_key("countyname"),
            }
        )
        .groupBy(*COUNTY_NAME_KEY)
        .agg(collect_set("stcountyfp").alias("codes"))
    )
    fires_df = (
        read_table(spark, source, "wildfires", *_LOCATION_COLUMNS, "fire_size_class")
        .filter(is_above_size_class())
        .withColumns(
            {"state": normalize_text("state"), "county_key": full_name_key("fips_name")}
        )
        .join(broadcast_if_small(candidates_df), COUNTY_NAME_KEY, "left")
        .withColumn("candidates", zeroifnull(array_size("codes")).cast("long"))
    )
    has_unique_match = col("candidates") == 1
    geocoded_fips = col("located.stcountyfp")
    method = (
        when(has_unique_match, "name")
        .when(geocoded_fips.isNotNull(), "location")
        .otherwise("unresolved")
    )
    shapes_df = read_table(spark, source, "county_shapes")
    return with_geocoded_county(fires_df, shapes_df, where=~has_unique_match).select(
        "fod_id",
        when(has_unique_match, get("codes", 0))
        .otherwise(geocoded_fips)
        .alias("stcountyfp"),
        method.alias("method"),
        "candidates",
    )


def fire_county_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find fires whose geocoded county is not among the counties matching the reported name."""
    codes_df = (
        read_county_codes(spark, source)
        .groupBy(*COUNTY_NAME_KEY)
        .agg(collect_list("stcountyfp").alias("codes"))
    )
    matched_df = (
        read_table(spark, source, "wildfires", *_LOCATION_COLUMNS)
        .filter("fips_name is not null")
        .withColumn("county_key", two_word_key("fips_name"))
        .join(broadcast_if_small(codes_df), COUNTY_NAME_KEY)
    )
    return (
        with_geocoded_county(matched_df, read_table(spark, source, "county_shapes"))
        .filter(~array_contains("codes", col("located.stcountyfp")))
        .select(
            "fod_id",
            array_min("codes").alias("named_stcountyfp"),
            col("located.stcountyfp").alias("located_stcountyfp"),
            (col("located.state") != col("state")).alias("other_state"),
        )
    )


def read_geocoded_fires(spark: SparkSession, source: Source) -> DataFrame:
    """Read fires of all sizes that have a start date and coordinates inside a county.

    The reported county name is ignored.
    Columns: `stcountyfp`, `start_date`, `is_large`, and `acres` (0 when the size is unknown).
    """
    columns = ("fire_year", "discovery_doy", "fire_size", "fire_size_class")
    reports_df = read_table(spark, source, "wildfires", *columns, *POSITION_COLUMNS)
    reports_df = reports_df.withColumn("start_date", parse_start_date())
    shapes_df = read_table(spark, source, "county_shapes")
    geocoded_df = with_geocoded_county(
        filter_derived_not_null(reports_df, "start_date"), shapes_df
    )
    return geocoded_df.filter("located is not null").select(
        "located.stcountyfp",
        "start_date",
        is_above_size_class().alias("is_large"),
        parse_acres_or_zero().alias("acres"),
    )


def get_geocoded_county_name() -> Column:
    """Return the county name from `with_geocoded_county`, or a sentinel for why it is missing."""
    county_name = coalesce("located.county", lit(NOT_LOCATED))
    return when(col("has_position"), county_name).otherwise(NOT_AVAILABLE)
