"""Lookup table from county names to county FIPS codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, count_distinct

from airshed.functions.counties import two_word_key
from airshed.sources.tables import Source, read_table

LOOKUP_COLUMNS = ("state", "countyname", "stcountyfp")
COUNTY_NAME_KEY = ["state", "county_key"]


def county_lookup_build(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate ZIP codes to counties with their join key, and report key collisions.

    If `key_rows` is greater than 1, a fire with that county name matches multiple rows.
    """
    return (
        read_table(spark, source, "zip_counties")
        .groupBy(*LOOKUP_COLUMNS, two_word_key("countyname").alias("county_key"))
        .agg(count_distinct("zip").alias("zip_count"))
        .withColumn("key_rows", count("*").over(Window.partitionBy(*COUNTY_NAME_KEY)))
    )


def read_county_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct `state`, `countyname` and `stcountyfp` rows with the join key `county_key`."""
    counties_df = read_table(spark, source, "zip_counties", *LOOKUP_COLUMNS).distinct()
    return counties_df.withColumn("county_key", two_word_key("countyname"))


def read_county_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct non-null `stcountyfp` codes for each `state` and `county_key`."""
    counties_df = read_table(spark, source, "zip_counties", *LOOKUP_COLUMNS)
    keyed_df = counties_df.select(
        "state", two_word_key("countyname").alias("county_key"), "stcountyfp"
    )
    return keyed_df.filter("stcountyfp is not null").distinct()
