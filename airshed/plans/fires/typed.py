"""Parse fire reports of all size classes into typed dates, sizes and coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from airshed.functions.dates import next_ordinal_date, ordinal_date
from airshed.functions.geo import POSITION_COLUMNS, is_valid_coordinate
from airshed.functions.parsing import parse_integer, parse_double
from airshed.functions.statistics import null_unless
from airshed.operators.derived import filter_derived_not_null
from airshed.sources.output import Destination, Output
from airshed.sources.tables import Source, read_table

# Fire size classes in ascending order. Class D starts at 100 acres.
SIZE_CLASSES = ("A", "B", "C", "D", "E", "F", "G")
LARGEST_SMALL_CLASS = "C"

REPORT_COLUMNS = (
    "fod_id",
    "fire_name",
    "fire_year",
    "discovery_doy",
    "stat_cause_descr",
    "fire_size",
    "fire_size_class",
    "latitude",
    "longitude",
    "state",
)


def fire_typed_load(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Load all fire reports into a typed table partitioned by start year."""
    return Output(spark, output).write_by_year(
        "fires", read_typed_fires(spark, source), "start_date"
    )


def read_typed_fires(spark: SparkSession, source: Source) -> DataFrame:
    """Return one typed row per report, with unparseable or out-of-range values set to null.

    Containment is reported only as a day of year, so `end_date` is the first matching date on or
    after `start_date`. If either coordinate is invalid, both are null.
    """
    reports_df = read_table(spark, source, "wildfires", *REPORT_COLUMNS, "cont_doy")
    numeric_columns = {
        name: parse_double(name) for name in (*POSITION_COLUMNS, "fire_size")
    }
    return reports_df.withColumns(
        {**numeric_columns, "start_date": parse_start_date()}
    ).select(
        "fod_id",
        "fire_name",
        "state",
        col("stat_cause_descr").alias("cause"),
        col("fire_size_class").alias("size_class"),
        is_above_size_class().alias("is_large"),
        "start_date",
        next_ordinal_date("start_date", parse_integer("cont_doy")).alias("end_date"),
        null_unless("fire_size", col("fire_size") >= 0).alias("acres"),
        *(
            null_unless(name, is_valid_coordinate(*POSITION_COLUMNS)).alias(name)
            for name in POSITION_COLUMNS
        ),
    )


def read_dated_fires(spark: SparkSession, source: Source) -> DataFrame:
    """Read the typed fires that have a start date."""
    return filter_derived_not_null(read_typed_fires(spark, source), "start_date")


def read_fires_with_position(spark: SparkSession, source: Source) -> DataFrame:
    """Read the typed fires that have a start date and valid coordinates."""
    return filter_derived_not_null(
        read_typed_fires(spark, source), "start_date", *POSITION_COLUMNS
    )


def parse_start_date() -> Column:
    """Parse a fire's discovery date from `fire_year` and `discovery_doy`."""
    return ordinal_date(parse_integer("fire_year"), parse_integer("discovery_doy"))


def parse_acres_or_zero() -> Column:
    """Parse `fire_size` for aggregation, using 0 if it is missing, unparseable or negative."""
    return greatest(parse_double("fire_size"), lit(0.0))


def is_above_size_class(size_class: str = LARGEST_SMALL_CLASS) -> Column:
    """Check that `fire_size_class` is non-null and not a class at or below `size_class`."""
    if size_class not in SIZE_CLASSES:
        raise ValueError(
            f"a size class is one of {', '.join(SIZE_CLASSES)}, not {size_class!r}"
        )
    reported_class = col("fire_size_class")
    excluded_classes = SIZE_CLASSES[: SIZE_CLASSES.index(size_class) + 1]
    return reported_class.isNotNull() & ~reported_class.isin(*excluded_classes)
