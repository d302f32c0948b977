"""Load records directly from archives into a typed table, without storing their CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from airshed.functions.counties import MISSING_CODE, county_code
from airshed.functions.geo import POSITION_COLUMNS
from airshed.functions.keys import infer_cadence
from airshed.functions.parsing import parse_float32, parse_iso_date
from airshed.plans.landing.expand import (
    collect_valid_members,
    list_categorized_archives,
)
from airshed.plans.landing.layout import parse_readings, with_header_validation
from airshed.plans.readings.measurements import SITE_KEY
from airshed.sources.archives import read_member_blocks
from airshed.sources.bucket import Bucket
from airshed.sources.output import Destination, Output
from airshed.sources.tables import Source

LINEAGE_COLUMNS = ("category", "archive_key", "member")


def archive_direct_load(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Load the archives' CSV records with lineage columns, partitioned by category and year.

    Corrupt archives and members missing a required column are logged and skipped.
    """
    run = Output(spark, output)
    run.require_new("readings")
    archives = list_categorized_archives(source, Bucket(spark, source))
    members = collect_valid_members(run, archives).withColumn(
        "cadence", infer_cadence("category")
    )
    members = with_header_validation(
        members.filter("endswith(member, '.csv') and cadence is not null")
    )
    run.append(
        "unusable_members",
        members.filter("not usable").select(*LINEAGE_COLUMNS, "missing_columns"),
    )

    blocks = read_member_blocks(
        archives, members.filter("usable"), "category", "cadence"
    )
    columns = (
        *SITE_KEY,
        *POSITION_COLUMNS,
        "parameter_code",
        "date_local",
        "time_local",
    )
    readings = parse_readings(blocks, members, *columns).select(
        *LINEAGE_COLUMNS,
        (col("first_record") + col("line_index")).alias("record_no"),
        col("parameter_code").alias("pcode"),
        county_code(missing=MISSING_CODE).alias("stcountyfp"),
        "site_num",
        parse_iso_date("date_local").alias("record_date"),
        "time_local",
        *(
            parse_float32(name).alias(name)
            for name in (*POSITION_COLUMNS, "mean", "max")
        ),
    )
    readings_with_year = readings.withColumn("year", year("record_date"))
    return run.write("readings", readings_with_year, ["category", "year"]).drop("year")
