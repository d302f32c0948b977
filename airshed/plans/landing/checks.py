"""Inventory, reconciliation and data quality reports for the landing bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from airshed.functions.parsing import parse_iso_date
from airshed.functions.statistics import total
from airshed.plans.landing.categories import with_categories
from airshed.plans.landing.expand import inspect_archives_cached
from airshed.plans.landing.layout import (
    list_extracted_objects,
    list_stored_archives,
    with_header_validation,
)
from airshed.sources.bucket import Bucket
from airshed.sources.csv_files import count_fields, read_blocks
from airshed.sources.datasets import publish_unpartitioned
from airshed.sources.output import Destination, Output
from airshed.sources.tables import Source, read_table


def category_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """List each extracted category with its cadence, file counts and total CSV size."""
    cadence = coalesce("cadence", lit("skipped"))
    return (
        list_extracted_objects(Bucket(spark, source), to_read=False)
        .groupBy("category", cadence.alias("cadence"))
        .agg(
            count_if(~col("object_key").endswith("/")).alias("object_count"),
            count_if("is_csv").alias("csv_files"),
            total("size_bytes", "is_csv").alias("csv_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def landing_reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the catalog with the bucket, and map each file name to its categories.

    `status` is `pending` for files only in the catalog, `withdrawn` for files only in the bucket,
    and `stored` for files in both.
    """
    catalog_df = read_table(spark, source, "file_catalog", "file_name").filter(
        "file_name != ''"
    )
    listing_counts_df = catalog_df.groupBy("file_name").agg(
        count("*").alias("listings")
    )
    stored_df = list_stored_archives(Bucket(spark, source), to_read=False).select(
        "file_name", "size_bytes"
    )
    status = (
        when(isnull("size_bytes"), "pending")
        .when(isnull("listings"), "withdrawn")
        .otherwise("stored")
    )
    all_files_df = listing_counts_df.join(stored_df, "file_name", "full")
    return with_categories(all_files_df, source).select(
        "file_name",
        explode_outer("categories").alias("category"),
        zeroifnull("listings").alias("listings"),
        status.alias("status"),
        "size_bytes",
    )


def csv_header_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check each extracted CSV file for missing columns and records with the wrong field count."""
    file_columns = ("object_key", "category", "cadence")
    files_df = list_extracted_objects(Bucket(spark, source)).filter(
        "is_csv and cadence is not null"
    )
    is_ragged = count_fields("line") != col("column_count")
    return (
        with_header_validation(read_blocks(files_df, *file_columns))
        .withColumn("line", explode_outer("lines"))
        .groupBy(*file_columns, "column_count", "missing_columns", "usable")
        .agg(
            count("line").alias("records"), count_if(is_ragged).alias("ragged_records")
        )
    )


def archive_refetch_list(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """List stored archives that need downloading again, which a name-based sync never repairs.

    `reason` is `not_zip` (e.g. a saved error page), `damaged`, or `stale` if the catalog has a
    version published after the day the archive was stored. A rerun with the same output inspects
    only new and changed archives, and overwrites the list.
    """
    run = Output(spark, output)
    archives_df = list_stored_archives(Bucket(spark, source)).filter(
        "endswith(file_name, '.zip')"
    )
    latest_versions_df = (
        read_table(spark, source, "file_catalog")
        .groupBy("file_name")
        .agg(F.max(parse_iso_date("published_on")).alias("published_on"))
    )
    reason = (
        when(~col("starts_like_zip"), "not_zip")
        .when(isnotnull("problem"), "damaged")
        .when(col("published_on") > col("modified_at").cast("date"), "stale")
    )
    refetch_df = (
        inspect_archives_cached(run, archives_df)
        .join(latest_versions_df, "file_name", "left")
        .select(
            "file_name",
            reason.alias("reason"),
            "size_bytes",
            "modified_at",
            "published_on",
        )
        .filter("reason is not null")
    )
    return publish_unpartitioned(run, "refetch_list", refetch_df)
