"""Aggregate category folders of CSV files to county-days, standalone or in the full pipeline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from airshed.functions.parsing import parse_iso_date
from airshed.operators import rollup
from airshed.operators.counting import CountedInput
from airshed.operators.joins import broadcast_if_small
from airshed.plans.landing.expand import extract_bucket_archives
from airshed.plans.landing.layout import (
    list_category_objects,
    parse_readings,
    with_header_validation,
)
from airshed.plans.landing.sync import sync_bucket
from airshed.plans.readings.rollups import (
    COUNTY_DAYS,
    publish_county_days,
    compute_row_counts,
)
from airshed.sizing import estimate_size_bytes, get_small_task_session
from airshed.sources.bucket import VERSION_COLUMNS, VERSION_DDL, Bucket
from airshed.sources.csv_files import read_blocks, read_headers
from airshed.sources.datasets import Dataset
from airshed.sources.output import Destination, Output
from airshed.sources.partitions import build_partition_path, collect_partitions
from airshed.sources.scratch import materialize
from airshed.sources.store import Store, StoredTable
from airshed.sources.tables import Source

log = logging.getLogger(__name__)

SITE_DAYS = StoredTable(
    "site_days", f"{rollup.SITE_DAY_DDL}, year int", ("category", "year")
)
PROCESSED_FILES = StoredTable(
    "counted_files", f"object_key string, {VERSION_DDL}, category string", ("category",)
)


def category_folder_rollup(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Discover the category folders, aggregate their CSV files, and write one dataset for each.

    The folder name determines whether it holds daily or hourly readings; other folders are skipped.
    All categories are processed in one Spark job. Files missing a required column are reported.
    """
    run = Output(spark, output)
    run.require_new(COUNTY_DAYS)
    objects_df = list_category_objects(Bucket(spark, source))
    files_df = objects_df.filter("is_csv")
    site_days_df, counted_input = roll_up_files(
        files_df, validate_file_headers(run, files_df)
    )
    county_days_df = rollup.to_county_days(site_days_df)
    return publish_county_days(
        run, county_days_df, counted_input, objects_df.select("category")
    )


def catalog_to_county_day(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    target: str | None = None,
) -> DataFrame:
    """Run the full pipeline: sync with the catalog, extract archives, and aggregate the folders.

    New files are written to the bucket folder `target` (default: `bucket` under the output). The
    job is incremental and can be restarted at any point: each stage re-lists the bucket and adds
    only what is missing, so a scheduled run reads only new files. The output is a plain Parquet
    dataset per category, partitioned by year; only the affected partitions are overwritten.
    """
    run = Output(spark, output)
    bucket = Bucket(spark, source, target or run.path("bucket"))
    sync_bucket(run, source, bucket)
    extract_bucket_archives(run, source, bucket)

    store = Store(spark, run.folder)
    objects_df = list_category_objects(bucket)
    new_files_df = _register_new_files(store, objects_df.filter("is_csv"))
    site_days_df, counted_input = roll_up_files(
        new_files_df, validate_file_headers(run, new_files_df)
    )
    with_year_df = site_days_df.withColumn("year", year(parse_iso_date("record_date")))
    appended_df, _ = store.append(SITE_DAYS, with_year_df)
    counted_input.confirm(appended_df.agg(F.sum("rec_count")).first()[0] or 0)
    store.commit()
    return _publish_datasets(run, store, objects_df.select("category"))


def get_yearly_dataset(run: Output) -> Dataset:
    return Dataset(
        run, COUNTY_DAYS, f"{rollup.COUNTY_DAY_DDL}, year int", SITE_DAYS.partition_by
    )


def validate_file_headers(run: Output, files_df: DataFrame) -> DataFrame:
    """Validate the headers of extracted CSV files, report unusable files, and return all results."""
    headers_df = read_headers(files_df, "object_key", "category", "cadence")
    validation_df = materialize(with_header_validation(headers_df), "files")
    run.append(
        "unusable_files",
        validation_df.filter("not usable").select("object_key", "missing_columns"),
    )
    return validation_df


def roll_up_files(
    files_df: DataFrame, validation_df: DataFrame
) -> tuple[DataFrame, CountedInput]:
    """Aggregate the files with valid headers to site-days, and return the input counter as well."""
    blocks_df = read_blocks(files_df, "category", "cadence")
    valid_blocks_df = (
        with_header_validation(blocks_df).filter("usable").select(*blocks_df.columns)
    )
    counted_input = CountedInput(valid_blocks_df, "size(lines)")
    columns = (name for name in rollup.READING_COLUMNS if name != "category")
    return (
        rollup.aggregate_site_days(
            parse_readings(counted_input.rows, validation_df, *columns), "mean", "max"
        ),
        counted_input,
    )


def _register_new_files(store: Store, files_df: DataFrame) -> DataFrame:
    """Return the unprocessed files, and stage them in `PROCESSED_FILES` for the next commit.

    A file's contribution cannot be subtracted from the stored aggregates, so if a processed file
    was deleted or modified, all files in its category are reprocessed.
    """
    version_keys = ["object_key", *VERSION_COLUMNS]
    invalidated_df = store.read(PROCESSED_FILES).join(files_df, version_keys, "anti")
    if stale_partitions := collect_partitions(invalidated_df, ["category"]):
        log.warning(
            "counted files have changed, so these are made anew: %s",
            sorted(stale_partitions),
        )
        store.drop(PROCESSED_FILES, stale_partitions)
        store.drop(
            SITE_DAYS,
            [
                p
                for p in store.partitions(SITE_DAYS)
                if p.split("/")[0] in stale_partitions
            ],
        )
    new_files_df = files_df.join(
        broadcast_if_small(store.read(PROCESSED_FILES)), version_keys, "anti"
    )
    store.append(PROCESSED_FILES, new_files_df.select(*version_keys, "category"))
    return new_files_df


def _publish_datasets(run: Output, store: Store, categories_df: DataFrame) -> DataFrame:
    """Sync the published datasets with the stored site-days and return the county-day rows."""
    datasets, versions = get_yearly_dataset(run), store.versions(SITE_DAYS)
    empty_categories = collect_partitions(categories_df, ["category"]) - {
        path.split("/")[0] for path in versions
    }
    versions |= {
        f"{path}/{build_partition_path(year=None)}": "empty"
        for path in empty_categories
    }
    published_versions = datasets.versions()
    if pending_versions := dict(versions.items() - published_versions.items()):
        session = get_small_task_session(
            run.spark, estimate_size_bytes(store.read(SITE_DAYS, pending_versions))
        )
        site_days_df = Store(session, run.folder).read(SITE_DAYS, pending_versions)
        staged_output, _ = datasets.draft(rollup.to_county_days(site_days_df, ["year"]))
        datasets.publish(staged_output, pending_versions)
    datasets.withdraw(published_versions.keys() - versions.keys())
    county_days_df = datasets.read().drop("year")
    run.audit(
        "rollup_audit", compute_row_counts(county_days_df, categories_df, "category")
    )
    return county_days_df
