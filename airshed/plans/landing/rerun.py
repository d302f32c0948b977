"""Rebuild the county-day datasets of individual categories, leaving the others unchanged."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from airshed.functions.statistics import digest
from airshed.operators import rollup
from airshed.plans.landing.folder_rollup import validate_file_headers, roll_up_files
from airshed.plans.landing.layout import list_category_objects
from airshed.plans.readings.rollups import COUNTY_DAYS, compute_row_counts
from airshed.sources.bucket import VERSION_COLUMNS, Bucket
from airshed.sources.datasets import Dataset
from airshed.sources.output import Destination, Output
from airshed.sources.partitions import build_partition_path
from airshed.sources.tables import Source, create_local_df
from airshed.threads import run_concurrently

CATEGORY_LOG = "category_log"
MAX_CONCURRENT_CATEGORIES = 8

_LOG_DDL = (
    "category string, version string,"
    " files bigint, unusable_files bigint, rows_in bigint, rows_out bigint"
)


def category_rerun(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    categories: tuple[str, ...] = (),
) -> DataFrame:
    """Rebuild the datasets for `categories`, or by default those whose files have changed.

    Each category runs as a separate Spark job that reads only its own folder, reconciles its
    dataset with the input records, and logs its own counts and duration. The report's `action` is
    `created`, `rebuilt` or `kept`.
    """
    run = Output(spark, output)
    bucket = Bucket(spark, source)
    listings = (
        list_category_objects(bucket, name)
        for name in dict.fromkeys(categories or [None])
    )
    objects = functools.reduce(DataFrame.union, listings)
    versions = compute_category_versions(objects)
    published = get_category_dataset(run).versions()
    previous_versions = {
        name: published.get(build_partition_path(category=name)) for name in versions
    }
    to_rebuild = [
        name
        for name in versions
        if categories or previous_versions[name] != versions[name]
    ]

    files = objects.filter(col("is_csv") & col("category").isin(to_rebuild))
    validated_files = validate_file_headers(run, files)

    def rebuild_category(name: str) -> None:
        rebuild_categories(
            Output(spark, run.folder), files, validated_files, {name: versions[name]}
        )

    tasks = (functools.partial(rebuild_category, name) for name in to_rebuild)
    run_concurrently(spark, *tasks, at_once=MAX_CONCURRENT_CATEGORIES)

    def get_action(name: str) -> str:
        return (
            "created"
            if previous_versions[name] is None
            else "rebuilt" if name in to_rebuild else "kept"
        )

    actions = create_local_df(
        spark,
        [
            (name, get_action(name), previous_versions[name], versions[name])
            for name in versions
        ],
        "category string, action string, previous_version string, version string",
    )
    log = run.read_log(CATEGORY_LOG, _LOG_DDL).drop("run").distinct()
    previous_counts = log.selectExpr(
        "category", "version previous_version", "rows_out previous_rows_out"
    )
    count_columns = (
        "files",
        "unusable_files",
        "rows_in",
        "previous_rows_out",
        "rows_out",
    )
    return (
        actions.join(log, ["category", "version"])
        .join(previous_counts, ["category", "previous_version"], "left")
        .fillna(0, ["previous_rows_out"])
        .select("category", "action", *count_columns)
    )


def get_category_dataset(run: Output) -> Dataset:
    return Dataset(run, COUNTY_DAYS, rollup.COUNTY_DAY_DDL, ["category"])


def compute_category_versions(objects: DataFrame) -> dict[str, str]:
    """Return a digest per category that changes when a CSV file is added, removed or modified."""
    version = digest("object_key", *VERSION_COLUMNS, where=col("is_csv"))
    return dict(objects.groupBy("category").agg(version).collect())


def refresh_categories(run: Output, bucket: Bucket) -> DataFrame:
    """Rebuild the datasets with changed files in one Spark job, and return all county days."""
    objects = list_category_objects(bucket)
    dataset = get_category_dataset(run)
    versions = compute_category_versions(objects)
    published = dataset.versions()
    partitions = {name: build_partition_path(category=name) for name in versions}
    if changed := {
        name: version
        for name, version in versions.items()
        if published.get(partitions[name]) != version
    }:
        files = objects.filter(col("is_csv") & col("category").isin(*changed))
        rebuild_categories(run, files, validate_file_headers(run, files), changed)
    dataset.withdraw(published.keys() - partitions.values())
    return dataset.read()


def rebuild_categories(
    run: Output,
    files: DataFrame,
    validated_files: DataFrame,
    versions: Mapping[str, str],
) -> None:
    """Rebuild the categories in `versions`, reconciling and logging counts before publishing."""
    is_selected = col("category").isin(*versions)
    dataset = get_category_dataset(run)
    site_days, input_counter = roll_up_files(
        files.filter(is_selected), validated_files.filter(is_selected)
    )
    draft, county_days = dataset.draft(rollup.to_county_days(site_days))

    file_count_aggs = count("*"), count_if(~col("usable"))
    file_counts, row_counts = (
        {name: counts for name, *counts in counts_df.collect()}
        for counts_df in (
            validated_files.filter(is_selected)
            .groupBy("category")
            .agg(*file_count_aggs),
            compute_row_counts(county_days, None, "category"),
        )
    )
    input_counter.confirm(sum(rows_in for rows_in, _ in row_counts.values()))
    log_rows = [
        (name, version, *file_counts.get(name, (0, 0)), *row_counts.get(name, (0, 0)))
        for name, version in versions.items()
    ]
    run.audit(CATEGORY_LOG, create_local_df(run.spark, log_rows, _LOG_DDL))
    dataset.publish(
        draft,
        {build_partition_path(category=name): versions[name] for name in versions},
    )
