"""Propagate withdrawn and reissued archives to the extracted files and county-day aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, struct, trim, when

from airshed.operators.joins import broadcast_if_small
from airshed.operators.rollup import GROUP_KEYS
from airshed.plans.landing.expand import (
    collect_valid_members,
    list_categorized_archives,
    build_target_key,
)
from airshed.plans.landing.layout import ARCHIVE_FOLDER, EXTRACTED_FOLDER
from airshed.plans.landing.rerun import refresh_categories
from airshed.sources.archives import unpack_members
from airshed.sources.bucket import VERSION_COLUMNS, Bucket
from airshed.sources.objects import with_digests
from airshed.sources.output import Destination, Output
from airshed.sources.scratch import materialize
from airshed.sources.tables import Source, read_table

_PLANS = "correction_plans"
_LOG = "correction_log"
_FIGURES = "figures_before_correction"


def archive_corrections_apply(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    target: str | None = None,
) -> DataFrame:
    """Apply catalog corrections to extracted files and compare county-days before and after.

    A file is withdrawn if no archive containing it is still in the catalog. Otherwise its content
    comes from the most recently stored of the cataloged archives that contain it. Outdated files
    are set aside in the bucket folder `target` (default: `bucket` under the output), and only
    categories with a corrected file are re-aggregated. The correction plan is persisted before it
    is applied, so the next run resumes it after an interruption.
    """
    run = Output(spark, output)
    bucket = Bucket(spark, source, target or run.path("bucket"))
    archives_df = list_categorized_archives(source, bucket)
    if pending_entries := set(run.entries(_PLANS)) - set(run.entries(_LOG)):
        (entry,) = pending_entries
    else:
        entry = run.new_entry()
        baseline_exprs = ("rec_count previous_rec_count", "mean previous_mean")
        run.append(
            _FIGURES,
            refresh_categories(run, bucket).selectExpr(*GROUP_KEYS, *baseline_exprs),
            entry,
        )
        run.append(
            _PLANS, _find_files_to_correct(run, source, bucket, archives_df), entry
        )

    plan_df = run.read_entry(_PLANS, entry)
    version_keys = ["object_key", *VERSION_COLUMNS]
    outdated_df = bucket.objects(EXTRACTED_FOLDER).join(
        broadcast_if_small(plan_df), version_keys, "semi"
    )
    bucket.set_aside(outdated_df)
    replacements_df = plan_df.filter("reason = 'reissued'").withColumnRenamed(
        "object_key", "target_key"
    )
    unpack_members(archives_df, replacements_df, bucket.target)
    run.append(_LOG, plan_df.select("object_key", "archive_key", "reason"), entry)

    corrected_df = refresh_categories(run, bucket).select(
        *GROUP_KEYS, "rec_count", "site_count", "mean", "max"
    )
    combined_df = run.read_entry(_FIGURES, entry).unionByName(
        corrected_df, allowMissingColumns=True
    )
    return (
        combined_df.groupBy(*GROUP_KEYS)
        .agg(
            *(F.max(name).alias(name) for name in combined_df.drop(*GROUP_KEYS).columns)
        )
        .fillna(0, ["previous_rec_count", "rec_count", "site_count"])
    )


def _find_files_to_correct(
    run: Output, source: Source, bucket: Bucket, archives_df: DataFrame
) -> DataFrame:
    """Return the extracted files to correct, with the `reason` and the source archive member."""
    catalog_df = read_table(run.spark, source, "file_catalog", "file_name")
    archive_key = concat(lit(ARCHIVE_FOLDER), trim("file_name")).alias("archive_key")
    catalog_keys_df = catalog_df.select(
        archive_key, lit(True).alias("is_listed")
    ).distinct()
    priority = struct("is_listed", "modified_at", "archive_key", "member", "sha256")
    source_members_df = materialize(
        collect_valid_members(run, archives_df)
        .filter(~build_target_key().endswith("/"))
        .join(catalog_keys_df, "archive_key", "left")
        .groupBy(build_target_key().alias("object_key"))
        .agg(F.max(priority).alias("supplier")),
        "suppliers",
    )
    files_df = with_digests(bucket.objects(EXTRACTED_FOLDER))
    checksum_differs = col("sha256") != col("supplier.sha256")
    reason = when(isnull("supplier.is_listed"), "withdrawn").when(
        checksum_differs, "reissued"
    )
    return (
        files_df.join(source_members_df, "object_key")
        .withColumn("reason", reason)
        .filter("reason is not null")
        .select(
            "object_key",
            *VERSION_COLUMNS,
            "reason",
            "supplier.archive_key",
            "supplier.member",
        )
    )
