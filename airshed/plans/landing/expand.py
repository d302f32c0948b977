"""Extract the stored archives into one folder per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, when

from airshed.operators.joins import broadcast_if_small, join_aggregates
from airshed.plans.landing.categories import with_categories
from airshed.plans.landing.layout import EXTRACTED_FOLDER, list_stored_archives
from airshed.sources.archives import (
    INSPECTION_DDL,
    deduplicate_members,
    inspect_archives,
    unpack_members,
)
from airshed.sources.bucket import VERSION_COLUMNS, VERSION_DDL, Bucket
from airshed.sources.objects import CONTENT_COLUMNS
from airshed.sources.output import Destination, Output
from airshed.sources.scratch import materialize
from airshed.sources.store import Store, StoredTable
from airshed.sources.tables import Source

INSPECTED_ARCHIVES = StoredTable(
    "inspected_archives", f"archive_key string, {VERSION_DDL}, {INSPECTION_DDL}"
)


def archive_expand(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    target: str | None = None,
) -> DataFrame:
    """Extract the archive members missing from their category folders, and log the outcomes.

    Members are written to the bucket folder `target` (default: `bucket` under the output).
    Existing files are never overwritten. An archive with any corruption is rejected entirely and
    recorded with the reason. A rerun with the same output opens only archives that are new, have
    changed, or have a member missing from the bucket.
    """
    run = Output(spark, output)
    return extract_bucket_archives(
        run, source, Bucket(spark, source, target or run.path("bucket"))
    )


def extract_bucket_archives(run: Output, source: Source, bucket: Bucket) -> DataFrame:
    """Extract the missing members to the bucket and return this run's log rows."""
    archives_df = list_categorized_archives(source, bucket)
    members_df = collect_valid_members(run, archives_df)
    existing_keys_df = bucket.objects(EXTRACTED_FOLDER, to_read=False).select(
        "object_key"
    )
    outcomes_df = materialize(plan_targets(members_df, existing_keys_df), "members")
    unpack_members(
        archives_df, outcomes_df.filter("outcome = 'written'"), bucket.target
    )
    # Log after extraction, so an interrupted run never logs a file that it did not write.
    return run.append("expand_log", outcomes_df)


def list_categorized_archives(source: Source, bucket: Bucket) -> DataFrame:
    """List the stored archives that match at least one category, with their `categories`."""
    categorized_df = with_categories(list_stored_archives(bucket), source).filter(
        "size(categories) > 0"
    )
    return categorized_df.select(
        "archive_key", *VERSION_COLUMNS, "categories", *CONTENT_COLUMNS
    )


def collect_valid_members(run: Output, archives_df: DataFrame) -> DataFrame:
    """Record corrupt archives as rejected, and return one row per valid member and `category`."""
    inspected_df = inspect_archives_cached(run, archives_df).drop("size_bytes")
    rejected_df = inspected_df.filter("problem is not null")
    run.append(
        "rejected_archives",
        rejected_df.selectExpr("archive_key", "problem reason", "detail"),
    )
    return deduplicate_members(inspected_df).withColumn(
        "category", explode("categories")
    )


def build_target_key() -> Column:
    """Build the destination object key from `category` and `member`."""
    return concat(lit(EXTRACTED_FOLDER), "category", lit("/"), "member")


def plan_targets(
    members_df: DataFrame, existing_keys_df: DataFrame | None = None
) -> DataFrame:
    """Assign each member a `target_key` and an `outcome` of `written` or `existed`.

    A target is written only if its key is not in `existing_keys_df`. If several archives contain
    the same target, it is written from the one with the smallest `archive_key`.
    """
    members_df = members_df.withColumn("target_key", build_target_key())
    candidates_df = members_df.select("target_key", "archive_key")
    if existing_keys_df is not None:
        # Existing objects take precedence: the empty string sorts before every archive key.
        candidates_df = candidates_df.union(
            existing_keys_df.withColumn("archive_key", lit(""))
        )
    source_archives_df = candidates_df.groupBy("target_key").agg(
        F.min("archive_key").alias("supplier")
    )
    outcome = when(col("archive_key") == col("supplier"), "written").otherwise(
        "existed"
    )
    return join_aggregates(members_df, source_archives_df, ["target_key"]).select(
        "category",
        "archive_key",
        "member",
        "target_key",
        outcome.alias("outcome"),
        "size_bytes",
        "sha256",
    )


def inspect_archives_cached(run: Output, archives_df: DataFrame) -> DataFrame:
    """Run `inspect_archives`, reusing results cached in this output for each archive version."""
    store = Store(run.spark, run.folder)
    version_keys = ["archive_key", *VERSION_COLUMNS]
    cached_df = broadcast_if_small(store.read(INSPECTED_ARCHIVES).select(*version_keys))
    uncached_df = archives_df.select(*version_keys, *CONTENT_COLUMNS).join(
        cached_df, version_keys, "anti"
    )
    store.append(INSPECTED_ARCHIVES, inspect_archives(uncached_df), regroup=False)
    store.commit()
    return archives_df.drop(*CONTENT_COLUMNS).join(
        store.read(INSPECTED_ARCHIVES), version_keys
    )
