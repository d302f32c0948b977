"""Re-download corrupt archives, which the name-based sync treats as already stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from airshed.plans.landing.expand import inspect_archives_cached
from airshed.plans.landing.layout import (
    ARCHIVE_FOLDER,
    REPAIRED_FOLDER,
    list_stored_archives,
)
from airshed.plans.landing.sync import fetch_files
from airshed.sources.archives import inspect_archives
from airshed.sources.bucket import Bucket
from airshed.sources.objects import execute_writes, copy_objects
from airshed.sources.output import Destination, Output
from airshed.sources.scratch import materialize, new_scratch_path
from airshed.sources.tables import Source


def archive_repair(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    target: str | None = None,
) -> DataFrame:
    """Re-download corrupt archives and store the valid copies where extraction will find them.

    Copies are written under `copy_key` in the bucket folder `target` (default: `bucket` in the
    output). The corrupt file is retained, but all jobs read the copy instead. `outcome` is
    `repaired`, `still_broken` or `no_reply`. The next run retries every unrepaired archive.
    """
    run = Output(spark, output)
    bucket = Bucket(spark, source, target or run.path("bucket"))
    archives = list_stored_archives(bucket).filter("endswith(file_name, '.zip')")
    corrupt_archives = materialize(
        inspect_archives_cached(run, archives)
        .filter("problem is not null")
        .withColumn("object_key", concat(lit(REPAIRED_FOLDER), "archive_key"))
        .select("file_name", col("problem").alias("reason"), "object_key"),
        "broken-archives",
    )

    # Stage downloads in scratch space until validated, since stored files are never overwritten.
    staging_path = new_scratch_path(spark, "replies")
    execute_writes(fetch_files(corrupt_archives, source, staging_path))
    downloads = Bucket(spark, {"stored_objects": staging_path}).objects(
        REPAIRED_FOLDER + ARCHIVE_FOLDER
    )
    validations = inspect_archives(downloads).selectExpr(
        "object_key", "isnull(problem) is_sound"
    )
    validations = materialize(validations, "verdicts")
    copy_objects(
        downloads.join(validations.filter("is_sound"), "object_key", "semi"),
        bucket.target,
    )

    is_valid = col("is_sound")
    outcome = (
        when(is_valid, "repaired").when(~is_valid, "still_broken").otherwise("no_reply")
    )
    outcomes = corrupt_archives.join(validations, "object_key", "left").select(
        "file_name",
        "reason",
        outcome.alias("outcome"),
        when(is_valid, col("object_key")).alias("copy_key"),
    )
    return run.append("repair_log", outcomes)
