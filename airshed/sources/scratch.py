"""Intermediate tables stored in the cluster's shared folder, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from airshed.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Scratch folders, keyed by application ID and shared folder.
_scratch_folders: dict[tuple[str, str], str] = {}


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that all executors can access, deleted when the application exits."""
    shared_folder = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    if cache_key not in _scratch_folders:
        _scratch_folders[cache_key] = Folder(spark, shared_folder).temporary_child(
            "airshed"
        )
    return f"{_scratch_folders[cache_key]}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute `df` once by writing it to scratch storage and reading it back.

    This truncates the lineage and gives Spark accurate size statistics for join planning.
    """
    spark = df.sparkSession
    location = new_scratch_path(spark, name)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
    )
