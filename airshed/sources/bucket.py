"""The object storage bucket for archives and their extracted members."""

from __future__ import annotations

import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, xxhash64

from airshed.operators.joins import broadcast_if_small
from airshed.sources.folders import Folder
from airshed.sources.objects import (
    copy_objects,
    listing_to_objects,
    list_folder,
    move_objects,
    estimate_task_count,
)
from airshed.sources.schemas import table_ddl
from airshed.sources.scratch import materialize
from airshed.sources.tables import Source, resolve_table, create_empty_df, read_table

OBJECT_DDL = f"{table_ddl('stored_objects')}, location string"

SET_ASIDE_FOLDER = "set_aside/"

# Columns that distinguish versions of an object with the same key.
VERSION_COLUMNS = ("size_bytes", "modified_at")
VERSION_DDL = table_ddl("stored_objects", *VERSION_COLUMNS)


class Bucket:
    """A combined view of the objects in `stored_objects` and those that jobs write to `target`.

    `stored_objects` is either a folder of files or, if its location ends in `.parquet`, a table
    that stores small objects inline as rows. New objects are always written as files. To update a
    folder in place, also pass it as `target`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        target: str | os.PathLike | None = None,
    ):
        self.spark = spark
        self.target = Folder(spark, target).location if target else None
        self._folders = {self.target} if target else set()
        self._packed = create_empty_df(spark, OBJECT_DDL)
        stored_objects = resolve_table(source, "stored_objects")
        if is_folder_of_files(stored_objects):
            self._folders.add(Folder(spark, stored_objects).location)
        else:
            self._packed = table_to_objects(read_table(spark, source, "stored_objects"))

    def objects(self, prefix: str, *, to_read: bool = True) -> DataFrame:
        """Return a snapshot of the objects whose key starts with the folder `prefix`.

        Columns: `object_key`, `size_bytes`, `modified_at`, and either `payload` or `location`.
        Files added after this call never appear in the result, even if a task is retried.
        With `to_read`, files are repartitioned based on their size; disable it to only list them.
        """
        objects = self._packed.filter(col("object_key").startswith(prefix))
        if (files := self.files(prefix)) is not None:
            file_objects = (
                files.repartition(estimate_task_count(files), "location")
                if to_read
                else files
            )
            objects = objects.unionByName(file_objects)
        if (set_aside_files := self.files(SET_ASIDE_FOLDER + prefix)) is not None:
            set_aside_keys = broadcast_if_small(
                set_aside_files.selectExpr("object_key aside_key")
            )
            objects = objects.join(
                set_aside_keys, _build_set_aside_key() == col("aside_key"), "anti"
            )
        return objects

    def files(self, prefix: str) -> DataFrame | None:
        """List the file-backed objects under `prefix`, or return None if the folder does not exist."""
        listings = [
            materialize(
                listing_to_objects(list_folder(self.spark, folder.location), root),
                "listing",
            )
            for root in sorted(self._folders)
            if (folder := Folder(self.spark, f"{root}/{prefix}")).exists()
        ]
        return functools.reduce(DataFrame.union, listings) if listings else None

    def set_aside(self, objects: DataFrame) -> None:
        """Soft-delete objects, freeing their keys and keeping the data in the target's `SET_ASIDE_FOLDER`.

        Files in the target are moved there. Other objects are copied, and the copy acts as a
        tombstone that hides the original.
        """
        renamed = objects.withColumn("object_key", _build_set_aside_key())
        is_in_target = col("location").startswith(f"{self.target}/").eqNullSafe(True)
        copy_objects(renamed.filter(~is_in_target), self.target)
        move_objects(renamed.filter(is_in_target), self.target)


def _build_set_aside_key() -> Column:
    version_hash = F.hex(xxhash64(*VERSION_COLUMNS))
    return concat(lit(SET_ASIDE_FOLDER), "object_key", lit("."), version_hash)


def is_folder_of_files(stored_objects: str | DataFrame) -> bool:
    """Return whether `stored_objects` refers to a folder of files rather than a table."""
    return isinstance(stored_objects, str) and not stored_objects.rstrip("/").endswith(
        ".parquet"
    )


def table_to_objects(stored_objects: DataFrame) -> DataFrame:
    """Convert a table of inline objects to the object schema by adding a null `location`."""
    return stored_objects.withColumn("location", lit(None).cast("string"))
