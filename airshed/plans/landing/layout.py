"""Bucket layout: one folder of archives, and one folder of extracted members per category."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    isnotnull,
    lit,
    when,
)

from airshed.functions.keys import infer_cadence, top_level_folder, strip_prefix
from airshed.operators.joins import broadcast_if_small
from airshed.plans.readings.parameters import DAILY, HOURLY, Cadence
from airshed.sources.bucket import Bucket
from airshed.sources.csv_files import parse_records
from airshed.sources.schemas import READING_HEADERS

ARCHIVE_FOLDER = "input/AQ_DATA/"
EXTRACTED_FOLDER = "input/AQ_DATA_UNZIP/"
# Valid copies of corrupt archives, stored under this prefix plus the original key, take precedence.
REPAIRED_FOLDER = "repaired/"

# Columns required in every CSV file, in addition to the measure columns for its cadence.
REQUIRED_COLUMNS = (
    "state_code",
    "county_code",
    "state_name",
    "county_name",
    "site_num",
    "latitude",
    "longitude",
    "date_local",
    "parameter_code",
    "parameter_name",
)


def list_stored_archives(bucket: Bucket, *, to_read: bool = True) -> DataFrame:
    """List the archive folder, excluding its folder marker and substituting repaired copies."""
    objects = bucket.objects(ARCHIVE_FOLDER, to_read=to_read)
    if (repaired := bucket.files(REPAIRED_FOLDER + ARCHIVE_FOLDER)) is not None:
        original_key = strip_prefix("object_key", REPAIRED_FOLDER)
        repaired = repaired.filter("location is not null").withColumn(
            "object_key", original_key
        )
        repaired_keys = broadcast_if_small(repaired.select("object_key"))
        objects = objects.join(repaired_keys, "object_key", "anti").unionByName(
            repaired
        )
    return to_archives(objects)


def to_archives(objects: DataFrame) -> DataFrame:
    """Return the objects in the archive folder, with `archive_key` and `file_name` columns."""
    key = col("object_key")
    return (
        objects.filter(key.startswith(ARCHIVE_FOLDER) & (key != ARCHIVE_FOLDER))
        .withColumn("file_name", strip_prefix(key, ARCHIVE_FOLDER))
        .withColumnRenamed("object_key", "archive_key")
    )


def list_extracted_objects(
    bucket: Bucket, subfolder: str = "", *, to_read: bool = True
) -> DataFrame:
    """List the extracted objects, with `category`, `cadence` and `is_csv` columns.

    `is_csv` is true only for CSV files directly under their category folder.
    """
    path = strip_prefix("object_key", EXTRACTED_FOLDER)
    return (
        bucket.objects(EXTRACTED_FOLDER + subfolder, to_read=to_read)
        .withColumns(
            {
                "category": top_level_folder(path),
                "is_csv": path.rlike(r"^[^/]*/[^/]*\.csv\z"),
            }
        )
        .withColumn("cadence", infer_cadence("category"))
        .filter("category != ''")
    )


def list_category_objects(bucket: Bucket, category: str | None = None) -> DataFrame:
    """List the extracted objects in all daily and hourly category folders, or only `category`."""
    objects = list_extracted_objects(bucket, f"{category}/" if category else "")
    in_folder = strip_prefix("object_key", EXTRACTED_FOLDER).contains("/")
    return objects.filter(in_folder & isnotnull("cadence"))


def with_header_validation(files: DataFrame) -> DataFrame:
    """Validate `header` for each `cadence`, adding `column_count`, `missing_columns`, `usable`."""
    missing = array_except(_select_by_cadence(_get_required_headers), "header")
    return files.withColumns(
        {
            "column_count": array_size("header"),
            "missing_columns": array_join(missing, ","),
            "usable": array_size(missing) == 0,
        }
    )


def parse_readings(
    blocks: DataFrame, validated_files: DataFrame, *columns: str
) -> DataFrame:
    """Parse CSV blocks of either `cadence` into records with `columns`, `mean` and `max`.

    `validated_files` holds the header validation results for the blocks' source files.
    """
    max_columns = (
        validated_files.filter("usable").agg(F.max("column_count")).first()[0] or 0
    )
    selected = (*columns, DAILY.mean, DAILY.peak, HOURLY.mean)
    records = parse_records(
        blocks, {name: READING_HEADERS[name] for name in selected}, max_columns
    )
    return records.withColumns(
        {
            "mean": _select_by_cadence(lambda cadence: col(cadence.mean)),
            "max": _select_by_cadence(lambda cadence: col(cadence.peak)),
        }
    )


def _select_by_cadence(selector: Callable[[Cadence], Column]) -> Column:
    return when(col("cadence") == DAILY.name, selector(DAILY)).otherwise(
        selector(HOURLY)
    )


def _get_required_headers(cadence: Cadence) -> Column:
    columns = {*REQUIRED_COLUMNS, cadence.mean, cadence.peak}
    return lit(sorted(READING_HEADERS[name] for name in columns))
