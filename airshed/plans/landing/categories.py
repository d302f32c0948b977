"""Route archive members to category folders by the archive's file name prefix."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airshed.operators.joins import with_prefix_matches
from airshed.plans.readings.parameters import CADENCES
from airshed.sources.tables import Source, read_table

# Maps the publisher's parameter codes in archive names to the names used in category folders.
DEFAULT_PARAMETER_NAMES = {
    "42101": "co",
    "42401": "so2",
    "42602": "no2",
    "44201": "o3",
    "81102": "pm10_mass",
    "88101": "pm25_frm",
    "88502": "pm25_nonfrm",
    "HAPS": "haps",
    "LEAD": "lead",
    "NONOxNOy": "nonoxnoy",
    "PM10SPEC": "pm10_speciation",
    "PRESS": "pressure",
    "RH_DP": "rh_and_dp",
    "SPEC": "pm25_speciation",
    "TEMP": "temperature",
    "VOCS": "voc",
    "WIND": "wind",
}


def read_category_map(spark: SparkSession, source: Source) -> DataFrame:
    """Read the `category_map` table, or build the default if `source` is a mapping without it."""
    if not isinstance(source, Mapping) or "category_map" in source:
        return read_table(spark, source, "category_map")
    default_routes = [
        {
            "file_prefix": f"{cadence.name}_{code}",
            "category": f"{parameter}_{cadence.name}_summary",
        }
        for cadence in CADENCES
        for code, parameter in DEFAULT_PARAMETER_NAMES.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(default_routes))


def with_categories(
    files_df: DataFrame, source: Source, name_column: str = "file_name"
) -> DataFrame:
    """Add the `categories` whose prefix matches each file name, longest prefix first."""
    routes_df = read_category_map(files_df.sparkSession, source)
    return with_prefix_matches(
        files_df, name_column, routes_df, "file_prefix", "category", "categories"
    )
