"""County and grid aggregates for wildfire hotspot maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    rank,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    year,
)

from airshed.functions.dates import explode_offsets
from airshed.functions.geo import POSITION_COLUMNS
from airshed.functions.statistics import null_unless
from airshed.operators.derived import filter_derived_not_null
from airshed.operators.joins import broadcast_if_small
from airshed.plans.counties.shapes import compute_county_areas
from airshed.plans.fires.cleanse import read_county_fires
from airshed.plans.fires.locations import read_geocoded_fires
from airshed.plans.fires.typed import read_typed_fires
from airshed.sources.output import Destination, Output
from airshed.sources.scratch import materialize
from airshed.sources.tables import Source, read_table

KM2_PER_ACRE = 0.0040468564224
# Critical z-score for a two-sided test at the 5% significance level.
HOTSPOT_Z_SCORE = 1.96


def fire_hot_counties(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Rank counties by area burned by large fires, nationally and within each state."""
    acres_desc_key = struct((-col("acres")).alias("less_acres"), "fod_id")
    county_totals_df = (
        read_county_fires(spark, source)
        .groupBy("state", "stcountyfp")
        .agg(
            count("*").alias("fires"),
            F.round(F.sum("acres"), 2).alias("acres"),
            F.min(acres_desc_key)["fod_id"].alias("largest_fod_id"),
        )
    )
    # An unpartitioned window is safe here: there is one row per county, regardless of fire count.
    acres_window = Window.orderBy(desc("acres"))
    rank_columns = {
        "national_rank": rank().over(acres_window),
        "state_rank": rank().over(acres_window.partitionBy("state")),
    }
    return Output(spark, output).write(
        "hot_counties", county_totals_df.withColumns(rank_columns)
    )


def fire_hotspot_grid(
    spark: SparkSession, source: Source, *, cells_per_degree: int = 4
) -> DataFrame:
    """Score each grid cell that contains fires by the spatial clustering of large fires.

    `z_score` is the Getis-Ord Gi* statistic over the cell's 3x3 neighborhood.
    """
    cells_df = materialize(
        filter_derived_not_null(read_typed_fires(spark, source), *POSITION_COLUMNS)
        .groupBy(
            floor(col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
            floor(col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        )
        .agg(count("*").alias("fires"), count_if("is_large").alias("large_fires")),
        "cells",
    )
    num_cells, mean, stddev = cells_df.agg(
        count("*"), avg("large_fires"), stddev_pop("large_fires")
    ).first()

    is_center_cell = expr("east = 0 and north = 0")
    weight_sum = count("*")
    neighborhood_sum = F.sum("large_fires")
    std_error = lit(stddev) * sqrt(
        try_divide(weight_sum * (num_cells - weight_sum), lit(num_cells - 1))
    )
    z_score = try_divide(neighborhood_sum - weight_sum * lit(mean), std_error)
    return (
        cells_df.withColumn("east", explode_offsets(-1, 1))
        .withColumn("north", explode_offsets(-1, 1))
        .groupBy(expr("cell_x + east as cell_x"), expr("cell_y + north as cell_y"))
        .agg(
            F.max(null_unless("fires", is_center_cell)).alias("fires"),
            F.max(null_unless("large_fires", is_center_cell)).alias("large_fires"),
            neighborhood_sum.alias("block_large_fires"),
            z_score.alias("z_score"),
            (z_score > HOTSPOT_Z_SCORE).eqNullSafe(True).alias("is_hot"),
        )
        .filter("fires is not null")
    )


def county_burned_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute yearly burned area as a fraction of county area, to make counties comparable.

    A fire's entire area is attributed to the county containing its coordinates, so the share may
    exceed 1.
    """
    shapes_df = read_table(spark, source, "county_shapes")
    burned_area_df = (
        read_geocoded_fires(spark, source)
        .groupBy("stcountyfp", year("start_date").alias("year"))
        .agg(
            count("*").alias("fires"),
            (F.sum("acres") * KM2_PER_ACRE).alias("burned_km2"),
        )
    )
    return burned_area_df.join(
        broadcast_if_small(compute_county_areas(shapes_df), shapes_df), "stcountyfp"
    ).withColumn("burned_share", try_divide("burned_km2", "area_km2"))
