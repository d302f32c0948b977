"""Spatiotemporal single-linkage clustering of events, without enumerating all linked pairs.

In a dense cluster nearly all pairs are linked, so the pair count is quadratic. This module uses
the grid method of Gan and Tao ("DBSCAN revisited", 2015) instead. Events on the same day in the
same small grid cube are all linked, so they collapse into one graph node with a bounded number
of neighbours. Two nodes share an edge if any pair of their events is linked.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit, unix_date

from airshed.functions.dates import explode_offsets
from airshed.functions.geo import POSITION_COLUMNS, to_cartesian, chord_km, distance_km
from airshed.operators import cubes
from airshed.operators.cubes import AXES, FINEST_LEVEL, SLACK_KM, CubeGrid
from airshed.operators.graphs import with_component
from airshed.operators.proximity import OTHER_POSITION
from airshed.sources.scratch import materialize

MAX_COMPARISONS_PER_PAIR = 1024


def cluster_events(
    events_df: DataFrame,
    date_col: str,
    radius_km: float,
    max_days: int,
    max_comparisons: int = MAX_COMPARISONS_PER_PAIR,
) -> DataFrame:
    """Add a `component` column identifying each event's connected component.

    Two events are linked if they are at most `radius_km` and `max_days` apart.
    """
    grid = CubeGrid((chord_km(radius_km) - SLACK_KM) / math.sqrt(3))
    gridded_df = events_df.withColumns({**to_cartesian(), "day": unix_date(date_col)})
    gridded_df = gridded_df.withColumn(
        "node", concat_ws(" ", "day", grid.cube().cast("string"))
    )
    gridded_df = materialize(gridded_df, "events")
    points_df = gridded_df.select("node", "day", *POSITION_COLUMNS, *AXES).distinct()

    # Bounding boxes resolve most node pairs. Small unresolved pairs are compared point by point;
    # dense ones are subdivided into finer cubes with tighter bounding boxes.
    edge_dfs = []
    pairs_df = _find_candidate_pairs(points_df, grid, radius_km, max_days)
    for level in range(FINEST_LEVEL + 1):
        pairs_df = materialize(_prune_by_bounding_box(pairs_df, radius_km), "pairs")
        linked_df = pairs_df.filter("is_linked").select("node", "other")
        unresolved_df = pairs_df.join(linked_df, ["node", "other"], "anti")
        is_dense = (col("comparisons") > max_comparisons) & lit(level < FINEST_LEVEL)
        cube_points_df = points_df.withColumn("part", grid.cube(level))
        edge_dfs += [
            linked_df,
            _compare_points(unresolved_df.filter(~is_dense), cube_points_df, radius_km),
        ]
        dense_df = unresolved_df.filter(is_dense)
        if dense_df.isEmpty():
            break
        pairs_df = _subdivide_pairs(
            dense_df, cube_points_df.withColumn("inner", grid.cube(level + 1))
        )

    nodes_df = gridded_df.select(*events_df.columns, "node")
    return with_component(nodes_df, functools.reduce(DataFrame.union, edge_dfs)).drop(
        "node"
    )


def _find_candidate_pairs(
    points_df: DataFrame, grid: CubeGrid, radius_km: float, max_days: int
) -> DataFrame:
    """Return each candidate node pair once, using a coarser grid as the blocking key."""
    nodes_df = points_df.groupBy("node", "day", grid.cube().alias("part")).agg(
        cubes.bounding_box().alias("box"), count("*").alias("size")
    )
    corners_df = nodes_df.withColumns({axis: col(f"box.low_{axis}") for axis in AXES})
    block_grid = CubeGrid(12 * grid.side_km)
    expanded_df = block_grid.with_cubes_in_reach(
        corners_df, chord_km(radius_km) + grid.side_km, "block"
    )
    earlier_df = expanded_df.withColumn(
        "days_later", explode_offsets(0, max_days)
    ).selectExpr(
        "block", "day + days_later as day", "days_later", "node", "part", "box", "size"
    )
    later_df = corners_df.select(
        block_grid.cube(), "day", "node", "part", "box", "size"
    ).toDF("block", "day", "other", "other_part", "other_box", "other_size")
    return earlier_df.join(later_df, ["day", "block"]).filter(
        "days_later > 0 or node < other"
    )


def _prune_by_bounding_box(pairs_df: DataFrame, radius_km: float) -> DataFrame:
    """Drop pairs whose bounding boxes are beyond the radius and flag those entirely within it."""
    max_chord_km = chord_km(radius_km)
    return pairs_df.filter(
        cubes.least_distance("box", "other_box") <= max_chord_km
    ).select(
        "node",
        "part",
        "other",
        "other_part",
        (cubes.greatest_distance("box", "other_box") <= max_chord_km).alias(
            "is_linked"
        ),
        (col("size") * col("other_size")).alias("comparisons"),
    )


def _compare_points(
    pairs_df: DataFrame, cube_points_df: DataFrame, radius_km: float
) -> DataFrame:
    points_df = cube_points_df.select("node", "part", *POSITION_COLUMNS)
    return (
        pairs_df.join(points_df, ["node", "part"])
        .join(
            points_df.toDF("other", "other_part", *OTHER_POSITION),
            ["other", "other_part"],
        )
        .filter(distance_km(POSITION_COLUMNS, OTHER_POSITION) <= radius_km)
        .select("node", "other")
    )


def _subdivide_pairs(pairs_df: DataFrame, cube_points_df: DataFrame) -> DataFrame:
    subcubes_df = cube_points_df.groupBy("node", "part", "inner").agg(
        cubes.bounding_box().alias("box"), count("*").alias("size")
    )
    other_subcubes_df = subcubes_df.toDF(
        "other", "other_part", "other_inner", "other_box", "other_size"
    )
    return (
        pairs_df.join(subcubes_df, ["node", "part"])
        .join(other_subcubes_df, ["other", "other_part"])
        .withColumns({"part": col("inner"), "other_part": col("other_inner")})
    )
