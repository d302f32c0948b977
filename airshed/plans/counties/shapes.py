"""County boundary geometry: reverse geocoding, centres, areas and adjacency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_and,
    col,
    cos,
    flatten,
    radians,
    when,
)

from airshed.functions.geo import EARTH_RADIUS_KM, distance_km
from airshed.functions.parsing import parse_float32
from airshed.operators.point_in_polygon import explode_edges, with_enclosing_shape
from airshed.operators.proximity import pairs_within
from airshed.sources.tables import Source, read_table


def county_adjacency(spark: SparkSession, source: Source) -> DataFrame:
    """Return adjacent county pairs, in both directions, with their shared border length.

    Adjacent counties have identical vertices along their border, so an equi-join on border
    segments finds them. Counties that only touch at a corner are not adjacent.
    """
    shapes_df = read_table(
        spark, source, "county_shapes", "stcountyfp", "state", "rings"
    )
    segments_df = (
        explode_edges(shapes_df)
        .filter("tail != head")
        .selectExpr(
            "stcountyfp", "state", "least(tail, head) as a", "greatest(tail, head) as b"
        )
        .selectExpr(
            "stcountyfp", "state", "a.x as x1", "a.y as y1", "b.x as x2", "b.y as y2"
        )
        .distinct()
    )
    neighbour_segments_df = segments_df.withColumnsRenamed(
        {"stcountyfp": "neighbour_stcountyfp", "state": "neighbour_state"}
    )
    return (
        segments_df.join(neighbour_segments_df, ["x1", "y1", "x2", "y2"])
        .filter("stcountyfp != neighbour_stcountyfp")
        .groupBy("stcountyfp", "neighbour_stcountyfp")
        .agg(
            F.sum(distance_km(("y1", "x1"), ("y2", "x2"))).alias("border_km"),
            bool_and(col("state") == col("neighbour_state")).alias("same_state"),
        )
    )


def read_county_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Return only the county code pairs from `county_adjacency`."""
    return county_adjacency(spark, source).select("stcountyfp", "neighbour_stcountyfp")


def with_geocoded_county(
    df: DataFrame, shapes_df: DataFrame, where: Column | None = None
) -> DataFrame:
    """Reverse geocode the raw `latitude` and `longitude` strings, parsed as 32-bit floats.

    Adds `has_position`, which is true if both coordinates parse, and `located`: the `stcountyfp`,
    `state` and `county` containing the point, or null. Points on a border get the lowest county
    code. Only rows matching `where` are geocoded.
    """
    x = parse_float32("longitude", keep_nan=True)
    y = parse_float32("latitude", keep_nan=True)
    return with_enclosing_shape(
        df.withColumn("has_position", x.isNotNull() & y.isNotNull()),
        x if where is None else when(where, x),
        y,
        shapes_df.select("stcountyfp", "state", "county", "rings"),
        into="located",
    )


def compute_county_centres(shapes_df: DataFrame) -> DataFrame:
    """Replace `rings` with the `latitude` and `longitude` of each shape's bounding box centre."""
    vertices = flatten("rings")
    midpoints = {
        name: (array_min(vertices[axis]) + array_max(vertices[axis])) / 2
        for name, axis in (("latitude", "y"), ("longitude", "x"))
    }
    return shapes_df.withColumns(midpoints).drop("rings")


def join_nearby_counties(
    points_df: DataFrame, source: Source, radius_km: float
) -> DataFrame:
    """Join each point to every `stcountyfp` whose centre is within `radius_km`.

    The set of counties is fixed, so the fan-out per point is bounded regardless of input size.
    """
    shapes_df = read_table(
        points_df.sparkSession, source, "county_shapes", "stcountyfp", "rings"
    )
    centres_df = compute_county_centres(shapes_df)
    return pairs_within(
        points_df,
        centres_df,
        radius_km,
        cube_km=radius_km,
        others_measured_by=shapes_df,
    )


def compute_county_areas(shapes_df: DataFrame) -> DataFrame:
    """Compute each county's `area_km2` with the shoelace formula on a sinusoidal projection.

    The projection is equal-area. Holes are wound clockwise, so their signed area is subtracted.
    """

    def project_vertex(vertex_col: str) -> tuple[Column, Column]:
        latitude = radians(f"{vertex_col}.y")
        longitude = radians(f"{vertex_col}.x")
        return EARTH_RADIUS_KM * longitude * cos(latitude), EARTH_RADIUS_KM * latitude

    (x1, y1), (x2, y2) = project_vertex("tail"), project_vertex("head")
    edges_df = explode_edges(shapes_df.select("stcountyfp", "rings"))
    return edges_df.groupBy("stcountyfp").agg(
        F.sum((x1 + x2) * (y2 - y1) / 2).alias("area_km2")
    )
