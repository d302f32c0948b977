"""Geospatial functions for a spherical Earth. Positions are (latitude, longitude) in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    lit,
    nanvl,
    pmod,
    radians,
    sin,
    sqrt,
)

from airshed.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0

Position = tuple[ColumnOrName, ColumnOrName]
POSITION_COLUMNS: Position = ("latitude", "longitude")


def is_valid_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def distance_km(start: Position, end: Position) -> Column:
    """Compute the great-circle (haversine) distance, which is exactly 0 for equal positions."""
    delta_lat, delta_lon = (
        radians(as_column(end_deg) - as_column(start_deg))
        for start_deg, end_deg in zip(start, end)
    )
    cos_lat_product = cos(radians(start[0])) * cos(radians(end[0]))
    haversine = sin(delta_lat / 2) ** 2 + cos_lat_product * sin(delta_lon / 2) ** 2
    # For antipodal points, rounding error can push the sine just above 1, where asin is NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(haversine)), lit(math.pi / 2))


def bearing(start: Position, end: Position) -> Column:
    """Compute the initial great-circle bearing in degrees clockwise from north (-180 to 180)."""
    start_lat = radians(start[0])
    end_lat = radians(end[0])
    delta_lon = radians(as_column(end[1]) - as_column(start[1]))
    north_component = cos(start_lat) * sin(end_lat) - sin(start_lat) * cos(
        end_lat
    ) * cos(delta_lon)
    return degrees(atan2(sin(delta_lon) * cos(end_lat), north_component))


def angle_between(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the smaller angle between two bearings, e.g. 20 for 350 and 10."""
    return F.abs(pmod(as_column(first) - as_column(second) + 180, 360) - 180)


def to_cartesian(position: Position = POSITION_COLUMNS) -> dict[str, Column]:
    """Convert a position to Earth-centered `x`, `y` and `z` coordinates in km.

    These have no discontinuity at the poles or the antimeridian.
    """
    latitude, longitude = (radians(angle) for angle in position)
    axis_distance_km = EARTH_RADIUS_KM * cos(latitude)
    return {
        "x": axis_distance_km * cos(longitude),
        "y": axis_distance_km * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
