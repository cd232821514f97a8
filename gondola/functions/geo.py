"""Geospatial expressions using a spherical Earth model.

Positions are converted to Earth-centred Cartesian coordinates, in metres. The chord length between two points
increases monotonically with their great-circle distance, and a 3D grid needs no special cases for the poles
or the antimeridian.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, floor, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are in range. Null if one is missing, unless the other is out of range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude to Cartesian x, y and z."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    axis_distance = cos(lat_rad) * EARTH_RADIUS_M
    return (
        axis_distance * cos(lon_rad),
        axis_distance * sin(lon_rad),
        sin(lat_rad) * EARTH_RADIUS_M,
    )


def great_circle_distance_m(offsets: Iterable[Column]) -> Column:
    """Compute the great-circle distance between two points from their x, y and z ``offsets``, rounded to metres."""
    chord = sqrt(sum(F.pow(offset, 2) for offset in offsets))
    half_angle = asin(least(chord / (2 * EARTH_RADIUS_M), lit(1.0)))
    return floor(half_angle * (2 * EARTH_RADIUS_M) + 0.5).cast("int")
