"""Distances, bearings and grids for coordinates in degrees."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    floor,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from foldspar.functions.columns import ColumnLike, column

EARTH_RADIUS_KM = 6371.0

# Cosine and sine of 45 and 30 degrees. The rotated features are defined using these three-decimal values.
COS_45, SIN_45 = 0.707, 0.707
COS_30, SIN_30 = 0.866, 0.5


class Point(NamedTuple):
    """A latitude and a longitude, in degrees."""

    lat: Column
    lon: Column

    @classmethod
    def of(cls, lat: ColumnLike, lon: ColumnLike) -> "Point":
        return cls(column(lat), column(lon))

    @classmethod
    def fixed(cls, lat: float | None, lon: float | None) -> "Point":
        return cls(lit(lat).cast("double"), lit(lon).cast("double"))


def haversine_km(
    origin: Point, target: Point, radius: float = EARTH_RADIUS_KM
) -> Column:
    """Return the great-circle distance in kilometres."""
    lat_term = sin(radians(target.lat - origin.lat) / 2) ** 2
    lon_term = sin(radians(target.lon - origin.lon) / 2) ** 2
    haversine = (
        lat_term + cos(radians(origin.lat)) * cos(radians(target.lat)) * lon_term
    )
    # Floating-point error can push the value above 1 for antipodal points, where asin is undefined.
    return 2 * radius * asin(when(haversine > 1, 1.0).otherwise(sqrt(F.abs(haversine))))


def manhattan_km(origin: Point, target: Point) -> Column:
    """Return the east-west distance at the origin's latitude plus the north-south distance."""
    east_west = haversine_km(origin, Point(origin.lat, target.lon))
    return east_west + haversine_km(origin, Point(target.lat, origin.lon))


def bearing_degrees(origin: Point, target: Point) -> Column:
    """Return the initial bearing from -180 to 180 degrees, where north is 0 and east is 90."""
    lat1 = radians(origin.lat)
    lat2 = radians(target.lat)
    delta_lon = radians(target.lon - origin.lon)
    east = sin(delta_lon) * cos(lat2)
    north = cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(delta_lon)
    return degrees(atan2(east, north))


def grid_cell(point: Point, cell_size: float) -> dict[str, Column]:
    """Return the point's ``lat_cell`` and ``lon_cell`` indices on a grid of ``cell_size``-degree cells."""
    return {
        "lat_cell": floor(point.lat / cell_size),
        "lon_cell": floor(point.lon / cell_size),
    }


def rotated_coordinate_features(point: Point) -> dict[str, Column]:
    """Project coordinates onto rotated axes so that trees with axis-aligned splits can learn diagonal boundaries."""
    return {
        "rot45": COS_45 * point.lat + SIN_45 * point.lon,
        "rot30_x": COS_30 * point.lat + SIN_30 * point.lon,
        "rot30_y": COS_30 * point.lon + SIN_30 * point.lat,
    }


def corner_features(point: Point, corners: dict[str, Point]) -> dict[str, Column]:
    """Return ``km_to_<corner>``, ``manhattan_to_<corner>`` and ``bearing_to_<corner>`` for each named corner."""
    metrics = {
        "km": haversine_km,
        "manhattan": manhattan_km,
        "bearing": bearing_degrees,
    }
    return {
        f"{metric}_to_{name}": func(point, corner)
        for metric, func in metrics.items()
        for name, corner in corners.items()
    }
