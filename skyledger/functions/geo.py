"""Geospatial helpers. These functions read the ``lat`` and ``lon`` columns by default."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_M = 6_371_000


def band_bounds(
    center: Column | float, half_width: Column | float
) -> tuple[Column, Column]:
    """Return the lower and upper bounds around ``center``, computed as 32-bit floats to match the coordinates."""
    center = lit(center).cast("float")
    half_width = lit(half_width).cast("float")
    return center - half_width, center + half_width


def within_tolerance(
    value: Column, center: Column | float, half_width: Column | float
) -> Column:
    """Check that a 32-bit ``value`` is within ``half_width`` of ``center``, excluding the bounds."""
    low, high = band_bounds(center, half_width)
    return (value > low) & (value < high)


@dataclass(frozen=True)
class Box:
    """A square in degrees, defined by literals or columns. Bounds are exclusive and do not wrap at the antimeridian."""

    center_lat: Column | float
    center_lon: Column | float
    half_width: Column | float

    def contains(self, lat: str = "lat", lon: str = "lon") -> Column:
        lat_in_bounds = within_tolerance(col(lat), self.center_lat, self.half_width)
        return lat_in_bounds & within_tolerance(
            col(lon), self.center_lon, self.half_width
        )


# One degree in every direction from midtown Manhattan.
DEFAULT_BOX = Box(40.753876, -73.978777, 1.0)


def is_valid_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that latitude and longitude are within their valid ranges, inclusive."""
    return col(lat).between(-90, 90) & col(lon).between(-180, 180)


def grid_cell() -> dict[str, Column]:
    """Return the south-west corner of the one-degree grid cell containing a valid position, for ``withColumns``."""
    return {
        "grid_lat": least(floor("lat"), lit(89)).cast("int"),
        "grid_lon": wrap_longitude(floor("lon")),
    }


def wrap_longitude(degrees: Column) -> Column:
    """Wrap an integer longitude into the range [-180, 179]."""
    return (pmod(degrees + 180, 360) - 180).cast("int")


def distance_m(
    lat_a: Column | str, lon_a: Column | str, lat_b: Column | str, lon_b: Column | str
) -> Column:
    """Compute the great-circle distance using the haversine formula, rounded to the nearest metre."""
    lat_a, lon_a, lat_b, lon_b = (
        radians(degrees) for degrees in (lat_a, lon_a, lat_b, lon_b)
    )
    lat_term = F.pow(sin((lat_b - lat_a) / 2), 2)
    lon_term = cos(lat_a) * cos(lat_b) * F.pow(sin((lon_b - lon_a) / 2), 2)
    return floor(
        2 * EARTH_RADIUS_M * asin(least(sqrt(lat_term + lon_term), lit(1.0))) + 0.5
    )


def to_cartesian() -> dict[str, Column]:
    """Convert a position to Cartesian ``x``, ``y`` and ``z`` in metres, for ``withColumns``.

    Cartesian coordinates need no special handling at the antimeridian or the poles. The origin is a corner of the
    Earth's bounding cube, so all coordinates are non-negative.
    """
    lat, lon = radians("lat"), radians("lon")
    unit_vector = {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}
    return {axis: (value + 1) * EARTH_RADIUS_M for axis, value in unit_vector.items()}


def chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)
