"""Bounding-box and radius joins on points, implemented as equi-joins on grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from skyledger.functions.geo import Box, band_bounds, to_cartesian, chord_m, distance_m
from skyledger.functions.numbers import is_finite
from skyledger.operators.cubes import (
    AXES,
    CUBE_COLUMNS,
    with_cube,
    explode_nearby_cubes,
)
from skyledger.operators.joins import lookup_join

# Tile sizes in degrees. Each bounding box is indexed in the finest grid where it is at most four tiles wide.
TILE_SIZES = (0.125, 0.5, 2.0, 8.0, 32.0, 128.0)


def _tile_index(degrees: Column) -> Column:
    """Return the tile index of a coordinate, clamping out-of-range values to the outermost tiles."""
    return floor(greatest(lit(-180.0), least(lit(180.0), degrees)) / col("tile_size"))


def join_points_to_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each point, given by 32-bit ``lat`` and ``lon``, to the ``area_id`` of every area that contains it.

    An area is a ``Box`` defined by the columns ``center_lat``, ``center_lon`` and ``half_width``. Areas with
    a null or non-finite parameter, or a non-positive half-width, match no points.
    """
    box = Box(col("center_lat"), col("center_lon"), col("half_width"))
    is_valid = (
        is_finite(box.center_lat)
        & is_finite(box.center_lon)
        & is_finite(box.half_width)
        & (box.half_width > 0)
    )
    tile_size = coalesce(
        *[when(box.half_width <= 2 * tile_size, tile_size) for tile_size in TILE_SIZES],
        lit(TILE_SIZES[-1])
    )
    area_tiles = areas.filter(is_valid).select(
        "area_id",
        "center_lat",
        "center_lon",
        "half_width",
        tile_size.alias("tile_size"),
    )
    for tile_col, center in (
        ("tile_lat", box.center_lat),
        ("tile_lon", box.center_lon),
    ):
        low, high = band_bounds(center, box.half_width)
        area_tiles = area_tiles.withColumn(
            tile_col, explode(sequence(_tile_index(low), _tile_index(high)))
        )

    point_tiles = points.withColumn("tile_size", explode(lit(list(TILE_SIZES))))
    point_tiles = point_tiles.withColumns(
        {"tile_lat": _tile_index(col("lat")), "tile_lon": _tile_index(col("lon"))}
    )
    join_keys = ["tile_size", "tile_lat", "tile_lon"]
    matched = lookup_join(point_tiles, area_tiles, join_keys, condition=box.contains())
    return matched.select("area_id", *points.columns)


def join_points_within_radius(
    points: DataFrame, centers: DataFrame, radius_m: int
) -> DataFrame:
    """Join points (``lat``, ``lon``) to the centres (``center_lat``, ``center_lon``) at most ``radius_m`` away.

    Returns the columns of both inputs plus ``distance_m``. All coordinates must be valid latitudes and longitudes.
    """
    max_chord_m = chord_m(radius_m + 1)
    center_cubes = centers.withColumns(
        {"lat": col("center_lat"), "lon": col("center_lon")}
    ).withColumns(to_cartesian())
    center_cubes = explode_nearby_cubes(center_cubes, max_chord_m, max_chord_m).select(
        *centers.columns, *CUBE_COLUMNS
    )
    point_cubes = with_cube(points.withColumns(to_cartesian()), max_chord_m).drop(*AXES)
    candidate_pairs = lookup_join(point_cubes, center_cubes, CUBE_COLUMNS).drop(
        *CUBE_COLUMNS
    )
    distances = candidate_pairs.withColumn(
        "distance_m", distance_m("lat", "lon", "center_lat", "center_lon")
    )
    return distances.filter(col("distance_m") <= radius_m)
