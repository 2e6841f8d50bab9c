"""Spatial grid of cubes over Cartesian ``x``, ``y`` and ``z``, used to turn distance searches into equi-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    sequence,
    sqrt,
    struct,
    when,
)

from skyledger.functions.geo import to_cartesian

AXES = ("x", "y", "z")
CUBE_COLUMNS = ("cube_x", "cube_y", "cube_z")


def with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``z``. ``lon`` is undefined at the poles and is set to 0 there so equal positions match."""
    lon = when(F.abs("lat") == 90, 0.0).otherwise(col("lon").cast("double"))
    return points.withColumns(
        {"lat": col("lat").cast("double"), "lon": lon}
    ).withColumns(to_cartesian())


def with_cube(points: DataFrame, cube_side: Column | float) -> DataFrame:
    """Add the ``CUBE_COLUMNS`` that identify the cube containing each point."""
    return points.withColumns(
        {
            column: floor(col(axis) / cube_side)
            for column, axis in zip(CUBE_COLUMNS, AXES)
        }
    )


def explode_nearby_cubes(
    points: DataFrame, cube_side: Column | float, radius: Column | float
) -> DataFrame:
    """Explode each point to one row per cube within ``radius`` on every axis: at most 27 if ``cube_side >= radius``."""
    for column, axis in zip(CUBE_COLUMNS, AXES):
        first = floor((col(axis) - radius) / cube_side)
        last = floor((col(axis) + radius) / cube_side)
        points = points.withColumn(column, explode(sequence(first, last)))
    return points


def z_order() -> Column:
    """Return a position's Z-order (Morton) code by interleaving the bits of its coordinates."""
    # 21 bits per axis give a resolution of eight metres.
    bits = [
        f"shiftleft(bigint({axis} / 8) & {2**bit}, {2 * bit + index})"
        for index, axis in enumerate(AXES)
        for bit in range(21)
    ]
    return expr(" | ".join(bits))


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the ``low`` and ``high`` corners of a group's bounding box."""
    return [
        struct(*[F.min(axis).alias(axis) for axis in AXES]).alias("low"),
        struct(*[F.max(axis).alias(axis) for axis in AXES]).alias("high"),
    ]


def diagonal_length(extents: list[Column]) -> Column:
    """Return the diagonal length of a box with the given extents."""
    return sqrt(sum(extent * extent for extent in extents))
