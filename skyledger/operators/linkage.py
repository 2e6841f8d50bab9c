"""Single-linkage clustering of geographic positions, without enumerating the pairs inside a dense cluster."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from skyledger.functions.geo import chord_m, distance_m
from skyledger.operators.components import connected_components, relabel
from skyledger.operators.cubes import (
    AXES,
    CUBE_COLUMNS,
    bounding_box,
    diagonal_length,
    with_cartesian_coordinates,
    with_cube,
)
from skyledger.operators.dedupe import top_n_per_key
from skyledger.sources.scratch import materialize

# Maximum number of positions sampled per cube when comparing two cubes. If a partial sample is inconclusive,
# the cubes are subdivided and compared again.
REPRESENTATIVES_PER_CUBE = 16
# Positions closer than this are indistinguishable in double precision.
MIN_CUBE_SIDE_M = 1e-8


def cluster_by_distance(
    points: DataFrame, id_column: str, threshold_m: int
) -> DataFrame:
    """Assign each id an opaque ``group``, shared by all points connected through hops of at most ``threshold_m``.

    Space is partitioned into cubes small enough that all points in a cube are linked. The graph then has one node per
    cube rather than per point, and each cube has few neighbours.
    """
    radius = chord_m(threshold_m + 0.5)
    cube_side = 0.99 * radius / math.sqrt(3)
    cartesian_points = with_cartesian_coordinates(
        points.select(id_column, "lat", "lon")
    )
    sites = materialize(cartesian_points.drop(id_column).distinct())
    edges = _find_linked_cubes(sites, cube_side, radius, threshold_m).select(
        col("a").cast("string"), col("b").cast("string")
    )
    members = with_cube(cartesian_points, cube_side).select(
        id_column, struct(*CUBE_COLUMNS).cast("string").alias("group")
    )
    return relabel(members, "group", connected_components(edges))


def _find_linked_cubes(
    sites: DataFrame, cube_side: float, radius: float, threshold_m: int
) -> DataFrame:
    """Return the cube pairs (``a``, ``b``) that have sites within ``threshold_m`` of each other."""
    pairs = _pair_neighbouring_cubes(
        materialize(_summarise_cubes(sites, cube_side)), cube_side, radius
    )
    edge_dfs = []
    while True:
        comparisons = materialize(_compare(pairs, radius, threshold_m))
        edge_dfs.append(comparisons.filter("linked").select("a", "b"))
        unresolved = comparisons.filter(~col("linked")).join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        cube_side /= 2
        if cube_side < MIN_CUBE_SIDE_M or unresolved.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        pairs = _subdivide_cube_pairs(unresolved, _summarise_cubes(sites, cube_side))


def _summarise_cubes(sites: DataFrame, cube_side: float) -> DataFrame:
    """Return one ``summary`` per non-empty cube: its id, site count, bounding box and sampled sites (``witnesses``)."""
    members = with_cube(sites, cube_side).withColumn("id", struct(*CUBE_COLUMNS))
    boxes = members.groupBy("id").agg(count("*").alias("sites"), *bounding_box())
    sampled = top_n_per_key(
        members, ["id"], [xxhash64("lat", "lon")], REPRESENTATIVES_PER_CUBE
    )
    representatives = sampled.groupBy("id").agg(
        collect_list(struct("lat", "lon")).alias("witnesses")
    )
    return boxes.join(representatives, "id").select(struct("*").alias("summary"))


def _pair_neighbouring_cubes(
    summaries: DataFrame, cube_side: float, radius: float
) -> DataFrame:
    """Return each unordered cube pair within ``radius`` on every axis, with its ``left`` and ``right`` summaries."""
    probes = summaries.select(
        col("summary.id").alias("a"), col("summary").alias("left")
    )
    for column, axis in zip(CUBE_COLUMNS, AXES):
        lower = col("left.low")[axis] - radius
        upper = col("left.high")[axis] + radius
        probes = probes.withColumn(
            column,
            explode(sequence(floor(lower / cube_side), floor(upper / cube_side))),
        )
    probes = probes.select("a", "left", struct(*CUBE_COLUMNS).alias("b")).filter(
        col("a") < col("b")
    )
    return probes.join(
        summaries.select(col("summary.id").alias("b"), col("summary").alias("right")),
        "b",
    )


def _compare(pairs: DataFrame, radius: float, threshold_m: int) -> DataFrame:
    """Prune the cube pairs known to be too far apart, and flag those known to be ``linked``."""
    left, right = col("left"), col("right")

    def has_neighbour(site: Column) -> Column:
        return exists(
            right.witnesses,
            lambda other: distance_m(site.lat, site.lon, other.lat, other.lon)
            <= threshold_m,
        )

    gaps = [
        greatest(
            left.low[axis] - right.high[axis],
            right.low[axis] - left.high[axis],
            lit(0.0),
        )
        for axis in AXES
    ]
    compared = pairs.filter(diagonal_length(gaps) <= radius).withColumn(
        "linked", exists(left.witnesses, has_neighbour)
    )
    candidates = compared.filter(
        col("linked") | (greatest(left.sites, right.sites) > REPRESENTATIVES_PER_CUBE)
    )
    return candidates.select(
        "a", "b", left.id.alias("left_id"), right.id.alias("right_id"), "linked"
    )


def _subdivide_cube_pairs(pairs: DataFrame, octants: DataFrame) -> DataFrame:
    """Replace each cube pair with the pairs of their non-empty octants, at most 64 per input pair."""
    parent_id = struct(
        *[
            shiftright(col("summary.id")[column], 1).alias(column)
            for column in CUBE_COLUMNS
        ]
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            octants.select(parent_id.alias(f"{side}_id"), col("summary").alias(side)),
            f"{side}_id",
        )
    return pairs.select("a", "b", "left", "right")
