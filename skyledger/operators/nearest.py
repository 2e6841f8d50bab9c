"""Exact k-nearest-neighbour search on the globe, at a cost that is independent of spatial skew."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    lag,
    least,
    lit,
    log2,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from skyledger.functions.geo import chord_m, distance_m
from skyledger.operators.cubes import (
    AXES,
    CUBE_COLUMNS,
    diagonal_length,
    with_cartesian_coordinates,
    with_cube,
    explode_nearby_cubes,
    z_order,
)
from skyledger.operators.dedupe import top_n_per_key
from skyledger.operators.joins import lookup_join
from skyledger.operators.sequences import with_range_bucket
from skyledger.sources.scratch import materialize

# Distances are compared in whole metres, so a point slightly beyond the last neighbour may still tie with it.
TIE_MARGIN_M = 1.1
# Dense cubes are detected from a 1-in-N sample of sites. This only affects join salting, never the result.
SAMPLING = 50


def find_nearest_neighbours(
    points: DataFrame,
    id_column: str,
    k: int,
    within: Sequence[str] = (),
    max_distance_m: float = math.inf,
) -> DataFrame:
    """Find each point's ``k`` nearest other points in the same ``within`` group, breaking ties by the smaller id.

    ``points`` must have ids that are unique per group and a valid ``lat`` and ``lon``. Returns the ``within`` columns,
    the id, ``neighbour_rank``, ``neighbour_id`` and ``distance_m``.

    Co-located points are grouped into one site and searched once. The adjacent sites on a Z-order curve give an upper
    bound on a site's search radius. It is compared only with the sites in that radius, using a grid of cubes sized to
    match: from metres in a dense cluster to a hemisphere for a remote island.
    """
    site_keys = [*within, "lat", "lon"]
    k_with_self = k + 1
    cartesian_points = with_cartesian_coordinates(
        materialize(points.select(*site_keys, id_column))
    )

    # However many points share a site, only its k + 1 smallest ids can be selected as neighbours.
    eligible_points = top_n_per_key(
        cartesian_points, site_keys, [id_column], k_with_self
    )
    sites = eligible_points.groupBy(*site_keys, *AXES).agg(
        collect_list(id_column).alias("ids")
    )
    query_sites = materialize(
        _with_search_radius(sites, within, k_with_self, chord_m(max_distance_m)),
        spread=True,
    )

    pairs = _pair_sites_within_radius(query_sites, within)
    pair_distances = pairs.withColumn(
        "distance_m", distance_m("lat", "lon", "other.lat", "other.lon")
    )
    candidates = pair_distances.filter(col("distance_m") <= max_distance_m).select(
        *site_keys, "distance_m", explode("other.ids").alias("neighbour_id")
    )
    nearest = top_n_per_key(
        candidates, site_keys, ["distance_m", "neighbour_id"], k_with_self
    )
    sorted_neighbours = sort_array(collect_list(struct("distance_m", "neighbour_id")))
    site_neighbours = nearest.groupBy(*site_keys).agg(
        sorted_neighbours.alias("shortlist")
    )

    without_self = F.slice(
        F.filter("shortlist", lambda entry: entry.neighbour_id != col(id_column)), 1, k
    )
    neighbours = lookup_join(cartesian_points, site_neighbours, site_keys).select(
        *within, id_column, posexplode(without_self)
    )
    rank = (col("pos") + 1).alias("neighbour_rank")
    return materialize(
        neighbours.select(
            *within, id_column, rank, "col.neighbour_id", "col.distance_m"
        ),
        spread=True,
    )


def _with_search_radius(
    sites: DataFrame, within: Sequence[str], k: int, max_radius: float
) -> DataFrame:
    """Add ``reach``, a radius covering a site's ``k`` nearest points, and the ``level`` of cubes at least that wide."""
    bucketed = with_range_bucket(
        sites.withColumn("curve", z_order()), *within, "curve", *AXES
    )
    curve_window = Window.partitionBy(*within, "piece").orderBy("curve", *AXES)
    adjacent = array(
        *[lag(struct(*AXES), offset).over(curve_window) for offset in range(1 - k, k)]
    )
    distances = transform(
        "adjacent",
        lambda other: diagonal_length([col(axis) - other[axis] for axis in AXES]),
    )
    # The first sorted distance is to the site itself. Nulls come from offsets past the end of the curve.
    radius = (
        least(get(array_sort(distances), k - size("ids")), lit(max_radius))
        + TIE_MARGIN_M
    )
    with_radius = bucketed.withColumn("adjacent", adjacent).select(
        *sites.columns, radius.alias("reach")
    )
    return with_radius.withColumn("level", ceil(log2("reach")).cast("int"))


def _pair_sites_within_radius(sites: DataFrame, within: Sequence[str]) -> DataFrame:
    """Pair each site with every ``other`` site within its search radius, including itself."""
    join_keys = [*within, "level", *CUBE_COLUMNS]
    cube_side = F.pow(2.0, "level")
    levels = lit(
        [level for (level,) in sites.select("level").distinct().collect()]
    ).cast("array<int>")

    def assign_cubes_per_level(df: DataFrame) -> DataFrame:
        return with_cube(df.withColumn("level", explode(levels)), cube_side)

    probes = explode_nearby_cubes(sites.drop("ids"), cube_side, col("reach"))
    candidates = assign_cubes_per_level(sites).select(
        *join_keys, struct("lat", "lon", *AXES, "ids").alias("other")
    )
    sampled = assign_cubes_per_level(sites.filter(F.hash(*AXES) % SAMPLING == 0))
    estimated_counts = sampled.groupBy(*join_keys).agg(
        (count("*") * SAMPLING).alias("count")
    )
    is_within_radius = diagonal_length(
        [col(axis) - col("other")[axis] for axis in AXES]
    ) <= col("reach")
    return lookup_join(
        candidates,
        probes,
        join_keys,
        condition=is_within_radius,
        key_counts=estimated_counts,
    )
