"""Nearest-neighbour search and spatial clustering of stations. Stations with invalid coordinates are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from skyledger.functions.geo import is_valid_position
from skyledger.operators.joins import lookup_join
from skyledger.operators.linkage import cluster_by_distance
from skyledger.operators.nearest import find_nearest_neighbours
from skyledger.sources.scratch import materialize


def find_station_neighbours(stations: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbours of each station, with no distance limit."""
    return find_nearest_neighbours(
        stations.filter(is_valid_position()), "station_id", k
    )


def group_colocated_stations(
    stations: DataFrame, max_distance_m: int = 500
) -> DataFrame:
    """Group stations into physical sites by single-linkage clustering, linking those at most ``max_distance_m`` apart.

    The ``group_id`` is the smallest station id in the group.
    """
    positions = materialize(
        stations.filter(is_valid_position()).select("station_id", "lat", "lon")
    )
    members = cluster_by_distance(positions, "station_id", max_distance_m)
    groups = members.groupBy("group").agg(
        F.min("station_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["group"]).drop("group")
