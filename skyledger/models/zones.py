"""Climate zones: k-means over the stations' yearly temperature profiles."""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    count_if,
    from_json,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from skyledger.climate.summaries import compute_normals
from skyledger.functions.numbers import array_sum
from skyledger.operators.sequences import with_running_total

MONTHS = 12


class _Assignment(NamedTuple):
    zone: Column
    means: dict[int, list[float]]
    moved: int


def climate_zones(
    months: DataFrame, num_zones: int = 6, tolerance: float = 0.01
) -> DataFrame:
    """Assign each station with data for all twelve months a ``zone`` and its ``distance`` to the zone's centroid.

    Lloyd's algorithm is initialised with equal-sized zones ordered by mean temperature. This needs no random seed, and
    since no iteration increases the squared error, the result is never worse than the initial split. It stops when the
    fraction of stations that would change zone is at most ``tolerance``. Each iteration collects one centroid per zone.
    """
    profiles, num_stations = with_running_total(
        _build_station_profiles(months), ["warmth", "station_id"], lit(1)
    )
    if num_stations == 0:
        return profiles.select(
            "station_id", lit(0).alias("zone"), lit(0.0).alias("distance")
        )
    centroid = array(*[avg(col("profile")[index]) for index in range(MONTHS)]).alias(
        "mean"
    )

    def assign_zones(zone: Column, previous_zone: Column) -> _Assignment:
        by_zone = profiles.withColumns({"zone": zone, "before": previous_zone}).groupBy(
            "zone"
        )
        rows = by_zone.agg(
            centroid, count_if(col("zone") != col("before")).alias("moved")
        ).collect()
        return _Assignment(
            zone, {row.zone: row.mean for row in rows}, sum(row.moved for row in rows)
        )

    def run_iteration(assignment: _Assignment) -> _Assignment:
        return assign_zones(_nearest_zone(assignment.means), assignment.zone)

    initial_zone = _equal_size_bucket(col("running_total") - 1, num_stations, num_zones)
    current = run_iteration(assign_zones(initial_zone, initial_zone))
    while (updated := run_iteration(current)).moved > tolerance * num_stations:
        current = updated

    distance = F.filter(
        _centroid_distances(current.means), lambda entry: entry["zone"] == col("zone")
    )[0]["distance"]
    return profiles.withColumn("zone", current.zone).select(
        "station_id", "zone", distance.alias("distance")
    )


def _build_station_profiles(months: DataFrame) -> DataFrame:
    """Build a ``profile`` of monthly normals and its sum, ``warmth``, for each station that has all twelve."""
    profile = sort_array(collect_list(struct("month", "avg_temp")))["avg_temp"].alias(
        "profile"
    )
    complete_profiles = (
        compute_normals(months)
        .groupBy("station_id")
        .agg(profile)
        .filter(F.size("profile") == MONTHS)
    )
    return complete_profiles.withColumn("warmth", array_sum("profile"))


def _equal_size_bucket(index: Column, num_rows: int, num_buckets: int) -> Column:
    """Map indexes below ``num_rows`` to equal-sized buckets, spreading the remainder over the first buckets."""
    size, remainder = divmod(num_rows, num_buckets)
    in_larger_bucket = index < remainder * (size + 1)
    return (
        when(in_larger_bucket, index / (size + 1))
        .otherwise((index - remainder) / max(size, 1))
        .cast("int")
    )


def _nearest_zone(centroids: dict[int, list[float]]) -> Column:
    """Return the zone whose centroid is nearest to ``profile``, breaking ties by the lowest zone number."""
    return array_min(_centroid_distances(centroids))["zone"]


def _centroid_distances(centroids: dict[int, list[float]]) -> Column:
    """Return an array with the ``distance`` from ``profile`` to the centroid of each ``zone``.

    The centroids are passed as a single literal so that every iteration reuses the same generated code.
    """
    centroids_json = json.dumps(
        [{"zone": zone, "mean": mean} for zone, mean in centroids.items()]
    )

    def distance_to(centroid: Column) -> Column:
        squared_diffs = zip_with(
            "profile", centroid["mean"], lambda value, mean: F.pow(value - mean, 2)
        )
        return struct(
            sqrt(array_sum(squared_diffs)).alias("distance"),
            centroid["zone"].alias("zone"),
        )

    return transform(
        from_json(lit(centroids_json), "array<struct<zone: int, mean: array<double>>>"),
        distance_to,
    )
