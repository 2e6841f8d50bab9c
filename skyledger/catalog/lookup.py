"""Build the deduplicated station lookup and report ids with conflicting records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    struct,
    when,
)

from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.geo import (
    DEFAULT_BOX,
    Box,
    distance_m,
    grid_cell,
    is_valid_position,
)
from skyledger.functions.keys import format_place, station_number
from skyledger.operators.dedupe import greatest_per_key
from skyledger.operators.joins import lookup_join


def deduplicate_stations(records: DataFrame) -> DataFrame:
    """Keep one record per station id, choosing the greatest name, then latitude, then longitude."""
    # 0.0 and -0.0 compare equal but produce different row keys, so break ties on their string representation.
    with_tiebreaker = records.withColumn("spelling", concat_ws("|", "lat", "lon"))
    return greatest_per_key(
        with_tiebreaker, ["station_id"], ["name", "lat", "lon"]
    ).drop("spelling")


def with_station_number(stations: DataFrame) -> DataFrame:
    """Add ``station_number``, the numeric join key used by readings; null if the id has no numeric equivalent.

    Joining on it matches the same rows as joining on the string id, without formatting an id for every reading.
    """
    return stations.withColumn(
        "station_number", evaluate_once(station_number(col("station_id")))
    )


def with_place(stations: DataFrame) -> DataFrame:
    """Add ``place``, the coordinates in row key format."""
    return stations.withColumn("place", format_place())


def get_gridded_stations(stations: DataFrame) -> DataFrame:
    """Return stations with valid coordinates, adding their one-degree ``grid_lat`` and ``grid_lon``."""
    return stations.filter(is_valid_position()).withColumns(grid_cell())


def find_id_conflicts(records: DataFrame, bbox: Box = DEFAULT_BOX) -> DataFrame:
    """Report ids with conflicting records, how far their positions differ, and whether they straddle ``bbox``.

    ``max_shift_m`` is measured from the position kept by deduplication, and is null if any coordinates are invalid.
    """
    variants = records.groupBy("station_id", "name", "lat", "lon").agg(
        count("*").alias("lines")
    )
    conflicting_ids = (
        variants.groupBy("station_id")
        .agg(
            F.max(struct("name", "lat", "lon")).alias("kept"),
            count("*").alias("variants"),
        )
        .filter(col("variants") > 1)
    )
    max_shift_m = F.max(distance_m("kept.lat", "kept.lon", "lat", "lon"))
    return (
        lookup_join(variants, conflicting_ids, ["station_id"])
        .groupBy("station_id")
        .agg(
            F.sum("lines").alias("lines"),
            count_distinct("name").alias("names"),
            count_distinct("lat", "lon").alias("positions"),
            F.max("kept.name").alias("kept_name"),
            when(bool_and(is_valid_position()), max_shift_m).alias("max_shift_m"),
            (bool_or(bbox.contains()) & ~bool_and(bbox.contains())).alias(
                "straddles_box"
            ),
        )
    )
