"""Station catalog history, built from an initial snapshot and a change log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from skyledger.catalog.parsing import parse_station_records
from skyledger.operators.dedupe import greatest_per_key
from skyledger.operators.sequences import (
    with_range_bucket,
    with_next,
    with_position,
    with_previous,
)

STATION_ATTRIBUTES = ("name", "lat", "lon")
# The latest issued_at wins, with update_id as the tiebreaker. Both are null for initial snapshot records.
UPDATE_ORDER_COLUMNS = ("issued_at", "update_id")


def union_station_records(stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the initial station records with all parseable updates."""
    return stations.unionByName(
        parse_station_records(updates), allowMissingColumns=True
    )


def get_current_stations(stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert all updates into the station lookup. Updates replace or insert whole records and never delete."""
    return greatest_per_key(
        union_station_records(stations, updates), ["station_id"], UPDATE_ORDER_COLUMNS
    )


def get_effective_records(stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the effective record for each station and ``issued_at``."""
    return greatest_per_key(
        union_station_records(stations, updates),
        ["station_id", "issued_at"],
        ["update_id"],
    )


def classify_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each station in ``after`` with its ``change`` since ``before``: inserted, updated or unchanged."""
    previous = before.select("station_id", struct(*STATION_ATTRIBUTES).alias("earlier"))
    change_type = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") == struct(*STATION_ATTRIBUTES), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, "station_id", "left").select(
        "station_id", *STATION_ATTRIBUTES, "update_id", change_type.alias("change")
    )


def build_station_history(stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station names and coordinates, with numbered versions.

    Each version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means unbounded. An update
    that leaves the attributes unchanged does not create a version.
    """
    window_args = (["station_id"], "issued_at", col("piece"))
    records = with_range_bucket(
        get_effective_records(stations, updates), "station_id", "issued_at"
    )
    lagged = with_previous(records, *window_args, struct(*STATION_ATTRIBUTES))
    changes = lagged.filter(
        ~col("previous").eqNullSafe(struct(*STATION_ATTRIBUTES))
    ).drop("previous")
    versions = with_next(
        with_position(changes, *window_args), *window_args, col("issued_at")
    )
    return versions.select(
        "station_id",
        col("position").cast("int").alias("version"),
        *STATION_ATTRIBUTES,
        col("issued_at").alias("valid_from"),
        col("following").alias("valid_to"),
    )
