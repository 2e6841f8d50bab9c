"""Apply catalog updates to the station lookup table and its history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger import schemas
from skyledger.catalog.history import (
    UPDATE_ORDER_COLUMNS,
    get_current_stations,
    build_station_history,
)
from skyledger.catalog.parsing import rejected_lines
from skyledger.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from skyledger.sources.table import Table, store

# Each station row records its source update, so that a late-arriving older update cannot overwrite it.
STORED_STATION_SCHEMA = build_schema(
    schemas.STATION_SCHEMA, issued_at=TIMESTAMP, update_id=BIGINT
)
REJECTED_UPDATE_SCHEMA = build_schema(schemas.STATION_UPDATE_SCHEMA, reason=STRING)


def station_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, STORED_STATION_SCHEMA)


def write_stations(stations: DataFrame, path: str) -> Table:
    """Initialize a station table from a lookup."""
    initial_df = stations.withColumns(
        {name: lit(None) for name in UPDATE_ORDER_COLUMNS}
    )
    return station_table(stations.sparkSession, path).replace(initial_df)


def merge_updates(table: Table, updates: DataFrame, quarantine_path: str) -> Table:
    """Upsert valid ``updates`` and quarantine malformed ones. Idempotent, and independent of order and batching."""
    quarantine = Table(table.spark, quarantine_path, REJECTED_UPDATE_SCHEMA)
    rejected_df = schemas.conform_to_schema(
        rejected_lines(updates), REJECTED_UPDATE_SCHEMA
    )
    quarantine.replace(
        rejected_df.union(quarantine.read()).distinct()
        if quarantine.exists()
        else rejected_df
    )
    return table.replace(get_current_stations(table.read(), updates))


def write_history(stations: DataFrame, updates: DataFrame, path: str) -> Table:
    """Overwrite the station history table at ``path``."""
    return store(build_station_history(stations, updates), path)
