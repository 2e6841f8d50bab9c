"""Write and maintain the published tables."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, when

from skyledger import schemas
from skyledger.catalog.lookup import get_gridded_stations
from skyledger.cells.layout import range_partition_by_key
from skyledger.cells.repair import repair_and_validate_cells
from skyledger.cells.versions import get_cells_as_of, get_latest_versions
from skyledger.climate.months import explode_to_days
from skyledger.functions.dates import FIRST_YEAR, LAST_YEAR
from skyledger.operators.screening import accepted, filter_rejected
from skyledger.readings.enrichment import enrich_readings
from skyledger.readings.validation import to_typed_readings
from skyledger.readings.warehouse import to_warehouse_rows
from skyledger.schemas import BOOLEAN, DATE, DOUBLE, FLOAT, INT, STRING, build_schema
from skyledger.sources.table import Table

UNDATED = "undated"
# Sorted keys share long prefixes, so Parquet v2 delta encoding only has to store their suffixes.
SORTED_KEY_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary#row_key": "false",
}
SNAPSHOT_CELL = build_schema(schemas.CELL_SCHEMA, superseded=BOOLEAN)
REJECTED_CELL = build_schema(schemas.CELL_SCHEMA, reason=STRING)
LOCATED_DAY = build_schema(
    station_id=STRING,
    obs_date=DATE,
    mean_temp=DOUBLE,
    name=STRING,
    lat=FLOAT,
    lon=FLOAT,
    grid_lat=INT,
    grid_lon=INT,
)


def cell_table(spark: SparkSession, path: str) -> Table:
    """Return the cell table at ``path``, partitioned by load, with files sorted by row key."""
    return Table(
        spark,
        path,
        schemas.CELL_SCHEMA,
        partition_by="load",
        options=SORTED_KEY_OPTIONS,
    )


def warehouse_table(spark: SparkSession, path: str) -> Table:
    """Return the warehouse table at ``path``, partitioned by year. Null and out-of-range years share one partition."""
    period = when(
        col("year").between(FIRST_YEAR, LAST_YEAR), col("year").cast("string")
    ).otherwise(UNDATED)
    return Table(spark, path, schemas.WAREHOUSE_ROW_SCHEMA, "period", period)


def replace_cells(table: Table, cells: DataFrame) -> Table:
    """Overwrite a cell table with ``cells``, creating it if it does not exist."""
    return table.replace(range_partition_by_key(cells), partition="base")


def publish_cells(
    table: Table, cells: DataFrame, version_ms: int, load_id: str | None = None
) -> None:
    """Append ``cells``, already sorted by row key, as a new load. The cell table must exist.

    Republishing the same cells never changes a live cell. Republishing with the same ``load_id`` is a no-op.
    """
    partition = f"{version_ms}-{load_id or uuid.uuid4().hex}"
    if not table.has_partition(partition):
        table.write_partition(partition, cells)


def compact_cells(table: Table, keep_versions: int = 2) -> Table:
    """Compact a cell table into one sorted load, dropping duplicates and excess versions. Pause other writers first."""
    return replace_cells(table, get_latest_versions(table.read(), keep_versions))


def repair_cells(table: Table, quarantine_path: str) -> Table:
    """Rewrite a cell table with decimal commas fixed, and quarantine cells whose keys cannot be repaired.

    The quarantine is written first, partitioned by table version, so an interrupted repair loses no cells
    and a retry does not quarantine duplicates. Pause other writers while this runs.
    """
    validated_df = repair_and_validate_cells(table.read())
    quarantine = Table(
        table.spark, quarantine_path, REJECTED_CELL, "repair"
    ).create_if_missing()
    quarantine.write_partition(table.version(), filter_rejected(validated_df))
    return replace_cells(table, accepted(validated_df))


def snapshot_cells(cells: DataFrame, cutoff_ms: int, path: str) -> Table:
    """Write a snapshot of the cells as of ``cutoff_ms`` to a new cell table with an extra ``superseded`` column."""
    snapshot = replace(cell_table(cells.sparkSession, path), schema=SNAPSHOT_CELL)
    return replace_cells(snapshot, get_cells_as_of(cells, cutoff_ms))


def publish_warehouse(table: Table, df: DataFrame, name: str | None = None) -> Table:
    """Create or overwrite the warehouse table with ``df``, and register it in the catalog if ``name`` is given."""
    write_metrics = Observation()
    table.replace(df, written=write_metrics)
    if not write_metrics.get["rows"]:
        # Spark writes no files for empty input, which would leave other Parquet readers without a schema.
        table.write_partition(UNDATED, df.limit(0))
    if name:
        table.register(name)
    return table


def backfill_year(
    table: Table, observations: DataFrame, stations: DataFrame, year: int
) -> Table:
    """Reload one year of an existing warehouse table. Other years are neither read nor rewritten."""
    if not FIRST_YEAR <= year <= LAST_YEAR:
        raise ValueError(
            f"only the years {FIRST_YEAR} to {LAST_YEAR} can be reloaded alone"
        )
    df = to_warehouse_rows(
        enrich_readings(
            to_typed_readings(observations.filter(col("year") == year)), stations
        )
    )
    write_metrics = Observation()
    table.overwrite_partitions(df, written=write_metrics)
    if not write_metrics.get["rows"]:
        # Dynamic partition overwrite only replaces partitions that receive rows, so clear an empty year explicitly.
        table.write_partition(year, df.limit(0))
    return table


def publish_located_series(months: DataFrame, stations: DataFrame, path: str) -> Table:
    """Overwrite ``path`` with daily rows for stations with valid coordinates, adding name, position and grid cell.

    The table is partitioned by year, and each file covers one range of grid cells. Only monthly rows are shuffled.
    """
    range_cols = ["year", "grid_lat", "grid_lon", "station_id"]
    partitioned_df = months.join(
        get_gridded_stations(stations), "station_id"
    ).repartitionByRange(*range_cols)
    daily_df = explode_to_days(partitioned_df).sortWithinPartitions(
        *range_cols, "obs_date"
    )
    return Table(
        months.sparkSession, path, build_schema(LOCATED_DAY, year=INT), "year"
    ).replace(daily_df)
