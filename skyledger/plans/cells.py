"""Queries on the cell table and on the row keys that a load would write to it."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalog.history import get_current_stations
from skyledger.catalog.lookup import with_place
from skyledger.cells import audit, layout, scans, sizing, versions
from skyledger.plans.dataset import Dataset


def geo_date_row_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a row key from the location and date of each enriched reading."""
    return layout.with_row_key(Dataset(spark, sf_dir).located()).select(
        "row_key", "station_id", "mean_temp"
    )


def latest_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the live version of every cell, with its value decoded."""
    return versions.decode_cell_values(
        versions.live_cells(Dataset(spark, sf_dir).table("stored_cells"))
    )


def cell_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every write that changed a cell, with the old and new values."""
    return versions.find_value_changes(Dataset(spark, sf_dir).table("stored_cells"))


def cells_to_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot the live cells into one typed record per location and date."""
    return layout.to_records(Dataset(spark, sf_dir).table("stored_cells"))


def aggregate_by_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, minimum and maximum of the live temperature values per location."""
    return scans.compute_extremes_by_place(Dataset(spark, sf_dir).table("stored_cells"))


def batch_prefix_scans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all requested row key prefix scans in one job."""
    return scans.summarise_prefix_scans(
        cells_to_records(spark, sf_dir), Dataset(spark, sf_dir).table("key_scans")
    )


def area_months_from_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate monthly temperatures for every target area directly from the cell table."""
    return scans.compute_area_monthly_temps(
        cells_to_records(spark, sf_dir), Dataset(spark, sf_dir).table("target_areas")
    )


def cell_table_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find malformed row keys, missing or unparseable cells, and unknown columns."""
    return audit.key_problems(Dataset(spark, sf_dir).table("stored_cells"))


def reconcile_sinks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List mismatches between the cell table and the warehouse table by station name and date."""
    return audit.reconcile_with_warehouse(
        cells_to_records(spark, sf_dir), Dataset(spark, sf_dir).table("stored_temps")
    )


def row_key_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the readings that would overwrite each other because they share a row key."""
    dataset = Dataset(spark, sf_dir)
    return audit.find_key_collisions(dataset.readings(), with_place(dataset.stations()))


def rekey_moved_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the row keys changed by catalog updates, flagging old keys that are still in use."""
    dataset = Dataset(spark, sf_dir)
    original_stations = dataset.stations()
    return audit.find_changed_keys(
        dataset.readings(),
        original_stations,
        get_current_stations(original_stations, dataset.table("station_updates")),
    )


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct stations, locations and row keys in a load, per year and overall."""
    return sizing.estimate_distinct_counts(Dataset(spark, sf_dir).located())


def approx_key_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the split keys that divide a load into 32 equally sized row key ranges."""
    dataset = Dataset(spark, sf_dir)
    return sizing.compute_split_keys(dataset.readings(), with_place(dataset.stations()))


def approx_hot_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find write hotspots: locations that receive at least one percent of all writes."""
    return sizing.find_write_hotspots(Dataset(spark, sf_dir).table("stored_cells"))
