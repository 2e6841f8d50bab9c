"""Queries that run the load and maintenance jobs on copies of the stored tables and return the results."""

import uuid
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, octet_length

from skyledger.catalog.history import get_current_stations
from skyledger.catalog.lookup import with_place
from skyledger.cells import audit, layout, versions
from skyledger.jobs import archive, publishing
from skyledger.jobs import fan_out as fanning
from skyledger.jobs.etl import EtlOptions, run_etl
from skyledger.jobs.ingestion import quarantine_observations
from skyledger.jobs.recovery import ReadingStore
from skyledger.plans.dataset import Dataset
from skyledger.readings import warehouse
from skyledger.readings.enrichment import enrich_readings
from skyledger.readings.tallies import compute_station_stats
from skyledger.session import run_concurrently
from skyledger.sources.scratch import cached, materialize, create_scratch_folder
from skyledger.sources.table import Table, store

# 2012-01-01 00:00 UTC and 2006-12-03 02:15 UTC, in epoch milliseconds.
LOAD_VERSION_MS = 1_325_376_000_000
SNAPSHOT_CUTOFF_MS = 1_165_112_100_000
BACKFILL_YEAR = 2007


def _copy_cell_table(data: Dataset) -> Table:
    table = publishing.cell_table(data.spark, create_scratch_folder(data.spark))
    return table.replace(
        data.table("stored_cells").sortWithinPartitions("row_key"), partition="base"
    )


def _copy_warehouse_table(data: Dataset) -> Table:
    return publishing.warehouse_table(
        data.spark, create_scratch_folder(data.spark)
    ).replace(data.table("stored_temps"))


def _build_etl_options(data: Dataset) -> EtlOptions:
    (catalog_path, line_separator), cell_table, warehouse_table = run_concurrently(
        data.spark,
        lambda: data.text_files("station_lines"),
        lambda: _copy_cell_table(data),
        lambda: _copy_warehouse_table(data),
    )
    return EtlOptions(
        catalog=catalog_path,
        line_separator=line_separator,
        observations=data.path("observations"),
        cell_table=cell_table.path,
        warehouse_table=warehouse_table.path,
        reports=create_scratch_folder(data.spark),
        version_ms=LOAD_VERSION_MS,
    )


def weather_etl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full batch ETL job and return its summary."""
    return run_etl(spark, _build_etl_options(Dataset(spark, sf_dir)))


class _SimulatedFailure(Exception):
    """Raised to abort the first ETL attempt when simulating a restart."""


def _fail_after_cells(step: str) -> None:
    if step == "cells":
        raise _SimulatedFailure


def weather_etl_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inject a failure between the ETL job's two writes, rerun it, and return monthly counts for both outputs."""
    options = _build_etl_options(Dataset(spark, sf_dir))
    with suppress(_SimulatedFailure):
        run_etl(spark, options, after_step=_fail_after_cells)
    run_etl(spark, options)
    cell_records = layout.to_records(
        publishing.cell_table(spark, options.cell_table).read()
    )
    warehouse_rows = publishing.warehouse_table(spark, options.warehouse_table).read()
    return audit.compute_monthly_control_totals(
        cell_records, warehouse_rows, options.version_ms
    )


def _build_cells_to_load(data: Dataset, readings: DataFrame) -> DataFrame:
    return layout.to_cells(
        layout.with_row_key(enrich_readings(readings, with_place(data.stations()))),
        LOAD_VERSION_MS,
    )


def to_wide_column_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the two cells that a load would write for each enriched reading."""
    data = Dataset(spark, sf_dir)
    return versions.decode_cell_values(_build_cells_to_load(data, data.readings()))


def cell_load_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the stored values that a load would overwrite, and those that would shadow the incoming values."""
    data = Dataset(spark, sf_dir)
    stored = data.table("stored_cells")
    return audit.find_load_conflicts(
        stored,
        _build_cells_to_load(
            data, audit.filter_to_stored_dates(data.readings(), stored)
        ),
    )


def to_warehouse_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the warehouse row that a load would write for each enriched reading."""
    return warehouse.to_warehouse_rows(Dataset(spark, sf_dir).located())


def _build_outputs(data: Dataset, readings: DataFrame) -> fanning.FanOutResult:
    station_stats = compute_station_stats(readings, with_place(data.stations())).drop(
        "checksum"
    )
    return fanning.fan_out(readings, materialize(station_stats), LOAD_VERSION_MS)


def fan_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write cells and warehouse rows from a single archive scan, and return both with the observed metrics."""
    data = Dataset(spark, sf_dir)
    folder = create_scratch_folder(spark)
    with cached(data.readings()) as readings:
        outputs = _build_outputs(data, readings)
        cell_table, warehouse_table = run_concurrently(
            spark,
            lambda: publishing.cell_table(spark, f"{folder}/cells").replace(
                outputs.cells, partition="base"
            ),
            lambda: store(outputs.warehouse_rows, f"{folder}/warehouse"),
        )
    metric_rows = [
        (name, None if value is None else float(value))
        for name, value in outputs.metrics.get.items()
    ]
    metrics = spark.createDataFrame(metric_rows, "metric string, metric_value double")
    results = {
        "cells": versions.decode_cell_values(cell_table.read()),
        "warehouse": warehouse_table.read(),
        "metrics": metrics,
    }
    cells_df, warehouse_df, metrics_df = (
        df.select(lit(name).alias("output"), "*") for name, df in results.items()
    )
    return cells_df.unionByName(warehouse_df, allowMissingColumns=True).unionByName(
        metrics_df, allowMissingColumns=True
    )


def publish_cell_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all enriched readings into the cell table and return the latest version of each cell."""
    data = Dataset(spark, sf_dir)
    table, outputs = run_concurrently(
        spark,
        lambda: _copy_cell_table(data),
        lambda: _build_outputs(data, data.readings()),
    )
    publishing.publish_cells(table, outputs.cells, LOAD_VERSION_MS)
    return versions.decode_cell_values(versions.live_cells(table.read()))


def cells_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore a point-in-time snapshot of the cell table into a new table."""
    cells = Dataset(spark, sf_dir).table("stored_cells")
    return versions.decode_cell_values(
        publishing.snapshot_cells(
            cells, SNAPSHOT_CUTOFF_MS, create_scratch_folder(spark)
        ).read()
    )


def compact_cell_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the cell table, retaining the two latest versions of each cell."""
    compacted_cells = publishing.compact_cells(
        _copy_cell_table(Dataset(spark, sf_dir))
    ).read()
    return versions.decode_cell_values(
        compacted_cells.withColumn("value_bytes", octet_length("value"))
    )


def repair_cell_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fix decimal commas, quarantine cells with unrepairable row keys, and return the latest version of each cell."""
    table = publishing.repair_cells(
        _copy_cell_table(Dataset(spark, sf_dir)), create_scratch_folder(spark)
    )
    return versions.decode_cell_values(versions.live_cells(table.read()))


def publish_warehouse_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite the warehouse table with all enriched readings."""
    data = Dataset(spark, sf_dir)
    table, rows = run_concurrently(
        spark,
        lambda: _copy_warehouse_table(data),
        lambda: to_warehouse_rows(spark, sf_dir),
    )
    return publishing.publish_warehouse(table, rows).read()


def publish_named_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the stored rows, then the enriched readings, under one table name and query it after each load."""
    table = publishing.warehouse_table(spark, create_scratch_folder(spark))
    name = f"weather.daily_temps_{uuid.uuid4().hex}"
    agg_exprs = [
        count("*").alias("readings"),
        F.min("meanTemp").alias("min_temp"),
        F.max("meanTemp").alias("max_temp"),
    ]

    def publish_and_query(load_no: int, rows: DataFrame) -> DataFrame:
        publishing.publish_warehouse(table, rows, name)
        summary = spark.table(name).groupBy("stationName", "year").agg(*agg_exprs)
        return materialize(summary.select(lit(load_no).alias("load_no"), "*"))

    try:
        return publish_and_query(1, Dataset(spark, sf_dir).table("stored_temps")).union(
            publish_and_query(2, to_warehouse_rows(spark, sf_dir))
        )
    finally:
        # The Spark catalog entry must not outlive the scratch folder it points to.
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def backfill_warehouse_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill 2007 in the warehouse table, leaving other years unchanged."""
    data = Dataset(spark, sf_dir)
    table = _copy_warehouse_table(data)
    return publishing.backfill_year(
        table, data.table("observations"), data.stations(), BACKFILL_YEAR
    ).read()


def recover_unmatched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store unmatched readings, then replay those that match a station after the catalog updates."""
    data = Dataset(spark, sf_dir)
    stations = materialize(data.stations())
    store = ReadingStore(spark, create_scratch_folder(spark))
    store.load(data.readings(), stations)
    return store.replay(
        materialize(get_current_stations(stations, data.table("station_updates")))
    )


def merge_observation_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the archive deduplicated by site and day, then upsert new and corrected readings from the feed."""
    data = Dataset(spark, sf_dir)
    folder = create_scratch_folder(spark)
    table, _ = run_concurrently(
        spark,
        lambda: archive.write_archive(data.table("observations"), f"{folder}/archive"),
        lambda: quarantine_observations(
            data.table("observations"), f"{folder}/rejected_rows"
        ),
    )
    archive.merge_feed(
        table, data.table("observation_feed"), f"{folder}/rejected_messages"
    )
    return table.read().drop("sent_at")


def refresh_monthly_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the archive by month, merge the feed, and recompute only the affected station-months."""
    data = Dataset(spark, sf_dir)
    folder = create_scratch_folder(spark)
    table = archive.write_archive(data.table("observations"), f"{folder}/archive")
    summary = archive.write_summary(table, f"{folder}/summary")
    archive.merge_feed(
        table, data.table("observation_feed"), f"{folder}/rejected_messages"
    )
    archive.refresh_summary(summary, table, data.table("observation_feed"))
    return (
        summary.read()
        .withColumn("refreshed", isnotnull("refreshed_at"))
        .drop("refreshed_at")
    )
