"""Queries that run a streaming job over the whole feed and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.cells.versions import decode_cell_values, live_cells
from skyledger.jobs.publishing import cell_table
from skyledger.plans.dataset import Dataset
from skyledger.sources.scratch import create_scratch_folder
from skyledger.streaming import conditions, monitoring, publishing

FEED = "observation_feed"


def stream_publish_outputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish incoming readings to a cell table and a warehouse table, and return the live cells."""
    dataset = Dataset(spark, sf_dir)
    scratch_dir = create_scratch_folder(spark)
    cells = cell_table(spark, f"{scratch_dir}/cells").create_if_missing()
    return decode_cell_values(
        live_cells(
            publishing.build_publish_job(
                dataset.stream(FEED), dataset.stations(), cells, scratch_dir
            ).catch_up()
        )
    )


def stream_enrich_with_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich incoming readings with the station record as of their send time, applying catalog updates."""
    dataset = Dataset(spark, sf_dir)
    scratch_dir = create_scratch_folder(spark)
    job = publishing.build_enrichment_job(
        dataset.stream(FEED),
        dataset.stream("station_updates"),
        dataset.stations(),
        scratch_dir,
    )
    return job.catch_up().select(
        "message_id", "station_id", "mean_temp", "name", "lat", "lon"
    )


def stream_region_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running metrics: rejected and unmatched counts, and temperature extremes in the default bounding box."""
    dataset = Dataset(spark, sf_dir)
    return monitoring.build_running_totals_job(
        dataset.stream(FEED), dataset.stations(), create_scratch_folder(spark)
    ).catch_up()


def stream_feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count messages, stations and data quality issues in 24-hour windows that slide every six hours."""
    dataset = Dataset(spark, sf_dir)
    return monitoring.build_feed_health_job(
        dataset.stream(FEED), dataset.stations(), create_scratch_folder(spark)
    ).catch_up()


def stream_route_late_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate messages and route each to an on-time, late, future or invalid folder."""
    routed = monitoring.build_delay_routing_job(
        Dataset(spark, sf_dir).stream(FEED), create_scratch_folder(spark)
    ).catch_up()
    return routed.select("message_id", "sent_at", "route", "delay_days")


def stream_reporting_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each station's messages with a 36-hour inactivity gap."""
    return monitoring.build_reporting_sessions_job(
        Dataset(spark, sf_dir).stream(FEED), create_scratch_folder(spark)
    ).catch_up()


def stream_current_conditions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a table of the latest reading for each station."""
    dataset = Dataset(spark, sf_dir)
    return conditions.build_current_conditions_job(
        dataset.stream(FEED), dataset.stations(), create_scratch_folder(spark)
    ).catch_up()


def stream_grid_daily_temps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain daily temperature aggregates per grid cell, with corrections superseding earlier readings."""
    dataset = Dataset(spark, sf_dir)
    return conditions.build_daily_map_job(
        dataset.stream(FEED), dataset.stations(), create_scratch_folder(spark)
    ).catch_up()


def stream_record_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an alert for each reading outside its station's historical range for that calendar month."""
    dataset = Dataset(spark, sf_dir)
    return conditions.build_record_alerts_job(
        dataset.stream(FEED), dataset.months(), create_scratch_folder(spark)
    ).catch_up()
