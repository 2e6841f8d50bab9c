"""Queries on the raw readings."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalog.parsing import rejected_lines
from skyledger.catalog.quoted import parse_site_records
from skyledger.functions.geo import DEFAULT_BOX
from skyledger.functions.keys import reading_label
from skyledger.jobs.ingestion import (
    enrich,
    quarantine_observations,
    write_validated_lines,
)
from skyledger.plans.dataset import Dataset
from skyledger.readings import enrichment, export, quality, regions, tallies, validation
from skyledger.sources.inputs import read_observations
from skyledger.sources.scratch import create_scratch_folder


def scan_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the archive with the same SQL query as the batch job."""
    return read_observations(spark, Dataset(spark, sf_dir).path("observations"))


def preview_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return up to 1,000 observations from 2010 as a sanity check of the source."""
    return validation.preview(scan_query(spark, sf_dir), year=2010, limit=1000)


def type_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast usable observations to typed readings, with station IDs in the catalog format."""
    return validation.with_station_id(Dataset(spark, sf_dir).readings())


def observation_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine observations that fail validation and return them with their rejection reasons."""
    return quarantine_observations(
        Dataset(spark, sf_dir).table("observations"), create_scratch_folder(spark)
    ).read()


def ingest_export_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a JSON export into readings and quarantine tables, and return the union of both."""
    validated = export.screen_export_lines(
        Dataset(spark, sf_dir).text_lines("export_lines")
    )
    readings, quarantine = write_validated_lines(
        validated, create_scratch_folder(spark)
    )
    return quarantine.read().unionByName(readings.read(), allowMissingColumns=True)


def enrich_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich readings with station name and coordinates, quarantine unusable rows, and count unmatched rows."""
    dataset = Dataset(spark, sf_dir)
    return enrich(
        dataset.table("observations"), dataset.stations(), create_scratch_folder(spark)
    ).located


def enrich_by_service_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join readings to the catalog by site and date, which handles relocations and shared station numbers."""
    dataset = Dataset(spark, sf_dir)
    readings = validation.to_typed_readings(
        dataset.table("observations"), keep=["wban_number"]
    )
    return enrichment.locate_by_service_period(
        readings, parse_site_records(dataset.table("station_lines"))
    )


def unmatched_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the readings whose station has no valid catalog record."""
    dataset = Dataset(spark, sf_dir)
    return validation.with_station_id(
        enrichment.find_unmatched(dataset.readings(), dataset.stations())
    )


def count_unmatched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the readings whose station has no valid catalog record."""
    dataset = Dataset(spark, sf_dir)
    return enrichment.count_unmatched(dataset.readings(), dataset.stations())


def unmatched_station_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each unmatched station's reading count and whether its catalog record is missing or rejected."""
    dataset = Dataset(spark, sf_dir)
    return quality.diagnose_unmatched_stations(
        dataset.tallies(), rejected_lines(dataset.table("station_lines"))
    )


def observation_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the archive's data quality issues by year."""
    dataset = Dataset(spark, sf_dir)
    return quality.count_quality_issues_by_year(
        dataset.table("observations"), dataset.stations()
    )


def observation_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each enriched reading as a report line."""
    return (
        Dataset(spark, sf_dir)
        .located()
        .select("station_id", reading_label().alias("label"))
    )


def filter_within_tolerance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the enriched readings in the default bounding box's latitude band, at any longitude."""
    dataset = Dataset(spark, sf_dir)
    band = ("lat", DEFAULT_BOX.center_lat, DEFAULT_BOX.half_width)
    return regions.filter_readings_in_band(
        dataset.readings(), dataset.stations(), *band
    )


def filter_geo_box(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the enriched readings inside the default bounding box."""
    dataset = Dataset(spark, sf_dir)
    return regions.filter_readings_in_box(dataset.readings(), dataset.stations())


def region_temp_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the all-time minimum and maximum daily mean temperature inside the default bounding box."""
    dataset = Dataset(spark, sf_dir)
    return regions.box_extremes(dataset.readings(), dataset.stations())


def run_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the batch job's metrics in a dry run that writes nothing."""
    return Dataset(spark, sf_dir).tallies().agg(*tallies.run_metric_aggregates())


def area_temp_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum and maximum daily mean temperature for each target area."""
    dataset = Dataset(spark, sf_dir)
    return regions.area_extremes(
        dataset.readings(), dataset.stations(), dataset.table("target_areas")
    )
