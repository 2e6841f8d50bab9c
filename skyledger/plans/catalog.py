"""Queries on the station catalog."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalog import history, lookup, parsing, proximity, quoted
from skyledger.functions.keys import station_label
from skyledger.jobs.ingestion import write_validated_lines
from skyledger.jobs.stations import merge_updates, write_stations, write_history
from skyledger.operators.screening import accepted
from skyledger.plans.dataset import Dataset
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.table import store


def scan_text_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the catalog's text files, one row per line."""
    return Dataset(spark, sf_dir).text_lines("station_lines")


def drop_header_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the catalog's header lines, the first stage of cleaning."""
    return parsing.drop_headers(Dataset(spark, sf_dir).table("station_lines"))


def split_fixed_arity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split catalog lines into raw fields, keeping only lines with exactly eleven fields."""
    valid_lines = accepted(parsing.split_fields(drop_header_lines(spark, sf_dir)))
    return valid_lines.select(
        *[parsing.field(name).alias(name) for name in parsing.FIELDS]
    )


def _parse_unquoted_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parsing.extract_station_fields(
        parsing.split_fields(drop_header_lines(spark, sf_dir))
    )


def extract_unquoted_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the id, name and coordinate strings from catalog lines, with their quotes stripped."""
    return accepted(_parse_unquoted_fields(spark, sf_dir)).drop("line", "fields")


def drop_missing_coordinates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stations that have both coordinates, whether or not those parse as numbers."""
    return accepted(
        parsing.flag_missing_coordinates(_parse_unquoted_fields(spark, sf_dir))
    ).drop("line", "fields")


def cast_coordinates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid station's coordinates both as raw strings and as numbers."""
    parsed = parsing.cast_coordinates(
        parsing.flag_missing_coordinates(_parse_unquoted_fields(spark, sf_dir))
    )
    return accepted(parsed).drop("line", "fields")


def ingest_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the catalog's text files into station records, and quarantine malformed lines."""
    validated = parsing.screen_lines(scan_text_lines(spark, sf_dir))
    return (
        write_validated_lines(validated, create_scratch_folder(spark))
        .accepted.read()
        .drop("line")
    )


def ingest_stations_quoted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the catalog as quoted CSV, with WBAN numbers, elevations and service dates; quarantine malformed lines."""
    validated = quoted.screen_csv_lines(scan_text_lines(spark, sf_dir))
    return (
        write_validated_lines(validated, create_scratch_folder(spark))
        .accepted.read()
        .drop("line")
    )


def station_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine malformed catalog lines, each with its rejection reason."""
    rejected = parsing.rejected_lines(Dataset(spark, sf_dir).table("station_lines"))
    return store(rejected, create_scratch_folder(spark)).read()


def station_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the catalog to one whole record per station id, for enriching readings with locations."""
    return Dataset(spark, sf_dir).stations()


def station_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format a report label for each station."""
    return lookup.with_place(station_lookup(spark, sf_dir)).select(
        "station_id", station_label().alias("label")
    )


def station_id_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the station ids whose catalog records have conflicting names or positions."""
    return lookup.find_id_conflicts(
        parsing.parse_station_records(Dataset(spark, sf_dir).table("station_lines"))
    )


def merge_station_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the lookup table, upsert the station updates, and classify the change to each station."""
    dataset = Dataset(spark, sf_dir)
    scratch_folder = create_scratch_folder(spark)
    table = write_stations(dataset.stations(), f"{scratch_folder}/stations")
    original_stations = table.read()
    merge_updates(
        table, dataset.table("station_updates"), f"{scratch_folder}/quarantine"
    )
    return history.classify_changes(original_stations, table.read())


def station_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the history of each station's name and position, with a validity period per version (SCD type 2)."""
    dataset = Dataset(spark, sf_dir)
    return write_history(
        dataset.stations(),
        dataset.table("station_updates"),
        create_scratch_folder(spark),
    ).read()


def station_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours."""
    return proximity.find_station_neighbours(station_lookup(spark, sf_dir))


def colocated_station_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group stations into sites: the connected components formed by linking stations at most 500 metres apart."""
    return proximity.group_colocated_stations(station_lookup(spark, sf_dir))
