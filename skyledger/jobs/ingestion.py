"""Ingest raw inputs and route invalid rows to a quarantine table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger import schemas
from skyledger.operators.screening import accepted, filter_rejected
from skyledger.readings.enrichment import enrich_readings, build_station_index
from skyledger.readings.tallies import (
    reading_counts,
    run_metric_aggregates,
    compute_stats_and_rejects,
)
from skyledger.readings.validation import get_rejected_observations, to_typed_readings
from skyledger.session import run_concurrently
from skyledger.sources.scratch import cached
from skyledger.sources.table import Table, store

logger = logging.getLogger(__name__)


class UnusableRowsError(ValueError):
    """Raised when invalid observations are found in strict mode."""


class IngestionResult(NamedTuple):
    accepted: Table
    quarantine: Table


class EnrichmentResult(NamedTuple):
    located: DataFrame
    quarantine: Table
    unmatched_rows: int


def write_validated_lines(validated_df: DataFrame, output_dir: str) -> IngestionResult:
    """Write typed valid lines to ``output_dir/accepted`` and rejects, with reasons, to ``output_dir/quarantine``.

    ``validated_df`` is the output of one of the line validators (plain, CSV or export), and is parsed only once.
    """
    with cached(validated_df):
        return IngestionResult(
            store(accepted(validated_df), f"{output_dir}/accepted"),
            store(
                filter_rejected(validated_df).select("line", "reason"),
                f"{output_dir}/quarantine",
            ),
        )


def quarantine_observations(
    observations: DataFrame, path: str, strict: bool = False
) -> Table:
    """Write invalid observations to ``path``. If ``strict`` is set and there are any, raise after writing them."""
    return write_rejected_rows(get_rejected_observations(observations), path, strict)


def write_rejected_rows(
    rejected_df: DataFrame, path: str, strict: bool = False
) -> Table:
    """Quarantine rows that have already failed validation. See ``quarantine_observations``."""
    quarantine = Table(
        rejected_df.sparkSession, path, schemas.REJECTED_OBSERVATION_SCHEMA
    ).replace(rejected_df)
    if strict and (count := quarantine.read().count()):
        raise UnusableRowsError(
            f"{count} observations are unusable; they are listed in {quarantine.location()}"
        )
    return quarantine


def enrich(
    observations: DataFrame,
    stations: DataFrame,
    quarantine_path: str,
    strict: bool = False,
) -> EnrichmentResult:
    """Join raw observations to stations, after quarantining invalid rows and counting unmatched ones."""
    station_index = build_station_index(stations)
    stats, rejected_df = compute_stats_and_rejects(
        observations, station_index.select("station_id", "lat", "lon")
    )
    quarantine, metrics = run_concurrently(
        observations.sparkSession,
        lambda: write_rejected_rows(rejected_df, quarantine_path, strict),
        lambda: stats.agg(*run_metric_aggregates()).first(),
    )
    logger.info("%d readings have no station", metrics.unmatched_rows)
    enriched_df = enrich_readings(
        to_typed_readings(observations), station_index, reading_counts(stats)
    )
    return EnrichmentResult(enriched_df, quarantine, metrics.unmatched_rows)
