"""Enrichment of readings with station metadata."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, greatest, least, lit, struct

from skyledger.catalog.lookup import with_station_number
from skyledger.functions.dates import FIRST_YEAR, LAST_YEAR, try_make_date
from skyledger.operators.joins import lookup_join
from skyledger.operators.periods import period_join
from skyledger.operators.screening import accepted, flag_rejected
from skyledger.operators.sizes import fits_broadcast, materialize_with_size
from skyledger.readings.validation import (
    rejection_reason,
    reading_columns,
    with_station_id,
)
from skyledger.sources.scratch import materialize

UNKNOWN_STATION = "unknown_station"

MIN_DATE = date(FIRST_YEAR, 1, 1)
DAY_COUNT = (date(LAST_YEAR + 1, 1, 1) - MIN_DATE).days


def build_station_index(stations: DataFrame) -> DataFrame:
    """Materialize the lookup with a ``station_number`` join key and a known size. Reuse the result across joins."""
    return materialize_with_size(
        stations
        if "station_number" in stations.columns
        else with_station_number(stations)
    )


def join_stations(
    readings: DataFrame,
    lookup: DataFrame,
    how: str,
    key_counts: DataFrame | None = None,
    join_key: str = "station_number",
) -> DataFrame:
    """Run ``lookup_join`` against a per-station lookup with bounded task sizes. Skewed stations are split by month."""
    spread_columns = [name for name in ("year", "month") if name in readings.columns]
    return lookup_join(
        readings,
        lookup,
        [join_key],
        how,
        key_counts=key_counts,
        bounded=True,
        spread_by=spread_columns,
    )


def enrich_readings(
    readings: DataFrame, stations: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Inner join readings to the station lookup, replacing ``station_number`` with the station's columns."""
    joined = join_stations(readings, build_station_index(stations), "inner", key_counts)
    non_key_columns = [
        name for name in joined.columns if name not in ("station_id", "station_number")
    ]
    return joined.select("station_id", *non_key_columns)


def find_unmatched(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the readings whose station is not in the lookup.

    If the lookup is too large to broadcast, semi join against the much smaller set of unmatched keys instead.
    """
    station_index = build_station_index(stations)
    if fits_broadcast(station_index):
        return join_stations(readings, station_index, "left_anti")
    # Wrap the join key in a struct to make the join null-safe.
    null_safe_key = {"_station": struct("station_number")}
    key_counts = materialize(readings.groupBy("station_number").count()).withColumns(
        null_safe_key
    )
    unmatched_keys = materialize_with_size(
        key_counts.join(station_index, "station_number", "left_anti").select("_station")
    )
    return join_stations(
        readings.withColumns(null_safe_key),
        unmatched_keys,
        "left_semi",
        key_counts,
        "_station",
    ).drop("_station")


def count_unmatched(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return a single ``unmatched_rows`` count, pre-aggregating by station to avoid joining individual readings."""
    unmatched_counts = (
        readings.groupBy("station_number")
        .count()
        .join(with_station_number(stations), "station_number", "left_anti")
    )
    return unmatched_counts.agg(
        coalesce(F.sum("count"), lit(0)).alias("unmatched_rows")
    )


def validate_and_enrich_observations(
    observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Left join raw observations to their stations and set a rejection ``reason`` on unusable or unmatched rows.

    This lets jobs get the enriched, unmatched and unusable rows from a single pass.
    """
    joined = join_stations(observations, build_station_index(stations), "left")
    return flag_rejected(
        joined.withColumn("reason", rejection_reason()),
        col("station_id").isNull(),
        UNKNOWN_STATION,
    )


def select_enriched_readings(validated: DataFrame) -> DataFrame:
    """Return the accepted rows from ``validate_and_enrich_observations`` as typed readings."""
    return accepted(validated).withColumns(reading_columns())


def locate_by_service_period(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each reading to the catalog record for its site (station and ``wban_number``) as of its date.

    ``candidates`` counts the records in service on that date. The most recently opened one is used, with ties broken
    by the greatest name, latitude and longitude. The station columns are null if no record matches.
    """
    min_date = lit(MIN_DATE)
    periods = with_station_number(sites).withColumns(
        {
            "start": greatest(datediff("opened", min_date), lit(0)),
            "end": least(datediff("closed", min_date) + 1, lit(DAY_COUNT)),
            "value": struct("opened", "name", "lat", "lon"),
        }
    )
    join_keys = ["station_number", "wban_number"]
    joined = period_join(
        readings, periods, join_keys, datediff(try_make_date(), min_date), DAY_COUNT
    )
    station_columns = [
        col("periods").alias("candidates"),
        "greatest.name",
        "greatest.lat",
        "greatest.lon",
    ]
    return with_station_id(
        joined.select(*join_keys, "year", "month", "day", "mean_temp", *station_columns)
    )
