"""Spatial filters and regional temperature extremes. Implausible temperatures are not filtered out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from skyledger.catalog.lookup import with_station_number
from skyledger.functions.geo import DEFAULT_BOX, Box, within_tolerance
from skyledger.operators.spatial import join_points_to_areas
from skyledger.readings.enrichment import enrich_readings


def filter_readings_in_box(
    readings: DataFrame, stations: DataFrame, box: Box = DEFAULT_BOX
) -> DataFrame:
    """Return the enriched readings inside ``box``. The predicate is evaluated per station, not per reading."""
    return enrich_readings(readings, stations.filter(box.contains()))


def filter_readings_in_band(
    readings: DataFrame, stations: DataFrame, axis: str, center: float, tolerance: float
) -> DataFrame:
    """Return the enriched readings whose ``axis`` (lat or lon) is strictly within ``tolerance`` of ``center``."""
    return enrich_readings(
        readings, stations.filter(within_tolerance(col(axis), center, tolerance))
    )


def _station_extremes(readings: DataFrame) -> DataFrame:
    """Pre-aggregate counts and temperature extremes by station to avoid joining individual readings."""
    mean_temp = col("mean_temp").cast("double")
    return readings.groupBy("station_number").agg(
        count("*").alias("readings"),
        F.min(mean_temp).alias("min_temp"),
        F.max(mean_temp).alias("max_temp"),
    )


def _combined_extremes() -> list[Column]:
    reading_count = coalesce(F.sum("readings"), lit(0))
    return [
        reading_count.alias("readings"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
    ]


def box_extremes(
    readings: DataFrame, stations: DataFrame, box: Box = DEFAULT_BOX
) -> DataFrame:
    """Return one row with the reading count and the minimum and maximum mean temperature inside ``box``."""
    stations_in_box = with_station_number(stations.filter(box.contains()))
    return (
        _station_extremes(readings)
        .join(stations_in_box, "station_number", "left_semi")
        .agg(*_combined_extremes())
    )


def area_extremes(
    readings: DataFrame, stations: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return the ``box_extremes`` metrics and the number of reporting stations per area, including empty areas."""
    area_stations = join_points_to_areas(
        _station_extremes(readings).join(
            with_station_number(stations), "station_number"
        ),
        areas,
    )
    area_stats = area_stations.groupBy("area_id").agg(
        count("*").alias("stations"), *_combined_extremes()
    )
    return (
        areas.select("area_id")
        .join(area_stats, "area_id", "left")
        .fillna(0, ["stations", "readings"])
    )
