"""Gridded daily temperature anomalies and spatiotemporal heat event detection."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    pmod,
    struct,
    unix_date,
)

from skyledger.catalog.lookup import get_gridded_stations
from skyledger.climate.months import explode_to_days, with_normal
from skyledger.operators.components import connected_components, relabel
from skyledger.sources.scratch import materialize

# (date, latitude, longitude) offsets to the 13 of a cell-day's 26 neighbours that sort after it.
FORWARD_NEIGHBOUR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def compute_cell_anomalies(months: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the mean ``anomaly`` per one-degree cell and ``obs_date``. Only monthly rows are shuffled."""
    station_cells = get_gridded_stations(stations).select(
        "station_id", "grid_lat", "grid_lon"
    )
    by_cell = (
        with_normal(months)
        .join(station_cells, "station_id")
        .repartition("grid_lat", "grid_lon", "year", "month")
    )
    by_cell_day = explode_to_days(by_cell).groupBy(
        "grid_lat", "grid_lon", "year", "month", "obs_date"
    )
    return by_cell_day.agg(avg(col("mean_temp") - col("normal")).alias("anomaly")).drop(
        "year", "month"
    )


def detect_heat_events(anomalies: DataFrame, min_anomaly: float = 10.0) -> DataFrame:
    """Return one row per connected component of hot cell-days from ``compute_cell_anomalies``.

    Cell-days are connected when adjacent in space and time, including across the date line. Each event is identified
    by its first cell-day and includes its end date, extent and peak anomaly.
    """
    hot_cells = materialize(
        anomalies.filter(F.round("anomaly", 6) >= min_anomaly).withColumn(
            "node", _cell_day_id()
        )
    )
    neighbour_ids = explode(
        array(*[_cell_day_id(*offset) for offset in FORWARD_NEIGHBOUR_OFFSETS])
    )
    candidate_edges = hot_cells.select(col("node").alias("a"), neighbour_ids.alias("b"))
    labels = connected_components(
        candidate_edges.join(hot_cells.select(col("node").alias("b")), "b", "left_semi")
    )
    per_cell = (
        relabel(hot_cells, "node", labels)
        .groupBy("node", "grid_lat", "grid_lon")
        .agg(
            F.min("obs_date").alias("first"),
            F.max("obs_date").alias("last"),
            count("*").alias("days"),
            F.max("anomaly").alias("peak"),
        )
    )
    column_renames = {
        "first": "start_date",
        "grid_lat": "start_lat",
        "grid_lon": "start_lon",
    }
    events = (
        per_cell.withColumnsRenamed(column_renames)
        .groupBy("node")
        .agg(
            F.min(struct(*column_renames.values())).alias("start"),
            F.max("last").alias("end_date"),
            F.sum("days").alias("cell_days"),
            count("*").alias("cells"),
            F.max("peak").alias("peak_anomaly"),
        )
    )
    return events.select("start.*", *events.columns[2:])


def _cell_day_id(
    day_offset: int = 0, lat_offset: int = 0, lon_offset: int = 0
) -> Column:
    """Return the ID of the cell-day at the given offsets. Latitude padding prevents false adjacency at the poles."""
    epoch_day = unix_date("obs_date").cast("long") + day_offset
    return (epoch_day * 182 + col("grid_lat") + lat_offset + 91) * 360 + pmod(
        col("grid_lon") + lon_offset, 360
    )
