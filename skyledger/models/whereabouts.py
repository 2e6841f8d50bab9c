"""Estimate a station's location from its readings alone.

Weather fronts cover whole regions, so nearby stations warm and cool on the same days. A coarse-to-fine search
correlates a station's day-over-day changes with the mean changes of every ten-degree cell, then with those of the
one-degree cells inside the top matches. The grid size bounds both candidate sets, so the cost per station does not grow
with the number of stations.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    atan2,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    degrees,
    desc,
    exp,
    explode,
    expr,
    hypot,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    signum,
    size,
    when,
    xxhash64,
    zip_with,
)

from skyledger.catalog.lookup import get_gridded_stations, with_station_number
from skyledger.functions.geo import EARTH_RADIUS_M, to_cartesian, distance_m
from skyledger.functions.numbers import floor_to
from skyledger.operators.cubes import AXES
from skyledger.operators.dedupe import top_n_per_key
from skyledger.schemas import DOUBLE, INT, STRING, build_schema
from skyledger.sources.scratch import materialize
from skyledger.sources.shipping import ship_library

CHANGES_PER_MONTH = 30
# Daily changes are clipped to this many degrees, since larger ones are mostly spikes.
GREATEST_CHANGE = 25
REGION_DEGREES = 10
REGIONS_SEARCHED = 3
# Softmax inverse temperature: a cell scoring 0.1 below the best gets about 1/20 of its weight.
SHARPNESS = 30
# Approximate number of stations compared with an area's cells at a time.
STATIONS_PER_BLOCK = 1000

_LIKENESS = build_schema(
    station_id=STRING, cell=INT, score=DOUBLE, **dict.fromkeys(AXES, DOUBLE)
)


def locate_by_weather(
    months: DataFrame, stations: DataFrame, is_held_out: Column, min_days: int = 90
) -> DataFrame:
    """Estimate ``est_lat`` and ``est_lon`` for unlocated and held-out stations with at least ``min_days`` readings.

    ``role`` is "unknown" if the lookup has no valid position for the station, and "test" if it matches ``is_held_out``,
    which may reference ``station_number``. A test station's position is used only for ``error_m``. A station with no
    comparable readings falls back to the centroid of the reference stations, or to null if there are none.
    """
    changes = materialize(_compute_daily_changes(months))
    day_counts = changes.groupBy("station_id").agg(F.sum("days").alias("days"))
    role = when(isnull("lat"), "unknown").when(is_held_out, "test")
    with_positions = day_counts.join(
        with_station_number(get_gridded_stations(stations)), "station_id", "left"
    )
    with_roles = materialize(with_positions.withColumn("role", role))
    target_stations = with_roles.filter(isnotnull("role") & (col("days") >= min_days))

    region = floor_to(col("grid_lat"), REGION_DEGREES) * 360 + floor_to(
        col("grid_lon"), REGION_DEGREES
    )
    reference_stations = with_roles.filter(isnull("role")).withColumns(
        {"region": region, **to_cartesian()}
    )
    reference_changes = changes.join(
        reference_stations.select(
            "station_id", "region", "grid_lat", "grid_lon", *AXES
        ),
        "station_id",
    )
    global_area = lit(0).alias("area")
    region_scores = _score_candidate_cells(
        target_stations.select("station_id", global_area),
        changes,
        _average_changes_by_cell(reference_changes, global_area, col("region")),
    )
    top_regions = top_n_per_key(
        region_scores, ["station_id"], [desc("score"), "cell"], REGIONS_SEARCHED
    )
    cells = _average_changes_by_cell(
        reference_changes, col("region"), col("grid_lat") * 1000 + col("grid_lon")
    )
    cell_scores = _score_candidate_cells(
        top_regions.select("station_id", col("cell").alias("area")), changes, cells
    )

    weight = exp(
        SHARPNESS
        * (col("score") - F.max("score").over(Window.partitionBy("station_id")))
    )
    weighted_positions = (
        cell_scores.withColumn("weight", weight)
        .groupBy("station_id")
        .agg(
            *[
                (F.sum(col("weight") * col(axis)) / F.sum("weight")).alias(axis)
                for axis in AXES
            ]
        )
    )
    centroid = reference_stations.agg(*map(avg, AXES)).first()
    x, y, z = (
        coalesce(axis, lit(fallback)) - EARTH_RADIUS_M
        for axis, fallback in zip(AXES, centroid)
    )
    angles = {"est_lat": atan2(z, hypot(x, y)), "est_lon": atan2(y, x)}
    estimates = target_stations.join(
        weighted_positions, "station_id", "left"
    ).withColumns(
        {name: degrees(angle).cast("float") for name, angle in angles.items()}
    )
    error = when(
        isnotnull("lat") & isnotnull("est_lat"),
        distance_m("est_lat", "est_lon", "lat", "lon"),
    )
    return estimates.select(
        "station_id", "role", "days", *angles, error.alias("error_m")
    )


def _compute_daily_changes(months: DataFrame) -> DataFrame:
    """Compute clipped day-over-day ``changes`` per station and monthly ``period``, null if either day is missing."""

    def clipped_change(today: Column, tomorrow: Column) -> Column:
        return signum(tomorrow - today) * least(
            F.abs(tomorrow - today), lit(GREATEST_CHANGE)
        )

    changes = zip_with(
        F.slice("temps", 1, CHANGES_PER_MONTH),
        F.slice("temps", 2, CHANGES_PER_MONTH),
        clipped_change,
    )
    period = (col("year") * 12 + col("month")).alias("period")
    return months.select("station_id", period, "days", changes.alias("changes"))


def _average_changes_by_cell(
    reference_changes: DataFrame, area: Column, cell: Column
) -> DataFrame:
    """Average station ``changes`` and positions by ``area``, ``cell`` and period, and count the non-null ``days``."""
    means = expr(
        f"array({', '.join(f'avg(changes[{index}])' for index in range(CHANGES_PER_MONTH))})"
    )
    grouped = reference_changes.withColumns(
        {"area": area, "cell": cell.cast("int")}
    ).groupBy("area", "cell", "period")
    cells = grouped.agg(
        means.alias("changes"), *[avg(axis).alias(axis) for axis in AXES]
    )
    return cells.withColumn("days", size(array_compact("changes")))


def _score_candidate_cells(
    search_areas: DataFrame, changes: DataFrame, cells: DataFrame
) -> DataFrame:
    """Score each station in ``search_areas`` against every cell of its ``area``.

    An area's stations are hashed into blocks, each holding all their months and a replica of the area's cells.
    Months are then paired and aggregated within a single task, so the pairs are never shuffled.
    """
    ship_library(search_areas.sparkSession)
    search_areas = materialize(search_areas)
    block_counts = broadcast(
        search_areas.groupBy("area").agg(
            ceil(count("*") / STATIONS_PER_BLOCK).alias("blocks")
        )
    )
    probes = changes.join(search_areas, "station_id").join(block_counts, "area")
    salted_probes = probes.withColumn(
        "block", pmod(xxhash64("station_id"), col("blocks"))
    )
    replicated_cells = block_counts.join(cells, "area").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )

    def group_by_block(df: DataFrame, *columns: str) -> GroupedData:
        # Both sides share lineage, so alias the columns to avoid ambiguous references in the cogroup.
        aliased_columns = [
            col(name).alias(name)
            for name in ("area", "block", "period", "days", "changes", *columns)
        ]
        return df.select(*aliased_columns).groupBy("area", "block")

    return (
        group_by_block(salted_probes, "station_id")
        .cogroup(group_by_block(replicated_cells, "cell", *AXES))
        .applyInArrow(_compute_similarity_scores, _LIKENESS)
    )


def _compute_similarity_scores(probes: pa.Table, cells: pa.Table) -> pa.Table:
    """Return each station-cell pair's similarity ``score`` over shared months, and the cell's mean station position.

    The score is a lower confidence bound on Fisher's z, which penalises chance correlations from short overlaps.
    """
    station_ids, station_indices = np.unique(
        probes["station_id"].to_numpy(), return_inverse=True
    )
    cell_ids, cell_indices = np.unique(cells["cell"].to_numpy(), return_inverse=True)
    station_periods = probes["period"].to_numpy()
    cell_periods = cells["period"].to_numpy()
    sums = np.zeros((5 + len(AXES), len(station_ids), len(cell_ids)))
    for period in np.intersect1d(station_periods, cell_periods):
        station_mask = station_periods == period
        cell_mask = cell_periods == period
        pairs = np.ix_(station_indices[station_mask], cell_indices[cell_mask])
        for total, term in zip(
            sums,
            _monthly_correlation_terms(
                probes.filter(station_mask), cells.filter(cell_mask)
            ),
            strict=True,
        ):
            total[pairs] += term

    matched_stations, matched_cells = np.nonzero(sums[0] * sums[1])
    station_squares, cell_squares, products, days, months, *axis_sums = sums[
        :, matched_stations, matched_cells
    ]
    score = np.arctanh(
        0.999 * products / np.sqrt(station_squares * cell_squares)
    ) - 2 / np.sqrt(days + 1)
    matched_ids = pa.array(station_ids, pa.string()).take(matched_stations)
    return pa.table(
        [
            matched_ids,
            cell_ids[matched_cells],
            score,
            *[axis_sum / months for axis_sum in axis_sums],
        ],
        names=_LIKENESS.names,
    )


def _monthly_correlation_terms(
    probes: pa.Table, cells: pa.Table
) -> list[np.ndarray | int]:
    """Return one month's terms for the sums in ``_compute_similarity_scores``, broadcastable to (stations, cells)."""
    station_changes, cell_changes = (
        pc.list_flatten(table["changes"])
        .fill_null(0)
        .to_numpy()
        .reshape(-1, CHANGES_PER_MONTH)
        for table in (probes, cells)
    )
    squares = [
        np.square(station_changes).sum(axis=1, keepdims=True),
        np.square(cell_changes).sum(axis=1),
    ]
    days = np.minimum.outer(probes["days"].to_numpy(), cells["days"].to_numpy())
    return [
        *squares,
        station_changes @ cell_changes.T,
        days,
        1,
        *[cells[axis].to_numpy() for axis in AXES],
    ]
