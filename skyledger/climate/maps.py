"""Temperatures across the globe: on grids, by latitude, and as a single index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    cos,
    count_if,
    explode,
    get,
    inline,
    isnull,
    lit,
    percentile_approx,
    pmod,
    radians,
    sort_array,
    struct,
    when,
)

from skyledger.catalog.lookup import get_gridded_stations
from skyledger.climate.months import pooled_mean, explode_to_days, with_normal
from skyledger.functions.dates import month_label
from skyledger.functions.geo import wrap_longitude
from skyledger.functions.numbers import floor_to
from skyledger.operators.dedupe import top_n_per_key
from skyledger.operators.partitions import is_large
from skyledger.readings.enrichment import enrich_readings
from skyledger.sources.scratch import materialize

RINGS_PER_CHECKPOINT = 8


def _join_grid_cells(per_station: DataFrame, stations: DataFrame) -> DataFrame:
    return per_station.join(
        get_gridded_stations(stations).select("station_id", "grid_lat", "grid_lon"),
        "station_id",
    )


def grid_time_rollup(months: DataFrame, stations: DataFrame) -> DataFrame:
    """Statistics for cells of 1 and 10 degrees and the whole globe (360), each by month, by year and overall.

    Time is rolled up first, per station. A station then has one row in each group, so counting rows counts stations.
    """
    extremes = [
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
    ]
    periods = array(
        month_label(col("year"), col("month")), col("year").cast("string"), lit("all")
    )
    station_periods = (
        months.withColumns(
            {"min_temp": array_min("temps"), "max_temp": array_max("temps")}
        )
        .repartition("station_id")
        .withColumn("period", explode(periods))
        .groupBy("station_id", "period")
        .agg(F.sum("days").alias("days"), F.sum("total").alias("total"), *extremes)
    )

    lat, lon = col("grid_lat"), col("grid_lon")
    corners = {
        1: (lat, lon),
        10: (floor_to(lat, 10), floor_to(lon, 10)),
        360: (lit(-90), lit(-180)),
    }
    cells = [
        struct(
            lit(size).alias("cell_size"),
            south.alias("cell_lat"),
            west.alias("cell_lon"),
        )
        for size, (south, west) in corners.items()
    ]
    return (
        _join_grid_cells(station_periods, stations)
        .select("*", inline(array(*cells)))
        .groupBy("cell_size", "cell_lat", "cell_lon", "period")
        .agg(
            F.count("*").alias("stations"),
            F.sum("days").alias("station_days"),
            pooled_mean().alias("avg_temp"),
            *extremes,
        )
    )


def interpolate_monthly_maps(
    months: DataFrame, stations: DataFrame, rings: int = 5
) -> DataFrame:
    """Monthly means per one-degree cell, spread outward into empty cells ring by ring.

    An empty cell takes the mean of its filled side neighbours, across the date line but not across the poles.
    ``fill_round`` is the ring that filled it, and 0 for a measured cell.
    """
    cell = ["year", "month", "grid_lat", "grid_lon"]
    measured = _join_grid_cells(months, stations).groupBy(*cell)
    filled = measured.agg(pooled_mean().alias("temp"), lit(0).alias("fill_round"))

    stay, *sides = [
        struct(lit(north).alias("north"), lit(east).alias("east"))
        for north, east in ((0, 0), (1, 0), (-1, 0), (0, 1), (0, -1))
    ]
    target = {
        "grid_lat": col("grid_lat") + col("north"),
        "grid_lon": wrap_longitude(col("grid_lon") + col("east")),
    }
    is_own = (col("north") == 0) & (col("east") == 0)
    for ring in range(1, rings + 1):
        if ring % RINGS_PER_CHECKPOINT == 1:
            # The globe bounds a month's map, so it can stay in one task, where the rings need no shuffle.
            filled = filled.repartition(
                months.sparkSession.sparkContext.defaultParallelism, "year", "month"
            )
        # Only the last ring borders on empty cells. It offers its values to all sides, and filled cells decline.
        steps = when(col("fill_round") == ring - 1, array(stay, *sides)).otherwise(
            array(stay)
        )
        offers = (
            filled.select("*", inline(steps))
            .withColumns(target)
            .filter(col("grid_lat").between(-90, 89))
        )
        filled = offers.groupBy(*cell).agg(
            coalesce(F.max(when(is_own, col("temp"))), avg("temp")).alias("temp"),
            F.min(when(is_own, col("fill_round")).otherwise(ring)).alias("fill_round"),
        )
        if ring % RINGS_PER_CHECKPOINT == 0:
            filled = materialize(filled)
    return filled


def global_anomaly_index(
    months: DataFrame, stations: DataFrame, least_years: int = 3, cell_size: int = 5
) -> DataFrame:
    """A monthly global anomaly in which regions count by their area, not by their number of stations.

    A station takes part in a calendar month that it has reported in at least ``least_years`` years.
    """
    departures = with_normal(months).withColumn(
        "anomaly", col("total") / col("days") - col("normal")
    )
    corner = [
        floor_to(col("grid_lat"), cell_size).alias("south"),
        floor_to(col("grid_lon"), cell_size),
    ]
    cells = (
        _join_grid_cells(departures.filter(col("years") >= least_years), stations)
        .groupBy("year", "month", *corner)
        .agg(F.count("*").alias("stations"), avg("anomaly").alias("anomaly"))
    )
    area = cos(radians(col("south") + cell_size / 2))
    return cells.groupBy("year", "month").agg(
        F.count("*").alias("cells"),
        F.sum("stations").alias("stations"),
        (F.sum(col("anomaly") * area) / F.sum(area)).alias("anomaly"),
    )


def rank_daily_extremes(
    months: DataFrame, stations: DataFrame, count: int = 3
) -> DataFrame:
    """Each day's ``count`` hottest and coldest stations on the globe; ties go to the smaller id."""
    mapped = materialize(get_gridded_stations(stations))
    contenders = _prefilter_extreme_candidates(
        explode_to_days(months.join(mapped.select("station_id"), "station_id")), count
    )
    entered = contenders.withColumn("kind", explode(lit(["hottest", "coldest"])))
    mildness = when(col("kind") == "hottest", -col("mean_temp")).otherwise(
        col("mean_temp")
    )
    ranked = top_n_per_key(
        entered, ["obs_date", "kind"], [mildness, "station_id"], count, "temp_rank"
    )
    named = ranked.join(mapped, "station_id")
    return named.select(
        "obs_date", "kind", "temp_rank", "station_id", "name", "lat", "lon", "mean_temp"
    )


def _prefilter_extreme_candidates(days: DataFrame, count: int) -> DataFrame:
    """Drop, without sorting, most rows that cannot be among the ``count`` hottest or coldest of their date.

    Stations are dealt into a few heats. If the winners of ``count`` heats are hotter than a row, it has lost. The
    bars to clear are one row per date, so the calendar bounds their broadcast.
    """
    temp = col("mean_temp")
    heats = days.groupBy("obs_date", pmod(F.hash("station_id"), 4 * count))
    winners = heats.agg(F.max(temp).alias("high"), F.min(temp).alias("low"))
    bars = winners.groupBy("obs_date").agg(
        get(sort_array(collect_list("high"), asc=False), count - 1).alias("high"),
        get(sort_array(collect_list("low")), count - 1).alias("low"),
    )
    clears_bar = isnull("high") | (temp >= col("high")) | (temp <= col("low"))
    return days.join(broadcast(bars), "obs_date").filter(clears_bar)


def estimate_latitude_quantiles(
    readings: DataFrame, stations: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentile of the raw readings per ten-degree band and calendar month.

    Unlike the minimum and maximum, these ignore stray values. Each task sends one small sketch per band and month.
    """
    bands = stations.filter(col("lat").between(-90, 90)).select(
        "station_id", floor_to(col("lat"), 10).alias("band")
    )
    shares = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

    def summary(chosen: Column) -> list[Column]:
        temps = when(chosen, col("mean_temp"))
        estimates = percentile_approx(
            temps, list(shares.values()), round(1 / rank_error)
        )
        named = [estimates[index].alias(name) for index, name in enumerate(shares)]
        return [count_if(chosen).alias("readings"), *named]

    located = enrich_readings(readings.filter(col("month").between(1, 12)), bands)
    if not is_large(readings):
        return located.groupBy("band", "month").agg(*summary(lit(True)))
    # A task with sketches for 128 groups or more sorts all its rows, so a band's twelve sketches share one group.
    months = [
        struct(lit(month).alias("month"), *summary(col("month") == month))
        for month in range(1, 13)
    ]
    per_band = located.groupBy("band").agg(array(*months).alias("months"))
    return per_band.select("band", inline("months")).filter(col("readings") > 0)
