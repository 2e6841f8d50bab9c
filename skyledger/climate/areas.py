"""Area-level temperature time series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    date_add,
    dayofmonth,
    explode,
    floor,
    get,
    greatest,
    inline,
    last_day,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
)

from skyledger.climate.months import get_full_month_means, month_start, explode_to_days
from skyledger.climate.summaries import temp_aggregates
from skyledger.functions.geo import DEFAULT_BOX, Box, is_valid_position
from skyledger.operators.dedupe import top_n_per_key
from skyledger.operators.joins import lookup_join
from skyledger.operators.sizes import materialize_with_size
from skyledger.operators.spatial import join_points_to_areas, join_points_within_radius
from skyledger.sources.scratch import materialize

# Clamp distances to this minimum in inverse distance weighting to avoid infinite weights.
MIN_DISTANCE_M = 1000
DISTANCE_ORDER_COLUMNS = ("distance_m", "station_id")


def compute_box_daily_temps(
    months: DataFrame,
    stations: DataFrame,
    box: Box = DEFAULT_BOX,
    window_days: int = 30,
) -> DataFrame:
    """Return stats for every date from the first to the last reading in ``box``, with an unweighted moving average."""
    box_readings = explode_to_days(
        months.join(
            stations.filter(is_valid_position() & box.contains()),
            "station_id",
            "left_semi",
        )
    )
    daily = materialize(
        box_readings.groupBy("obs_date").agg(
            F.count("*").alias("stations"), *temp_aggregates()
        )
    )

    date_spine = daily.select(
        explode(sequence(F.min("obs_date"), F.max("obs_date"))).alias("obs_date")
    )
    window_end_dates = explode(
        sequence("obs_date", date_add("obs_date", window_days - 1))
    )
    by_window = daily.withColumn("obs_date", window_end_dates).groupBy("obs_date")
    moving_averages = by_window.agg(avg("avg_temp").alias(f"avg_{window_days}d"))
    return (
        date_spine.join(daily, "obs_date", "left")
        .join(moving_averages, "obs_date", "left")
        .fillna(0, ["stations"])
    )


def interpolate_at_centers(
    months: DataFrame,
    stations: DataFrame,
    areas: DataFrame,
    count: int = 4,
    radius_m: int = 150_000,
) -> DataFrame:
    """Interpolate daily temperatures at area centres using inverse squared distance weighting.

    Uses the ``count`` nearest stations within ``radius_m`` that reported on each day. Centres shared by several
    areas are computed only once.
    """
    center_cols = ["center_lat", "center_lon"]
    centers = (
        areas.filter(is_valid_position(*center_cols))
        .groupBy(*center_cols)
        .agg(F.min("area_id").alias("center_id"))
    )
    positions = stations.filter(is_valid_position()).select("station_id", "lat", "lon")
    nearby_stations = materialize_with_size(
        join_points_within_radius(positions, centers, radius_m).select(
            "center_id", *DISTANCE_ORDER_COLUMNS
        )
    )
    candidate_days = explode_to_days(
        _select_candidate_months(months, nearby_stations, count)
    )
    nearest_readings = top_n_per_key(
        candidate_days, ["center_id", "obs_date"], DISTANCE_ORDER_COLUMNS, count
    )

    weight = F.pow(greatest("distance_m", lit(MIN_DISTANCE_M)), -2)
    estimates = nearest_readings.groupBy("center_id", "obs_date").agg(
        F.count("*").cast("int").alias("stations"),
        F.min("distance_m").alias("nearest_m"),
        (F.sum(weight * col("mean_temp")) / F.sum(weight)).alias("temp"),
    )
    area_centers = areas.join(centers, center_cols).select("area_id", "center_id")
    return area_centers.join(estimates, "center_id").drop("center_id")


def _select_candidate_months(
    months: DataFrame, nearby_stations: DataFrame, count: int
) -> DataFrame:
    """Return the station-months that could be among each centre's ``count`` nearest on at least one day.

    Once ``count`` stations have a complete month, more distant stations are never needed for that month. This prunes
    most of a dense network before individual days are ranked.
    """
    nearby_months = materialize(
        months.drop("total").join(
            nearby_stations.select("station_id").distinct(), "station_id"
        )
    )
    candidates = lookup_join(nearby_months, nearby_stations, ["station_id"])
    center_month_keys = ["center_id", "year", "month"]
    is_complete = col("days") == dayofmonth(last_day(month_start()))
    nth_complete = top_n_per_key(
        candidates.filter(is_complete), center_month_keys, DISTANCE_ORDER_COLUMNS, count
    ).filter(col("rank") == count)
    distance_cutoffs = materialize_with_size(
        nth_complete.select(
            *center_month_keys, struct(*DISTANCE_ORDER_COLUMNS).alias("horizon")
        )
    )
    return lookup_join(
        candidates,
        distance_cutoffs,
        center_month_keys,
        "left_anti",
        struct(*DISTANCE_ORDER_COLUMNS) > col("horizon"),
    )


def blend_area_months(
    months: DataFrame, stations: DataFrame, areas: DataFrame, iterations: int = 10
) -> DataFrame:
    """Build a monthly series per area, corrected for the bias from warmer or colder stations opening or closing.

    Each full station-month is modelled as the area's monthly level plus a station offset, and the two are estimated
    alternately. ``plain_temp`` is the level after the first iteration and ``blended_temp`` after the last.
    """
    month_number = (col("year") * 12 + col("month") - 1).alias("month_number")
    history = collect_list(struct(month_number, "avg_temp")).alias("history")
    histories = (
        get_full_month_means(months)
        .groupBy("station_id")
        .agg(history)
        .join(stations, "station_id")
    )
    area_stations = materialize(
        join_points_to_areas(histories, areas).select("area_id", "history")
    )

    # Each iteration joins an area's levels to its stations as one row, whose size is bounded by the number of months.
    levels = _compute_area_levels(area_stations.withColumn("offset", lit(0.0)))
    for _ in range(iterations - 1):
        levels = _compute_area_levels(_with_offsets(area_stations, levels))
    year = floor(col("month_number") / 12).cast("int")
    month = col("month_number") % 12 + 1
    return levels.select(
        "area_id",
        year.alias("year"),
        month.alias("month"),
        "stations",
        "plain_temp",
        "blended_temp",
    )


def _compute_area_levels(area_stations: DataFrame) -> DataFrame:
    """Compute each area's monthly mean before and after subtracting each station's ``offset``."""
    return (
        area_stations.select("area_id", "offset", inline("history"))
        .groupBy("area_id", "month_number")
        .agg(
            F.count("*").alias("stations"),
            avg("avg_temp").alias("plain_temp"),
            avg(col("avg_temp") - col("offset")).alias("blended_temp"),
        )
    )


def _with_offsets(area_stations: DataFrame, levels: DataFrame) -> DataFrame:
    """Add each station's ``offset``: its mean residual from the blended levels of its area."""
    by_month = map_from_entries(
        collect_list(struct("month_number", "blended_temp"))
    ).alias("by_month")
    month_bounds = [
        F.min("month_number").alias("first"),
        F.max("month_number").alias("last"),
    ]
    areas = levels.groupBy("area_id").agg(by_month, *month_bounds)
    # Map lookups are linear scans, so store the levels in an array indexed by month.
    levels_array = transform(
        sequence("first", "last"), lambda month_number: col("by_month")[month_number]
    ).alias("levels")
    with_levels = lookup_join(
        area_stations,
        materialize_with_size(areas.select("area_id", "first", levels_array)),
        ["area_id"],
    )

    def add_residual(acc: Column, month: Column) -> Column:
        return acc + month.avg_temp - get("levels", month.month_number - col("first"))

    return with_levels.withColumn(
        "offset", aggregate("history", lit(0.0), add_residual) / size("history")
    )
