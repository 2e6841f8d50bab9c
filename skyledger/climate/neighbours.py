"""Daily comparisons between stations and their nearest neighbours.

Joins use station-months, which store daily values in an array. This shuffles about 30x fewer rows than joining on
dates, and the readings of two stations align by array index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    covar_pop,
    date_add,
    get,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from skyledger.climate.months import month_start, with_normal
from skyledger.climate.summaries import MIN_STDDEV
from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.geo import is_valid_position
from skyledger.functions.numbers import exceeds_threshold, sorted_median
from skyledger.operators.joins import lookup_join
from skyledger.operators.nearest import find_nearest_neighbours
from skyledger.sources.scratch import materialize


def _alias_as_neighbour(months: DataFrame) -> DataFrame:
    neighbour_month = struct("temps", "normal").alias("theirs")
    return months.select(
        col("station_id").alias("neighbour_id"), "year", "month", neighbour_month
    )


def _anomaly_in_slot(month: Column) -> Column:
    return get(month["temps"], "slot") - month["normal"]


def find_spatial_outliers(
    months: DataFrame,
    stations: DataFrame,
    k: int = 5,
    radius_m: int = 300_000,
    min_neighbours: int = 3,
    tolerance: float = 15.0,
) -> DataFrame:
    """Return readings whose anomaly differs from their neighbours' median anomaly by more than ``tolerance``.

    Neighbours are the ``k`` nearest stations within ``radius_m`` that reported in the same year. A reading is
    checked only if at least ``min_neighbours`` of them reported on the same date.
    """
    months = materialize(with_normal(months))
    active = (
        months.select("station_id", "year")
        .distinct()
        .join(stations.filter(is_valid_position()), "station_id")
    )
    pairs = find_nearest_neighbours(active, "station_id", k, ["year"], radius_m)
    neighbour_months = (
        lookup_join(pairs, _alias_as_neighbour(months), ["neighbour_id", "year"])
        .groupBy("station_id", "year", "month")
        .agg(collect_list("theirs").alias("around"))
        .filter(size("around") >= min_neighbours)
    )
    readings = months.join(neighbour_months, ["station_id", "year", "month"])
    readings = readings.select("*", posexplode("temps").alias("slot", "mean_temp"))

    station_anomaly = col("mean_temp") - col("normal")
    neighbour_anomalies = [_anomaly_in_slot(get("around", index)) for index in range(k)]
    # Pre-filter to skip the sort for most rows: a reading close to every neighbour is also close to their median.
    max_deviation = greatest(
        lit(0.0), *[F.abs(station_anomaly - anomaly) for anomaly in neighbour_anomalies]
    )
    candidates = readings.filter(max_deviation > tolerance - 1).select(
        "station_id",
        date_add(month_start(), "slot").alias("obs_date"),
        "mean_temp",
        station_anomaly.alias("own"),
        evaluate_once(sort_array(array(*neighbour_anomalies))).alias("ranked"),
    )
    sorted_anomalies = array_compact("ranked")
    scored = candidates.withColumns(
        {
            "neighbours": size(sorted_anomalies),
            "departure": col("own") - sorted_median(sorted_anomalies),
        }
    )
    outliers = scored.filter(
        (col("neighbours") >= min_neighbours)
        & exceeds_threshold(F.abs("departure"), tolerance)
    )
    return outliers.drop("own", "ranked")


def compute_neighbour_correlations(
    months: DataFrame,
    stations: DataFrame,
    k: int = 5,
    min_days: int = 365,
    min_shared_days: int = 30,
) -> DataFrame:
    """Compute the Pearson correlation of daily anomalies between each station and its ``k`` nearest neighbours.

    Only stations with at least ``min_days`` readings are considered. ``correlation`` is null if a pair shares fewer
    than ``min_shared_days`` days, or if either station's anomaly is constant over those days.
    """
    months = materialize(with_normal(months))
    eligible = (
        months.groupBy("station_id")
        .agg(F.sum("days").alias("days"))
        .filter(col("days") >= min_days)
    )
    pairs = find_nearest_neighbours(
        eligible.join(stations.filter(is_valid_position()), "station_id"),
        "station_id",
        k,
    )

    station_months = months.join(pairs, "station_id")
    joined = lookup_join(
        station_months,
        _alias_as_neighbour(months),
        ["neighbour_id", "year", "month"],
        "left",
    )
    readings = joined.select("*", posexplode("temps").alias("slot", "mean_temp"))
    anomaly = col("mean_temp") - col("normal")
    neighbour_anomaly = _anomaly_in_slot(col("theirs"))
    paired = readings.withColumns(
        {
            "own": when(neighbour_anomaly.isNotNull(), anomaly),
            "other": when(anomaly.isNotNull(), neighbour_anomaly),
        }
    )

    both_vary = (
        least(F.max("own") - F.min("own"), F.max("other") - F.min("other"))
        >= MIN_STDDEV
    )
    pearson = greatest(lit(-1.0), least(lit(1.0), _safe_corr("own", "other")))
    return paired.groupBy("station_id", "neighbour_id", "distance_m").agg(
        count("own").alias("shared_days"),
        when((count("own") >= min_shared_days) & both_vary, pearson).alias(
            "correlation"
        ),
    )


def _safe_corr(x_col: str, y_col: str) -> Column:
    """Compute the correlation like ``corr``, but return null instead of raising if either column is constant."""
    return try_divide(covar_pop(x_col, y_col), stddev_pop(x_col) * stddev_pop(y_col))
