"""Detect and correct changepoints in station time series caused by relocations and sensor changes.

Differencing a station against a neighbour cancels out shared weather but preserves a step change in either series.
The median over several neighbours isolates the station's own changepoints. Binary segmentation then splits this
difference series at the most significant mean shift, and repeats on each segment until no changepoints
remain.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from skyledger.climate.months import get_full_month_means, month_start, explode_to_days
from skyledger.functions.geo import is_valid_position
from skyledger.functions.numbers import sorted_median
from skyledger.operators.joins import lookup_join
from skyledger.operators.nearest import find_nearest_neighbours
from skyledger.operators.sizes import materialize_with_size
from skyledger.sources.scratch import materialize

# Variance floor for monthly differences, so that a noise-free series still has a finite score.
MIN_VARIANCE = 0.01
_CHANGEPOINT_SCHEMA = "struct<score: double, step_date: date>"


@dataclass(frozen=True)
class ChangepointCriteria:
    """Thresholds for selecting the stations to compare and for accepting a changepoint."""

    least_record_months: int = 24
    neighbours: int = 5
    radius_m: int = 1_000_000
    least_neighbours: int = 3
    least_segment_months: int = 4
    least_step: float = 1.0
    least_score: float = 5.0


def detect_changepoints(
    months: DataFrame,
    stations: DataFrame,
    criteria: ChangepointCriteria = ChangepointCriteria(),
) -> DataFrame:
    """Return each changepoint's ``step_date`` (start of the first affected month), size in degrees and t-score."""
    return _run_binary_segmentation(
        _build_difference_series(months, stations, criteria), criteria
    )


def homogenize(
    months: DataFrame,
    stations: DataFrame,
    criteria: ChangepointCriteria = ChangepointCriteria(),
) -> DataFrame:
    """Detect and correct changepoints.

    ``tested`` is false for stations with too little history, no valid position or too few neighbours.
    """
    differences = materialize(_build_difference_series(months, stations, criteria))
    tested_flags = differences.groupBy("station_id").agg(
        (count("*") >= 2 * criteria.least_segment_months).alias("tested")
    )
    flagged_months = lookup_join(
        months, materialize_with_size(tested_flags), ["station_id"], "left"
    ).fillna(False, ["tested"])
    return adjust_for_changepoints(
        flagged_months, _run_binary_segmentation(differences, criteria), "tested"
    )


def _run_binary_segmentation(
    differences: DataFrame, criteria: ChangepointCriteria
) -> DataFrame:
    """Find changepoints by repeated splitting. Each iteration processes only the segments created by the previous one."""
    pending_segments = differences.withColumn(
        "cut", lit(None).cast(_CHANGEPOINT_SCHEMA)
    )
    iteration_results = []
    while not iteration_results or not pending_segments.isEmpty():
        iteration_results.append(
            materialize(_split_segments(pending_segments, criteria))
        )
        pending_segments = iteration_results[-1].filter("was_cut")
    final_segments = reduce(DataFrame.union, iteration_results).filter(~col("was_cut"))
    levels = final_segments.groupBy("station_id", "cut").agg(
        avg("difference").alias("level")
    )
    step = col("level") - lag("level").over(
        Window.partitionBy("station_id").orderBy("cut.step_date")
    )
    return levels.select(
        "station_id", "cut.step_date", step.alias("step"), "cut.score"
    ).dropna(subset="step_date")


def _build_difference_series(
    months: DataFrame, stations: DataFrame, criteria: ChangepointCriteria
) -> DataFrame:
    """Compute each station's median deseasonalized monthly ``difference`` from its neighbours."""
    means = materialize(get_full_month_means(months))
    eligible_stations = (
        means.groupBy("station_id")
        .count()
        .filter(col("count") >= criteria.least_record_months)
    )
    points = eligible_stations.join(stations.filter(is_valid_position()), "station_id")
    pairs = find_nearest_neighbours(
        points, "station_id", criteria.neighbours, max_distance_m=criteria.radius_m
    )

    neighbour_means = means.withColumnsRenamed(
        {"station_id": "neighbour_id", "avg_temp": "theirs"}
    )
    paired_means = lookup_join(
        means.join(pairs, "station_id"),
        neighbour_means,
        ["neighbour_id", "year", "month"],
    )
    raw_diff = col("avg_temp") - col("theirs")
    seasonal_window = Window.partitionBy("station_id", "neighbour_id", "month")
    # If a pair shares a calendar month only once, its difference cannot be separated from the seasonal component.
    deseasonalized = paired_means.withColumn(
        "difference",
        when(
            count("*").over(seasonal_window) > 1,
            raw_diff - avg(raw_diff).over(seasonal_window),
        ),
    )

    monthly = deseasonalized.groupBy(
        "station_id", month_start().alias("month_start")
    ).agg(sort_array(collect_list("difference")).alias("differences"))
    median = sorted_median(col("differences")).alias("difference")
    return monthly.filter(size("differences") >= criteria.least_neighbours).select(
        "station_id", "month_start", median
    )


def _split_segments(differences: DataFrame, criteria: ChangepointCriteria) -> DataFrame:
    """Split each segment (months sharing a ``cut``) at its highest-scoring changepoint that meets ``criteria``, if any."""
    segment_window = Window.partitionBy("station_id", "cut").orderBy("month_start")
    preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_stats = differences.withColumns(
        {
            "before": count("*").over(preceding_window),
            "total_before": F.sum("difference").over(preceding_window),
            "months": count("*").over(full_window),
            "total": F.sum("difference").over(full_window),
            "variance": var_pop("difference").over(full_window),
        }
    )
    n_months = col("months")
    n_before = col("before")
    n_after = col("months") - col("before")
    step = try_divide(col("total") - col("total_before"), n_after) - try_divide(
        "total_before", n_before
    )
    explained_sum_squares = step * step * n_before * n_after / n_months
    residual_variance = greatest(
        try_divide(col("variance") * n_months - explained_sum_squares, n_months - 2),
        lit(MIN_VARIANCE),
    )
    score = sqrt(explained_sum_squares / residual_variance)
    is_changepoint = (
        (least(n_before, n_after) >= criteria.least_segment_months)
        & (F.abs(step) >= criteria.least_step)
        & (score >= criteria.least_score)
    )
    best_split = F.max(
        when(is_changepoint, struct(score, "month_start").cast(_CHANGEPOINT_SCHEMA))
    ).over(full_window)
    segment_key = when(
        col("month_start") >= col("clearest.step_date"), col("clearest")
    ).otherwise(col("cut"))
    return segment_stats.withColumn("clearest", best_split).select(
        "station_id",
        "month_start",
        "difference",
        segment_key.alias("cut"),
        isnotnull("clearest").alias("was_cut"),
    )


def adjust_for_changepoints(
    months: DataFrame, changepoints: DataFrame, *extra_cols: str
) -> DataFrame:
    """Shift each reading by the sum of its station's later step changes to match the current site and sensor."""
    station_window = Window.partitionBy("station_id").orderBy("step_date")
    segments = changepoints.select(
        "station_id",
        lag("step_date").over(station_window).alias("since"),
        col("step_date").alias("until"),
        F.sum("step")
        .over(station_window.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        .alias("adjustment"),
    )
    in_segment = (col("since").isNull() | (month_start() >= col("since"))) & (
        month_start() < col("until")
    )
    joined = lookup_join(
        months, materialize_with_size(segments), ["station_id"], "left", in_segment
    )
    days = explode_to_days(joined.fillna(0.0, ["adjustment"]))
    adjusted_temp = (col("mean_temp") + col("adjustment")).alias("adjusted_temp")
    return days.select(
        "station_id", "obs_date", "mean_temp", "adjustment", adjusted_temp, *extra_cols
    )
