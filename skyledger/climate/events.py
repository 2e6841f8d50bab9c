"""Event detection in station time series: sensor faults, record highs and lows, and warm and cold spells."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    lag,
    lead,
    row_number,
    struct,
    unix_date,
    when,
)

from skyledger.climate.series import station_date_window, select_mean_temps
from skyledger.climate.summaries import join_days_with_normals
from skyledger.functions.numbers import exceeds_threshold


def _consecutive_run_id(value_col: str) -> Column:
    """Return a gaps-and-islands ID for each run of consecutive dates within a station and ``value_col`` value."""
    return unix_date("obs_date") - row_number().over(
        Window.partitionBy("station_id", value_col).orderBy("obs_date")
    )


def detect_sensor_faults(
    series: DataFrame, spike_threshold: float = 25.0, min_stuck_days: int = 5
) -> DataFrame:
    """Return readings that indicate a sensor fault, with its type in ``flag`` and its duration in ``run_days``.

    A spike is more than ``spike_threshold`` above, or below, both adjacent days. A sensor is stuck when it reports
    exactly the same value on at least ``min_stuck_days`` consecutive days.
    """
    if min_stuck_days < 2:
        raise ValueError("a sensor needs at least two days to be stuck")

    def diff_from_adjacent_day(offset: int) -> Column:
        is_adjacent = (
            datediff(lead("obs_date", offset).over(station_date_window()), "obs_date")
            == offset
        )
        return when(
            is_adjacent,
            col("mean_temp") - lead("mean_temp", offset).over(station_date_window()),
        )

    prev_diff = col("over_day_before")
    next_diff = col("over_day_after")
    is_spike = (
        exceeds_threshold(prev_diff, spike_threshold)
        & exceeds_threshold(next_diff, spike_threshold)
    ) | (
        exceeds_threshold(-prev_diff, spike_threshold)
        & exceeds_threshold(-next_diff, spike_threshold)
    )
    candidates = (
        select_mean_temps(series)
        .withColumns(
            {
                "over_day_before": diff_from_adjacent_day(-1),
                "over_day_after": diff_from_adjacent_day(1),
            }
        )
        .filter((prev_diff == 0) | (next_diff == 0) | is_spike)
        .withColumn("run", _consecutive_run_id("mean_temp"))
        .withColumn(
            "run_days",
            count("*")
            .over(Window.partitionBy("station_id", "mean_temp", "run"))
            .cast("int"),
        )
        .withColumn(
            "flag",
            when(is_spike, "spike").when(col("run_days") >= min_stuck_days, "stuck"),
        )
    )
    return candidates.dropna(subset="flag").select(
        "station_id", "obs_date", "mean_temp", "flag", "run_days"
    )


def find_record_breaking_days(series: DataFrame, history_days: int = 365) -> DataFrame:
    """Return the days that break a station's all-time high or low, once it has ``history_days`` earlier readings."""
    preceding_window = station_date_window().rowsBetween(Window.unboundedPreceding, -1)
    temp = col("mean_temp")
    is_first = col("history") == 0
    running_stats = select_mean_temps(series).withColumns(
        {
            "history": count("*").over(preceding_window),
            "high": F.max(temp).over(preceding_window),
            "low": F.min(temp).over(preceding_window),
        }
    )
    is_new_high = is_first | (temp > col("high"))
    is_new_low = is_first | (temp < col("low"))
    kinds = explode(array(when(is_new_high, "high"), when(is_new_low, "low")))
    record_days = (
        running_stats.filter(is_new_high | is_new_low)
        .withColumn("kind", kinds)
        .dropna(subset="kind")
    )

    kind_window = Window.partitionBy("station_id", "kind").orderBy("obs_date")
    previous_record_cols = {
        "previous_temp": lag(temp).over(kind_window),
        "previous_date": lag("obs_date").over(kind_window),
    }
    eligible_records = record_days.withColumns(previous_record_cols).filter(
        col("history") >= max(history_days, 1)
    )
    return eligible_records.select(
        "station_id", "obs_date", "kind", "mean_temp", *previous_record_cols
    )


def find_temperature_spells(months: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive days all above the 90th, or all below the 10th, percentile of their station and month."""
    kind = when(col("mean_temp") > col("p90"), "warm").when(
        col("mean_temp") < col("p10"), "cold"
    )
    extreme_days = (
        join_days_with_normals(months).withColumn("kind", kind).dropna(subset="kind")
    )

    sort_key = when(col("kind") == "warm", -col("mean_temp")).otherwise(
        col("mean_temp")
    )
    peak = F.min(struct(sort_key, "obs_date", "mean_temp"))
    runs = extreme_days.withColumn("run", _consecutive_run_id("kind")).groupBy(
        "station_id", "kind", "run"
    )
    spells = runs.agg(
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        count("*").cast("int").alias("days"),
        peak["mean_temp"].alias("peak_temp"),
        peak["obs_date"].alias("peak_date"),
    )
    columns = [
        "station_id",
        "start_date",
        "end_date",
        "kind",
        "days",
        "peak_temp",
        "peak_date",
    ]
    return spells.filter(col("days") >= min_days).select(*columns)
