"""The daily series used by downstream analyses: one plausible reading per station and valid date.

The archive is skewed: a single station number may account for a third of all rows. The series has at most one row
per station per day of the supported years, so downstream operations can safely partition by station.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from skyledger.climate.months import build_station_months, explode_to_days
from skyledger.climate.validity import is_plausible, filter_valid_observations
from skyledger.operators.partitions import repartition_if_large, is_large, task_count


def build_daily_series(observations: DataFrame) -> DataFrame:
    """Deduplicate valid observations by station and date, keeping the row with the highest (mean, max, min).

    An implausible minimum or maximum is set to null. Both are set to null if the minimum exceeds the maximum.
    """
    low, high = (
        when(is_plausible(col(name)), col(name))
        for name in ("min_temperature", "max_temperature")
    )
    is_ordered = coalesce(low <= high, lit(True))
    extremes = [
        when(is_ordered, high).alias("max_temperature"),
        when(is_ordered, low).alias("min_temperature"),
    ]
    row_count = lit(1).cast("long").alias("source_rows")
    rows = filter_valid_observations(observations).select(
        "station_id", "obs_date", "mean_temp", *extremes, row_count
    )
    return _deduplicate_station_days(
        repartition_if_large(rows, ["station_id"], _deduplicate_station_days)
    )


def _deduplicate_station_days(rows: DataFrame) -> DataFrame:
    deduplicated = rows.groupBy("station_id", "obs_date").agg(
        F.max(struct("mean_temp", "max_temperature", "min_temperature")).alias(
            "chosen"
        ),
        F.sum("source_rows").alias("source_rows"),
    )
    temp_cols = ["chosen.mean_temp", "chosen.min_temperature", "chosen.max_temperature"]
    return deduplicated.select("station_id", "obs_date", *temp_cols, "source_rows")


def build_daily_means(observations: DataFrame) -> DataFrame:
    """Build the daily mean temperature series, partitioned by station.

    Equivalent to ``select_mean_temps(build_daily_series(observations))`` but much cheaper: only station-months are
    shuffled, and they are exploded after repartitioning by station. Per-station windows and aggregations then need
    no further shuffle. They sort daily rows, so the number of partitions is based on the daily row count.
    """
    months = build_station_months(observations).select(
        "station_id", "year", "month", "temps"
    )
    partition_args = (
        [task_count(months.sparkSession, observations.count())]
        if is_large(observations)
        else []
    )
    sorted_months = months.repartition(
        *partition_args, "station_id"
    ).sortWithinPartitions("station_id", "year", "month")
    return select_mean_temps(explode_to_days(sorted_months))


def select_mean_temps(series: DataFrame) -> DataFrame:
    """Select the station, date and mean temperature columns that most analyses need."""
    return series.select("station_id", "obs_date", "mean_temp")


def station_date_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by date."""
    return Window.partitionBy("station_id").orderBy("obs_date")


def _with_next_reading(series: DataFrame) -> DataFrame:
    days_to_next = datediff(lead("obs_date").over(station_date_window()), "obs_date")
    return series.withColumns(
        {
            "days_to_next": days_to_next,
            "next_temp": lead("mean_temp").over(station_date_window()),
        }
    )


def find_reporting_gaps(series: DataFrame) -> DataFrame:
    """Return each range of missing dates between a station's consecutive readings."""
    missing_days = col("days_to_next") - 1
    before_gap = _with_next_reading(series).filter(missing_days > 0)
    return before_gap.select(
        "station_id",
        date_add("obs_date", 1).alias("gap_start"),
        date_add("obs_date", missing_days).alias("gap_end"),
        missing_days.alias("missing_days"),
    )


def fill_short_gaps(series: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Linearly interpolate ``mean_temp`` across gaps of up to ``max_gap_days``, flagging added rows as ``filled``."""
    days_to_next = col("days_to_next")
    offset = col("offset")
    days_to_fill = when(days_to_next - 1 <= max_gap_days, days_to_next - 1).otherwise(0)
    exploded = _with_next_reading(series).withColumn(
        "offset", explode(sequence(lit(0), days_to_fill))
    )
    interpolated_temp = (
        col("mean_temp") + (col("next_temp") - col("mean_temp")) * offset / days_to_next
    )
    return exploded.select(
        "station_id",
        date_add("obs_date", offset).alias("obs_date"),
        when(offset > 0, interpolated_temp)
        .otherwise(col("mean_temp"))
        .alias("mean_temp"),
        (offset > 0).alias("filled"),
    )


def compute_station_coverage(months: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the period of record and the fraction of its days with readings, for each station in either input."""
    readings = explode_to_days(months)
    periods = readings.groupBy("station_id").agg(
        count("*").alias("days"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )
    completeness = col("days") / (datediff("last_date", "first_date") + 1)
    all_stations = stations.select("station_id", "name").join(
        periods, "station_id", "full"
    )
    return all_stations.withColumn("completeness", completeness).fillna(0, ["days"])
