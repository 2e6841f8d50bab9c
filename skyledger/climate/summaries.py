"""Per-station monthly summaries, climate normals, anomalies and trends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    flatten,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from skyledger.climate.months import get_full_month_means, pooled_mean, explode_to_days
from skyledger.functions.dates import year_and_month
from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.numbers import sorted_median

FREEZING_F = 32
PERCENTILES = (10, 50, 90)
# A standard deviation below this is treated as rounding error and never used as a divisor.
MIN_STDDEV = 1e-6


def temp_aggregates() -> list[Column]:
    """Return aggregate expressions for the average, minimum and maximum ``mean_temp``."""
    temp = col("mean_temp")
    return [
        avg(temp).alias("avg_temp"),
        F.min(temp).alias("min_temp"),
        F.max(temp).alias("max_temp"),
    ]


def compute_monthly_summary(series: DataFrame, base_temp: float = 65.0) -> DataFrame:
    """Compute the mean, daily extremes, frost days and degree days relative to ``base_temp`` per station-month."""
    temp_diff = col("mean_temp") - base_temp
    return series.groupBy("station_id", *year_and_month()).agg(
        count("*").cast("int").alias("days"),
        avg("mean_temp").alias("avg_temp"),
        F.min("min_temperature").alias("lowest"),
        F.max("max_temperature").alias("highest"),
        count_if(col("min_temperature") <= FREEZING_F).cast("int").alias("frost_days"),
        F.sum(greatest(lit(0.0), -temp_diff)).alias("heating_degree_days"),
        F.sum(greatest(lit(0.0), temp_diff)).alias("cooling_degree_days"),
    )


def compute_normals(months: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and exact percentiles per station and calendar month across all years."""
    return _compute_normals_with_history(months).drop("history")


def join_days_with_normals(months: DataFrame) -> DataFrame:
    """Return daily readings with the normals for their station and calendar month, partitioned by station."""
    return explode_to_days(
        _compute_normals_with_history(months)
        .select("*", inline("history"))
        .drop("history")
    )


def _compute_normals_with_history(months: DataFrame) -> DataFrame:
    """Compute normals and keep their source months in ``history``, which has at most one entry per supported year."""
    by_station = months.repartition("station_id")
    aggregated = by_station.groupBy("station_id", "month").agg(
        F.sum("days").alias("days"),
        count("*").cast("int").alias("years"),
        pooled_mean().alias("avg_temp"),
        collect_list(struct("year", "temps")).alias("history"),
    )
    flattened = aggregated.withColumn("values", array_compact(flatten("history.temps")))
    with_sorted_values = flattened.withColumn("ascending", sort_array("values"))

    days = col("days")
    sum_of_squares = aggregate(
        "values", lit(0.0), lambda acc, temp: acc + F.pow(temp - col("avg_temp"), 2)
    )
    has_variance = array_min("values") < array_max("values")
    sd_temp = when(has_variance, sqrt(sum_of_squares / (days - 1))).when(days > 1, 0.0)
    percentiles = {
        f"p{pct}": element_at("ascending", ceil(days * pct / 100).cast("int"))
        for pct in PERCENTILES
    }
    return with_sorted_values.withColumns({"sd_temp": sd_temp, **percentiles}).drop(
        "values", "ascending"
    )


def compute_anomalies(months: DataFrame) -> DataFrame:
    """Compute each reading's deviation from its station's calendar-month normal, in degrees and as a z-score."""
    anomaly = col("mean_temp") - col("avg_temp")
    z_score = when(col("sd_temp") >= MIN_STDDEV, anomaly / col("sd_temp"))
    readings = join_days_with_normals(months)
    return readings.select(
        "station_id",
        "obs_date",
        "mean_temp",
        anomaly.alias("anomaly"),
        z_score.alias("z_score"),
    )


def compute_trends(months: DataFrame, min_pairs: int = 12) -> DataFrame:
    """Estimate each station's temperature trend per decade using the seasonal Sen slope.

    This is the median pairwise slope between full months of the same calendar month, which is robust to seasonality
    and outliers. The supported years bound the number of pairs, so slopes are computed in arrays without a self-join.
    """
    grouped = get_full_month_means(months).groupBy("station_id", "month")
    by_month = grouped.agg(
        sort_array(collect_list(struct("year", "avg_temp"))).alias("years")
    )
    station_slopes = (
        by_month.groupBy("station_id")
        .agg(
            F.sum(size("years")).cast("int").alias("months"),
            collect_list(_pairwise_slopes("years")).alias("slopes"),
        )
        .withColumn("slopes", evaluate_once(sort_array(flatten("slopes"))))
        .withColumn("pairs", size("slopes").cast("bigint"))
    )
    trend = 10 * sorted_median(col("slopes"))
    return (
        station_slopes.filter(col("pairs") >= min_pairs)
        .withColumn("trend_per_decade", trend)
        .drop("slopes")
    )


def _pairwise_slopes(years_col: str) -> Column:
    """Return all pairwise slopes for a sorted array of (``year``, ``avg_temp``) structs."""

    def compute_slopes_to(end: Column, index: Column) -> Column:
        preceding = F.slice(years_col, 1, index)
        return transform(
            preceding,
            lambda start: (end.avg_temp - start.avg_temp) / (end.year - start.year),
        )

    return flatten(transform(years_col, compute_slopes_to))
