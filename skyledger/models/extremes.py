"""Estimate daily minimum and maximum temperatures from the daily mean."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    month,
    struct,
    try_divide,
    try_element_at,
)

from skyledger.sources.scratch import materialize

# Prior weights, in days of observations. The network prior smooths each station; the station prior smooths each month.
NETWORK_PRIOR_WEIGHT = 2
STATION_PRIOR_WEIGHT = 30
SIDES = ("below", "above")


def estimate_extremes(series: DataFrame, is_training: Column) -> DataFrame:
    """Add ``est_min`` and ``est_max`` to every row, fitted on the rows where ``is_training`` is true.

    The spread between the mean and each extreme depends mostly on the site and partly on the season. The mean spread
    per station and month is shrunk towards the station's spread, which is in turn shrunk towards the network-wide one.
    A station that never reports an extreme therefore falls back to the network-wide spread.
    """
    monthly_stats = materialize(_aggregate_monthly_spreads(series.filter(is_training)))
    mean_spreads = [
        try_divide(F.sum(f"{side}.total"), F.sum(f"{side}.days")).alias(side)
        for side in SIDES
    ]
    network_spreads = monthly_stats.agg(*mean_spreads).fillna(0.0).first()

    def get_spread(side: str) -> Column:
        monthly_spread = try_element_at("by_month", month("obs_date"))[side]
        return greatest(
            coalesce(monthly_spread, col("all_year")[side], lit(network_spreads[side])),
            lit(0.0),
        )

    return series.join(
        _estimate_station_spreads(monthly_stats, network_spreads), "station_id", "left"
    ).select(
        "station_id",
        "obs_date",
        "mean_temp",
        "min_temperature",
        "max_temperature",
        (col("mean_temp") - get_spread("below")).alias("est_min"),
        (col("mean_temp") + get_spread("above")).alias("est_max"),
    )


def _aggregate_monthly_spreads(training_df: DataFrame) -> DataFrame:
    """Compute the sum (``total``) and count (``days``) of non-null spreads per station, calendar month and side."""
    spreads = [
        col("mean_temp") - col("min_temperature"),
        col("max_temperature") - col("mean_temp"),
    ]
    aggregations = [
        struct(
            coalesce(F.sum(spread), lit(0.0)).alias("total"),
            F.count(spread).alias("days"),
        ).alias(side)
        for side, spread in zip(SIDES, spreads)
    ]
    return training_df.groupBy("station_id", month("obs_date").alias("month")).agg(
        *aggregations
    )


def _estimate_station_spreads(
    monthly_stats: DataFrame, network_spreads: Row
) -> DataFrame:
    """Return one row of smoothed spreads per station: ``all_year``, and ``by_month`` for months with training data."""
    station_window = Window.partitionBy("station_id")
    yearly_spreads, monthly_spreads = [], []
    for side in SIDES:
        total = col(side)["total"]
        days = col(side)["days"]
        station_spread = _smoothed_mean(
            F.sum(total).over(station_window),
            F.sum(days).over(station_window),
            network_spreads[side],
            NETWORK_PRIOR_WEIGHT,
        )
        yearly_spreads.append(station_spread.alias(side))
        monthly_spreads.append(
            _smoothed_mean(
                total, days, col("all_year")[side], STATION_PRIOR_WEIGHT
            ).alias(side)
        )
    by_month = map_from_entries(collect_list(struct("month", struct(*monthly_spreads))))
    station_months = monthly_stats.withColumn("all_year", struct(*yearly_spreads))
    return station_months.groupBy("station_id").agg(
        F.max("all_year").alias("all_year"), by_month.alias("by_month")
    )


def _smoothed_mean(
    total: Column, count: Column, prior: Column | float, prior_weight: int
) -> Column:
    """Return the mean ``total / count`` shrunk towards ``prior``, which counts as ``prior_weight`` observations."""
    return (total + prior * prior_weight) / (count + prior_weight)
