"""Next-day temperature forecast using one linear model of the day-over-day change, shared by all stations."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    lag,
    lit,
    signum,
    when,
)

from skyledger.climate.series import station_date_window, select_mean_temps
from skyledger.operators.regression import linear_estimate, build_normal_equations
from skyledger.sources.scratch import materialize

# Window sizes, in readings, of the rolling means behind the mean-reversion features.
SPANS = (2, 7, 20, 45)
# A reading that deviates from the past week's mean by more than this is more likely a sensor spike than weather.
SPIKE_F = 18.0


def forecast_next_day(series: DataFrame, split_date: date) -> DataFrame:
    """Train on the days before ``split_date`` and predict each remaining day that directly follows a reading.

    Features use only a station's earlier readings, so stations unseen in training need no special handling.
    """
    examples = materialize(_build_training_examples(series))
    reversion_features = [col(f"pull_{span}").cast("double") for span in SPANS]
    spike_feature = signum("pull_7") * greatest(F.abs("pull_7") - SPIKE_F, lit(0.0))
    features = [*reversion_features, spike_feature]

    is_training = col("obs_date") < split_date
    equations = build_normal_equations(
        examples.filter(is_training), features, col("actual") - col("previous")
    )[()]
    predicted = (
        col("previous") + linear_estimate(features, lit(equations.solve(ridge=1.0)))
    ).alias("predicted")
    return examples.filter(~is_training).select(
        "station_id", "obs_date", "actual", "previous", predicted
    )


def _build_training_examples(series: DataFrame) -> DataFrame:
    """Return each day that follows a reading, with ``pull_<span>`` features: the rolling mean minus that reading."""
    preceding_window = station_date_window().rowsBetween(Window.unboundedPreceding, -1)
    running_totals = select_mean_temps(series).withColumns(
        {
            "previous": lag("mean_temp").over(station_date_window()),
            "earlier_total": coalesce(
                F.sum("mean_temp").over(preceding_window), lit(0.0)
            ),
        }
    )

    def days_since_lag(offset: int) -> Column:
        return datediff("obs_date", lag("obs_date", offset).over(station_date_window()))

    # Fall back to the next shorter window when one spans a long outage or starts before the first reading.
    reversion_features = {}
    rolling_mean = col("previous")
    for span in SPANS:
        rolling_sum = col("earlier_total") - lag("earlier_total", span).over(
            station_date_window()
        )
        rolling_mean = coalesce(
            when(days_since_lag(span) <= 2 * span, rolling_sum / span), rolling_mean
        )
        reversion_features[f"pull_{span}"] = (rolling_mean - col("previous")).cast(
            "float"
        )
    examples = running_totals.withColumns(
        {**reversion_features, "follows": days_since_lag(1) == 1}
    ).filter("follows")
    return examples.select(
        "station_id",
        "obs_date",
        col("mean_temp").alias("actual"),
        "previous",
        *reversion_features,
    )
