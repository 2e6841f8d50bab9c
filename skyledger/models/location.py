"""Predict monthly temperature normals from location, cross-validated on held-out stations."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, cos, lit, pmod, radians, sin

from skyledger.climate.months import MIN_DAYS_PER_MONTH
from skyledger.climate.summaries import compute_normals
from skyledger.functions.geo import is_valid_position
from skyledger.functions.keys import station_number
from skyledger.operators.regression import linear_estimate, build_normal_equations
from skyledger.sources.scratch import materialize

RIDGE_PENALTY = 0.01
MODEL_SCHEMA = pa.schema(
    {"fold": pa.int32(), "month": pa.int32(), "weights": pa.list_(pa.float64())}
)


def _location_features() -> list[Column]:
    """Return piecewise quadratic latitude terms with a knot at the equator, plus one longitude harmonic.

    Features are scaled so that, with few stations, the ridge penalty shrinks the harmonic first and the intercept last.
    """
    scaled_lat = col("lat") / 90
    cos_lat = cos(radians("lat"))
    lat_features = [
        lit(10.0),
        scaled_lat,
        F.abs(scaled_lat),
        scaled_lat * scaled_lat,
        scaled_lat * F.abs(scaled_lat),
    ]
    return [
        *lat_features,
        0.1 * cos_lat * cos(radians("lon")),
        0.1 * cos_lat * sin(radians("lon")),
    ]


def cross_validate_normals(
    months: DataFrame, stations: DataFrame, num_folds: int = 5
) -> DataFrame:
    """Return each station's ``actual`` monthly normals and their out-of-fold ``predicted`` values.

    Fits one regression per fold and calendar month. A single pass is enough because normal equations are additive:
    those of a training set are the sum of those of its folds.
    """
    normals = (
        compute_normals(months)
        .filter(col("days") >= MIN_DAYS_PER_MONTH)
        .join(stations.filter(is_valid_position()), "station_id")
    )
    fold = pmod(station_number(col("station_id")), num_folds).cast("int").alias("fold")
    examples = materialize(
        normals.select(
            "station_id", "month", fold, col("avg_temp").alias("actual"), "lat", "lon"
        )
    )
    equations = build_normal_equations(
        examples, _location_features(), col("actual"), ["fold", "month"]
    )

    models = []
    for test_fold, month in equations:
        other_folds = {
            group: equations[group]
            for group in sorted(equations)
            if group[0] != test_fold
        }
        train_equations = [
            eq for group, eq in other_folds.items() if group[1] == month
        ] or list(other_folds.values())
        if train_equations:
            weights = sum(train_equations[1:], train_equations[0]).solve(RIDGE_PENALTY)
            models.append({"fold": test_fold, "month": month, "weights": weights})
    weights_df = months.sparkSession.createDataFrame(
        pa.Table.from_pylist(models, MODEL_SCHEMA)
    )

    # Safe to broadcast: the weights have at most one row per fold and month, regardless of input size.
    predicted = linear_estimate(_location_features(), col("weights")).alias("predicted")
    scored = examples.join(broadcast(weights_df), ["fold", "month"], "left")
    return scored.select("station_id", "month", "fold", "actual", predicted)
