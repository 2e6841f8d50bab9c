"""Per-station seasonal model: an intercept plus an annual harmonic."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    covar_pop,
    datediff,
    expr,
    hypot,
    lit,
    sin,
    sqrt,
    try_divide,
    var_pop,
)

EPOCH = date(2000, 1, 1)
YEAR_DAYS = 365.25


def fit_seasonal_cycles(series: DataFrame, min_days: int = 365) -> DataFrame:
    """Fit ``level + cos_coef * cos(w) + sin_coef * sin(w)`` by least squares, where ``w`` is the annual phase angle.

    Only stations with at least ``min_days`` readings covering all twelve months are fitted. Coefficients are computed
    in closed form from each station's covariances. The RMSE is computed directly from the residuals, because deriving
    it from the same covariances would suffer catastrophic cancellation for a close fit.
    """
    angle = datediff("obs_date", lit(EPOCH)) * (2 * math.pi / YEAR_DAYS)
    readings = series.select("station_id", "obs_date", "mean_temp").withColumns(
        {"cos": cos(angle), "sin": sin(angle)}
    )

    var_cos = var_pop("cos")
    var_sin = var_pop("sin")
    cov_cos_sin = covar_pop("cos", "sin")
    cov_cos_temp = covar_pop("cos", "mean_temp")
    cov_sin_temp = covar_pop("sin", "mean_temp")
    determinant = var_cos * var_sin - cov_cos_sin * cov_cos_sin
    cos_coef = try_divide(
        cov_cos_temp * var_sin - cov_sin_temp * cov_cos_sin, determinant
    )
    sin_coef = try_divide(
        cov_sin_temp * var_cos - cov_cos_temp * cov_cos_sin, determinant
    )
    fits = readings.groupBy("station_id").agg(
        count("*").alias("days"),
        bit_count(bit_or(expr("shiftleft(1, month(obs_date))"))).alias("months"),
        (avg("mean_temp") - cos_coef * avg("cos") - sin_coef * avg("sin")).alias(
            "level"
        ),
        cos_coef.alias("cos_coef"),
        sin_coef.alias("sin_coef"),
    )
    fits = fits.filter((col("days") >= min_days) & (col("months") == 12)).drop("months")

    residual = (
        col("mean_temp")
        - col("level")
        - col("cos_coef") * col("cos")
        - col("sin_coef") * col("sin")
    )
    return (
        readings.join(fits, "station_id")
        .groupBy(*fits.columns)
        .agg(
            hypot("cos_coef", "sin_coef").alias("amplitude"),
            sqrt(avg(residual * residual)).alias("rmse"),
        )
    )
