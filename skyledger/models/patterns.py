"""Leading empirical orthogonal functions (EOFs) of the daily anomaly maps.

The cell-by-date matrix stays distributed, with one sparse row per cell. Its leading singular vectors are computed by
block Lanczos iteration with thick restarts. Each iteration multiplies the rows by a few dozen time series and collects
the same number to the driver, with their length bounded by the date range.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    cos,
    get,
    lit,
    posexplode,
    radians,
    sqrt,
    struct,
    transform,
    unix_date,
)

from skyledger.sources.scratch import materialize
from skyledger.sources.shipping import ship_library

# Modes whose sum of squared scores is below this threshold are dropped.
MIN_VARIANCE = 1e-6
# Extra vectors iterated beyond the requested modes, to speed up convergence when eigenvalues are close.
OVERSAMPLING_VECTORS = 29


def compute_leading_patterns(
    anomalies: DataFrame, num_modes: int = 3, tolerance: float = 1e-4
) -> DataFrame:
    """Return the ``loading`` of each cell and the ``explained`` variance ratio for each ``mode``, numbered from 1.

    ``anomalies`` is the output of ``compute_cell_anomalies``. Cells are weighted by the square root of their area, and
    missing days are treated as zero anomaly. Loadings are orthonormal. Iteration stops once each mode's variance has
    converged to within the relative ``tolerance``.
    """
    spark = anomalies.sparkSession
    ship_library(spark)
    weighted_anomaly = col("anomaly") * sqrt(cos(radians(col("grid_lat") + 0.5)))
    day = unix_date("obs_date")
    cells = materialize(
        anomalies.groupBy("grid_lat", "grid_lon").agg(
            collect_list(
                struct(day.alias("day"), weighted_anomaly.alias("value"))
            ).alias("entries"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.sum(weighted_anomaly * weighted_anomaly).alias("variance"),
        )
    )
    stats = cells.agg(F.min("first_day"), F.max("last_day"), F.sum("variance")).first()
    first_day, last_day, total_variance = (stat or 0 for stat in stats)
    day_offsets = transform("entries", lambda entry: entry.day - first_day).alias(
        "days"
    )
    rows = cells.select(
        "grid_lat", "grid_lon", day_offsets, col("entries.value").alias("values")
    )

    multiply = partial(_gram_product, rows)
    variances, eigenvectors, products = _compute_top_eigenpairs(
        multiply, last_day - first_day + 1, num_modes, tolerance
    )
    has_variance = variances >= MIN_VARIANCE
    explained_ratios = (
        (products[:, has_variance] ** 2).sum(axis=0)
        / variances[has_variance]
        / total_variance
    )
    scaled_vectors = spark.sparkContext.broadcast(
        eigenvectors[:, has_variance] / np.sqrt(variances[has_variance])
    )
    loadings = rows.mapInArrow(
        partial(_compute_loadings, scaled_vectors),
        "grid_lat int, grid_lon int, loadings array<double>",
    )
    return loadings.select("*", posexplode("loadings")).select(
        (col("pos") + 1).alias("mode"),
        "grid_lat",
        "grid_lon",
        col("col").alias("loading"),
        get(lit(explained_ratios.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
    )


def _compute_top_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray],
    num_days: int,
    num_modes: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top eigenvalues, their eigenvectors V, and A @ V, where A is the matrix that ``multiply`` applies."""
    block_size = num_modes + OVERSAMPLING_VECTORS
    basis = products = np.zeros((num_days, 0))
    directions = np.random.default_rng(0).normal(size=(num_days, block_size))
    while True:
        new_vectors = np.linalg.qr(np.hstack([basis, directions])).Q[
            :, basis.shape[1] :
        ]
        basis, products = np.hstack([basis, new_vectors]), np.hstack(
            [products, multiply(new_vectors)]
        )
        eigenvalues, rotation = (
            part[..., ::-1][..., : 3 * block_size]
            for part in np.linalg.eigh(basis.T @ products)
        )
        basis, products = basis @ rotation, products @ rotation
        directions = (products - basis * eigenvalues)[:, :block_size]
        residual_norms = np.linalg.norm(directions[:, :num_modes], axis=0)
        if (
            residual_norms
            <= tolerance * np.abs(eigenvalues[:num_modes]) + 1e-12 * eigenvalues[0]
        ).all():
            return (
                eigenvalues[:num_modes],
                basis[:, :num_modes],
                products[:, :num_modes],
            )


def _gram_product(rows: DataFrame, series: np.ndarray) -> np.ndarray:
    """Compute ``X.T @ X @ series``, where X is the sparse matrix stored in ``rows``."""
    broadcast_series = rows.sparkSession.sparkContext.broadcast(series)
    columns = [f"s{index}" for index in range(series.shape[1])]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(broadcast_series.value)
        for batch in batches:
            for days, values in _iter_sparse_rows(batch):
                product[days] += np.outer(values, values @ broadcast_series.value[days])
        yield pa.record_batch(
            [np.arange(len(product)), *product.T.copy()], names=["day", *columns]
        )

    partial_products = rows.mapInArrow(
        multiply_partition,
        ", ".join(["day long", *[f"{name} double" for name in columns]]),
    )
    sums = partial_products.groupBy("day").sum(*columns).toArrow()
    product = np.zeros_like(series)
    product[sums["day"].to_numpy()] = np.column_stack(sums.columns[1:])
    return product


def _compute_loadings(
    series: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        products = [
            values @ series.value[days] for days, values in _iter_sparse_rows(batch)
        ]
        loadings = pa.array(products, pa.list_(pa.float64()))
        yield batch.select(["grid_lat", "grid_lon"]).append_column("loadings", loadings)


def _iter_sparse_rows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return zip(
        *(batch[name].to_numpy(zero_copy_only=False) for name in ("days", "values"))
    )
