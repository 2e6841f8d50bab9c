"""Deduplication and top-N selection per key. Each task reduces its rows before the shuffle, so hot keys add no skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by the ``order_by`` columns, with null sorting lowest and NaN highest.

    Ties are broken by the remaining columns, so the result never depends on row order. Supports streaming DataFrames.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *tiebreakers)).alias("_chosen")
    )
    return deduplicated.select(*keys, "_chosen.*").select(*df.columns)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key sorted by ``order_by``, numbered from 1 in ``rank_column``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)
