"""Order-dependent operators for sequences that may be too long for one task.

A plain window sends all rows of a key to one task. Here the caller supplies ``bucket``, an expression that is
non-decreasing in the sort order, such as the ``piece`` column that ``with_range_bucket`` adds. Rows are sorted only
within their bucket, and just one or two rows per bucket are combined across the buckets of a key.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    get,
    lag,
    last,
    lead,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from skyledger.functions.dates import time_bucket
from skyledger.sources.scratch import materialize


def with_range_bucket(df: DataFrame, *order_by: str) -> DataFrame:
    """Add ``piece``, a bucket id for ranges of ``order_by`` with roughly equal row counts, even on skewed data."""
    # Range boundaries are sampled, so materialize the result to keep bucket ids stable across evaluations.
    return materialize(
        df.repartitionByRange(*order_by).withColumn("piece", spark_partition_id())
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: str, bucket: Column, value: Column
) -> DataFrame:
    """Add ``previous``: the non-null ``value`` of the preceding row, or null for a key's first row.

    ``order_by`` must be unique within a key.
    """
    return _with_adjacent(df, keys, asc(order_by), bucket, value, "previous")


def with_next(
    df: DataFrame, keys: Sequence[str], order_by: str, bucket: Column, value: Column
) -> DataFrame:
    """Add ``following``: the non-null ``value`` of the next row, or null for a key's last row."""
    return _with_adjacent(df, keys, desc(order_by), bucket, value, "following")


def _with_adjacent(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    bucket: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    bucket_window = Window.partitionBy(*keys, "_piece").orderBy(order_by)
    is_interior = lag(lit(True)).over(bucket_window) & lead(lit(True)).over(
        bucket_window
    )
    lagged = df.withColumn("_piece", bucket).withColumns(
        {
            output_col: lag(value).over(bucket_window),
            "_interior_of": when(is_interior, col("_piece")),
        }
    )
    # The first and last rows of all of a key's buckets share one window partition; interior rows stay in their bucket.
    boundary_window = Window.partitionBy(*keys, "_interior_of").orderBy(order_by)
    return lagged.withColumn(
        output_col, coalesce(output_col, lag(value).over(boundary_window))
    ).drop("_piece", "_interior_of")


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: str, bucket: Column
) -> DataFrame:
    """Add ``position``, the 1-based row number within each key."""
    bucketed = df.withColumn("_piece", struct(*keys, bucket.alias("number")))
    offset_window = Window.partitionBy(*[f"_piece.{key}" for key in keys]).orderBy(
        "_piece.number"
    )
    bucket_counts = bucketed.groupBy("_piece").count()
    offsets = bucket_counts.select(
        "_piece", (F.sum("count").over(offset_window) - col("count")).alias("_offset")
    )
    position = col("_offset") + row_number().over(
        Window.partitionBy("_piece").orderBy(order_by)
    )
    return bucketed.join(offsets, "_piece").select(
        *df.columns, position.alias("position")
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight: Column
) -> tuple[DataFrame, int]:
    """Add ``running_total``, the inclusive cumulative sum of an integer ``weight`` over the whole table.

    ``order_by`` must be unique. Also returns the grand total. Only one subtotal per partition is collected.
    """
    bucketed = with_range_bucket(df, *order_by)
    subtotals = dict(bucketed.groupBy("piece").agg(F.sum(weight)).collect())
    bucket_ids = range(max(subtotals, default=0) + 1)
    offsets = list(
        accumulate((subtotals.get(bucket_id, 0) for bucket_id in bucket_ids), initial=0)
    )
    window = (
        Window.partitionBy("piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = get(lit(offsets), "piece") + F.sum(weight).over(window)
    return (
        bucketed.withColumn("running_total", running_total).drop("piece"),
        offsets[-1],
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    valid_from_col: str,
    bucket_duration: timedelta = timedelta(hours=6),
    num_salts: int = 256,
) -> DataFrame:
    """Left join each row to the latest version of its key with ``valid_from_col`` at or before ``time_col``.

    A null ``valid_from_col`` means no lower bound. Rows and versions are unioned into one timeline rather than joined
    pairwise, so a key with many of both costs their sum, not their product. The timeline is partitioned by time bucket
    and salted with a row hash, and each partition is seeded with the version in effect at the start of its bucket.
    """
    version_cols = [
        valid_from_col,
        *[name for name in versions.columns if name not in (key, valid_from_col)],
    ]
    partition_cols = [key, "_piece", "_lane"]
    probes = df.withColumns(
        {
            "_time": col(time_col),
            "_piece": time_bucket(col(time_col), bucket_duration),
            "_lane": pmod(F.hash(*df.columns), num_salts),
            "_is_row": lit(True),
        }
    )
    changes = versions.select(
        key,
        col(valid_from_col).alias("_time"),
        time_bucket(col(valid_from_col), bucket_duration).alias("_piece"),
        struct(*version_cols).alias("_version"),
    )
    latest_per_bucket = changes.groupBy(key, "_piece").agg(
        F.max("_version").alias("_version")
    )
    partitions = probes.select(*partition_cols).distinct()
    bucket_timeline = partitions.unionByName(
        latest_per_bucket, allowMissingColumns=True
    )
    seed_versions = _forward_fill_version(
        bucket_timeline, [key], ["_piece", asc_nulls_last("_lane")]
    ).filter(col("_lane").isNotNull())
    salted_versions = seed_versions.unionByName(
        changes.join(partitions, [key, "_piece"]), allowMissingColumns=True
    )
    timeline = _forward_fill_version(
        probes.unionByName(salted_versions, allowMissingColumns=True),
        partition_cols,
        ["_time", "_is_row"],
    )
    return timeline.filter("_is_row").select(*df.columns, "_version.*")


def _forward_fill_version(
    timeline: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return timeline.withColumn(
        "_version", last("_version", ignorenulls=True).over(window)
    )
