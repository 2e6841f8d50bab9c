"""Shuffle partitioning that bounds the number of rows per task.

Spark sizes tasks by compressed bytes. Readings and cells compress by 10x or more, so a task of the usual size has to
sort many millions of rows, and spills. These helpers derive the partition count from the row count instead.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64

from skyledger.operators.sizes import source_bytes
from skyledger.session import MAX_SHUFFLE_PARTITIONS, SHUFFLE_PARTITIONS

ROWS_PER_TASK = 500_000
# Inputs up to this size keep Spark's default partitioning, since counting their rows would cost more than it saves.
SMALL_SOURCE_BYTES = 16 * 2**20


def is_large(df: DataFrame) -> bool:
    """Return whether ``df`` is a batch DataFrame large enough to be worth counting before a shuffle."""
    return not df.isStreaming and source_bytes(df) > SMALL_SOURCE_BYTES


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for ``row_count`` rows: at least one per core, up to ``MAX_SHUFFLE_PARTITIONS``."""
    required_tasks = math.ceil(row_count / ROWS_PER_TASK)
    return min(
        max(required_tasks, spark.sparkContext.defaultParallelism),
        MAX_SHUFFLE_PARTITIONS,
    )


def max_streamed_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle bypass-merge threshold, or the number of cores if that is greater.

    Up to the threshold, a shuffle writes rows as they arrive. Above it, each map task first buffers its whole split.
    """
    sc = spark.sparkContext
    return max(
        int(sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")),
        sc.defaultParallelism,
    )


def repartition_if_large(
    df: DataFrame,
    keys: Sequence[str],
    pre_aggregate: Callable[[DataFrame], DataFrame],
    in_order: bool = False,
) -> DataFrame:
    """Repartition ``df`` by ``keys`` if it ``is_large``, so that grouping by a superset of the keys needs no shuffle.

    Intended for groups that mostly have one row, where map-side aggregation would sort whole input splits for no
    gain, and hashing the full grouping key would scatter rows that compress well together. Only skewed keys, with too
    many rows for one task, go through ``pre_aggregate``, which must preserve the columns and the result of the later
    grouping. With ``in_order``, range partitioning is used instead of hash partitioning.
    """
    if not is_large(df):
        return df
    key_hash = xxhash64(*keys)
    skewed_hashes_agg = collect_list(when(col("count") > ROWS_PER_TASK, col("digest")))
    # Safe to collect: there are fewer skewed keys than tasks.
    row_count, skewed_hashes = (
        df.groupBy(key_hash.alias("digest"))
        .count()
        .agg(F.sum("count"), skewed_hashes_agg)
        .first()
    )
    if skewed_hashes:
        df = df.filter(~key_hash.isin(skewed_hashes)).unionByName(
            pre_aggregate(df.filter(key_hash.isin(skewed_hashes)))
        )
    num_partitions = task_count(df.sparkSession, row_count or 0)
    if in_order:
        return df.repartitionByRange(num_partitions, *keys)
    # With fewer partitions than the session's shuffle setting, a later join on the keys would shuffle again.
    return df.repartition(
        max(num_partitions, int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))), *keys
    )
