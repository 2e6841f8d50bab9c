"""Point-in-interval joins that scale to heavily overlapping periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from skyledger.operators.joins import lookup_join
from skyledger.operators.sizes import materialize_with_size
from skyledger.sources.scratch import materialize


def period_join(
    df: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    max_time: int,
) -> DataFrame:
    """Add the count and ``greatest`` value of the ``periods`` that match a row's keys and contain ``event_time``.

    A period has a ``start``, an exclusive ``end`` and a ``value``. Times are integers up to ``max_time``, such as day
    numbers. To avoid a many-to-many join, each key's periods are collapsed into one timeline of at most ``max_time``
    disjoint segments, and each row finds its segment by binary search.
    """
    timelines = materialize_with_size(_build_timelines(periods, keys, max_time))
    (max_segments,) = timelines.agg(F.max(size("_timeline"))).first()
    joined = lookup_join(df, timelines, keys, "left").withColumns(
        {"_at": event_time, "_begun": lit(0)}
    )
    # Binary search, one bit per step, for the number of segments that start at or before the event time.
    for power in reversed(range((max_segments or 0).bit_length())):
        candidate = col("_begun").bitwiseOR(2**power)
        has_started = try_element_at("_starts", candidate) <= col("_at")
        joined = joined.withColumn(
            "_begun", when(has_started, candidate).otherwise(col("_begun"))
        )
    segment = get("_timeline", col("_begun") - 1)
    period_count = coalesce(segment["periods"], lit(0))
    return joined.select(
        *df.columns,
        period_count.alias("periods"),
        segment["greatest"].alias("greatest")
    )


def _build_timelines(
    periods: DataFrame, keys: Sequence[str], max_time: int
) -> DataFrame:
    """Build a sorted array of segments per key, with a new segment wherever a period starts or ends.

    To avoid comparing periods pairwise, each is split into a few aligned blocks whose lengths are powers of two
    (dyadic intervals). A segment aggregates the one block of each length that contains its start.
    """
    block_length = explode(
        lit([2**power for power in range(max_time.bit_length())])
    ).alias("length")
    periods = periods.filter(col("start") < col("end")).groupBy(*keys, "start", "end")
    periods = materialize(
        periods.agg(count("*").alias("periods"), F.max("value").alias("greatest"))
    )
    aggregates = [
        F.sum("periods").alias("periods"),
        F.max("greatest").alias("greatest"),
    ]

    # A block belongs to a period if it fits inside the period and its parent block, of twice the length, does not.
    start_block = ceil(col("start") / col("length"))
    end_block = floor(col("end") / col("length"))
    edge_blocks = array(
        when(start_block % 2 == 1, start_block), when(end_block % 2 == 1, end_block - 1)
    )
    blocks = (
        periods.select("*", block_length)
        .filter(start_block < end_block)
        .withColumn("block", explode(edge_blocks))
        .dropna(subset="block")
        .groupBy(*keys, "length", "block")
        .agg(*aggregates)
    )
    boundaries = periods.select(
        *keys, explode(array("start", "end")).alias("start")
    ).distinct()
    segments = (
        boundaries.select("*", block_length)
        .withColumn("block", floor(col("start") / col("length")))
        .join(blocks, [*keys, "length", "block"], "left")
        .groupBy(*keys, "start")
        .agg(*aggregates)
    )
    timeline = sort_array(collect_list(struct("start", "periods", "greatest")))
    return segments.groupBy(*keys).agg(
        timeline.alias("_timeline"), timeline["start"].alias("_starts")
    )
