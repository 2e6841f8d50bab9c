"""Per-station observation statistics and the run metrics derived from them.

Observations are aggregated before the catalog join, so individual rows are never joined or shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    from_json,
    isnull,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from skyledger.catalog.lookup import with_station_number
from skyledger.functions.geo import DEFAULT_BOX, Box
from skyledger.readings.validation import rejection_reason, is_usable, reading_columns
from skyledger.schemas import BIGINT, DOUBLE, OBSERVATION_SCHEMA, build_schema
from skyledger.sources.scratch import materialize

RUN_COUNTS_SCHEMA = build_schema(
    source_rows=BIGINT, rejected_rows=BIGINT, unmatched_rows=BIGINT, box_readings=BIGINT
)
RUN_METRICS_SCHEMA = build_schema(RUN_COUNTS_SCHEMA, min_temp=DOUBLE, max_temp=DOUBLE)


def compute_station_stats(
    observations: DataFrame, stations: DataFrame, *extra_keys: str
) -> DataFrame:
    """Count ``source_rows`` and usable ``readings`` per ``station_number``, with the readings' ranges and checksum.

    The columns of ``stations`` are appended, and are null for stations missing from the lookup.
    """
    usable = is_usable()
    typed_columns = {
        name: when(usable, column) for name, column in reading_columns().items()
    }
    readings = observations.withColumns(typed_columns).withColumn(
        "hash", xxhash64(*typed_columns)
    )
    # Duplicate pairs cancel out in the XOR but not in the sum, which uses only the low 16 bits to avoid overflow.
    checksum = xxhash64(
        bit_xor("hash"), F.sum(col("hash").bitwiseAND(0xFFFF)), count("*")
    )
    station_stats = readings.groupBy("station_number", *extra_keys).agg(
        count("*").alias("source_rows"),
        count("mean_temp").alias("readings"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min("mean_temp").cast("double").alias("min_temp"),
        F.max("mean_temp").cast("double").alias("max_temp"),
        checksum.alias("checksum"),
    )
    return station_stats.join(with_station_number(stations), "station_number", "left")


def compute_stats_and_rejects(
    observations: DataFrame, stations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return materialized station stats and the rejected observations with their ``reason``, from a single scan.

    Each rejected row is serialized into a grouping key, so it can be recovered from its own zero-reading stats row.
    """
    # JSON preserves negative zero through the groupBy. Grouping by partition ID avoids skew from mass duplicates.
    reject_keys = {
        "unusable": to_json(struct(*OBSERVATION_SCHEMA.names)),
        "origin": spark_partition_id(),
    }
    keyed = observations.withColumns(
        {name: when(~is_usable(), column) for name, column in reject_keys.items()}
    )
    station_stats = materialize(compute_station_stats(keyed, stations, *reject_keys))
    explode_duplicates = explode(
        array_repeat(lit(True), col("source_rows").cast("int"))
    )
    rejects = station_stats.dropna(subset="unusable").select(
        from_json("unusable", OBSERVATION_SCHEMA).alias("row"), explode_duplicates
    )
    return station_stats, rejects.select("row.*").withColumn(
        "reason", rejection_reason()
    )


def reading_counts(station_stats: DataFrame) -> DataFrame:
    """Return the reading counts to use as ``key_counts`` when joining readings to stations."""
    return station_stats.select("station_number", col("readings").alias("count"))


def run_metric_aggregates(box: Box = DEFAULT_BOX) -> list[Column]:
    """Return the ``RUN_METRICS_SCHEMA`` aggregates over station stats. Temperature extremes are limited to ``box``."""
    return [
        _sum_or_zero(col("source_rows")).alias("source_rows"),
        _sum_or_zero(col("source_rows") - col("readings")).alias("rejected_rows"),
        _sum_or_zero(when(isnull("station_id"), col("readings"))).alias(
            "unmatched_rows"
        ),
        _sum_or_zero(when(box.contains(), col("readings"))).alias("box_readings"),
        F.min(when(box.contains(), col("min_temp"))).alias("min_temp"),
        F.max(when(box.contains(), col("max_temp"))).alias("max_temp"),
    ]


def combine_metrics(metrics: DataFrame) -> DataFrame:
    """Aggregate per-run or per-micro-batch ``metrics`` into a single ``RUN_METRICS_SCHEMA`` row."""
    counts = [_sum_or_zero(col(name)).alias(name) for name in RUN_COUNTS_SCHEMA.names]
    return metrics.agg(
        *counts,
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp")
    )


def fingerprint() -> Column:
    """Return an order-independent hash of a load's readings and stations, as an aggregate over station stats."""
    station_hash = when(
        col("readings") > 0, xxhash64("station_number", "checksum", "name", "place")
    )
    return F.hex(coalesce(bit_xor(station_hash), lit(0)))


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))
