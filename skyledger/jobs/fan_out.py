"""Build both published outputs from one readings DataFrame and collect run metrics in the same pass."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from skyledger.cells.layout import to_cells, with_row_key
from skyledger.functions.geo import DEFAULT_BOX, Box
from skyledger.operators.partitions import task_count
from skyledger.operators.sequences import with_running_total
from skyledger.operators.sizes import materialize_with_size
from skyledger.readings.enrichment import join_stations
from skyledger.readings.tallies import reading_counts
from skyledger.readings.warehouse import to_warehouse_rows
from skyledger.session import SHUFFLE_PARTITIONS

# The name under which Spark's query listeners receive the metrics.
METRICS_NAME = "skyledger_run"
LEAST_READINGS_PER_RANGE = 100_000


class FanOutResult(NamedTuple):
    cells: DataFrame
    warehouse_rows: DataFrame
    # ``unmatched_rows``, plus ``min_temp`` and ``max_temp`` in the bounding box. Available after the warehouse write.
    metrics: Observation


def fan_out(
    readings: DataFrame, stats: DataFrame, version_ms: int, box: Box = DEFAULT_BOX
) -> FanOutResult:
    """Build two cells and one warehouse row for each reading that matches a station, regardless of ``box``.

    ``stats`` must describe the same readings and include the stations' ``place`` column. They identify skewed stations
    and determine the key range boundaries of the cell files, so the readings need no counting or sampling. Each output
    scans ``readings`` once; cache it to share the scan.
    """
    stations, num_ranges = _with_key_ranges(
        stats.filter(isnotnull("station_id") & (col("readings") > 0))
    )
    lookup = stations.select(
        "station_number",
        "name",
        "place",
        box.contains().alias("in_box"),
        "first_range",
        "ranges",
    )
    joined = join_stations(
        readings, materialize_with_size(lookup), "left", reading_counts(stats)
    )

    is_matched = isnotnull("first_range")
    box_temp = when(col("in_box"), col("mean_temp").cast("double"))
    metrics = Observation(METRICS_NAME)
    temp_aggs = [F.min(box_temp).alias("min_temp"), F.max(box_temp).alias("max_temp")]
    observed = joined.observe(
        metrics, count_if(~is_matched).alias("unmatched_rows"), *temp_aggs
    )

    # Salt by month and source partition to spread a skewed station across its ranges, even for a single hot key.
    salt = pmod(F.hash("year", "month", spark_partition_id()), col("ranges"))
    key_range = (col("first_range") + salt).alias("key_range")
    keyed = with_row_key(joined.filter(is_matched)).select(
        "row_key", "name", "mean_temp", key_range
    )
    # Sort before expanding each reading into two cells, which halves the number of shuffled rows.
    sorted_df = (
        keyed.repartitionById(num_ranges, "key_range")
        .drop("key_range")
        .sortWithinPartitions("row_key")
    )
    return FanOutResult(
        to_cells(sorted_df, version_ms),
        to_warehouse_rows(observed.filter(is_matched)),
        metrics,
    )


def _with_key_ranges(stations: DataFrame) -> tuple[DataFrame, int]:
    """Split location keys into ranges balanced by reading count. A station spans ``ranges`` from ``first_range`` on."""
    spark = stations.sparkSession
    reading_count = col("readings")
    cumulative_df, total_readings = with_running_total(
        stations, ["place", "station_number"], reading_count
    )
    num_tasks = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), task_count(spark, total_readings)
    )
    num_ranges = min(total_readings // LEAST_READINGS_PER_RANGE + 1, num_tasks)
    range_size = (total_readings + 1) / num_ranges
    range_span = greatest(F.round(reading_count / range_size), lit(1)).cast("int")
    first_range = floor(
        (col("running_total") - reading_count / 2) / range_size - (range_span - 1) / 2
    ).cast("int")
    return (
        cumulative_df.withColumns({"first_range": first_range, "ranges": range_span}),
        num_ranges,
    )
