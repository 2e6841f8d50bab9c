"""Cardinality estimates, split keys and write hotspots for the cell table, computed without a full shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    xxhash64,
)

from skyledger.catalog.lookup import with_station_number
from skyledger.functions.keys import extract_key_place, row_key
from skyledger.operators.sequences import with_running_total
from skyledger.readings.enrichment import enrich_readings
from skyledger.readings.validation import DATE_PARTS

# Sketches with 2**14 registers have a standard error below one percent.
SKETCH_BITS = 14


def estimate_distinct_counts(enriched_readings: DataFrame) -> DataFrame:
    """Estimate distinct counts of stations, locations and row keys per year and overall (period ``all``).

    Yearly HyperLogLog sketches are built in a single pass, then merged for the overall row.
    """
    metric_columns = {
        "stations": ["station_id"],
        "places": ["place"],
        "row_keys": ["place", *DATE_PARTS],
    }
    hashed = enriched_readings.withColumns(
        {name: xxhash64(*columns) for name, columns in metric_columns.items()}
    )
    yearly_sketches = hashed.groupBy("year").agg(
        count("*").alias("readings"),
        *[hll_sketch_agg(name, SKETCH_BITS).alias(name) for name in metric_columns],
    )
    period_sketches = yearly_sketches.withColumn(
        "period", explode(array(col("year").cast("string"), lit("all")))
    )
    return period_sketches.groupBy("period").agg(
        F.sum("readings").alias("readings"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in metric_columns
        ],
    )


def compute_split_keys(
    readings: DataFrame, stations: DataFrame, ranges: int = 32
) -> DataFrame:
    """Compute the ``ranges - 1`` row keys that split a load into equal ranges. ``stations`` must include ``place``.

    Keys sort by location first, so per-location counts identify the location of each split point. Only the readings
    at those locations (at most ``ranges - 1`` locations) are then counted by key.
    """
    per_station = (
        readings.groupBy("station_number")
        .count()
        .join(with_station_number(stations), "station_number")
    )
    per_place = per_station.groupBy(col("place").alias("key")).agg(
        F.sum("count").alias("count")
    )
    place_totals, total = with_running_total(per_place, ["key"], col("count"))

    # Split point k is the row at position ceil(k * total / ranges).
    def count_splits_up_to(position: Column) -> Column:
        return least(
            call_function("div", position * ranges, lit(max(total, 1))), lit(ranges - 1)
        ).cast("int")

    first_split = count_splits_up_to(col("running_total") - col("count")) + 1
    last_split = count_splits_up_to(col("running_total"))
    contains_split = first_split <= last_split

    split_places = [
        place
        for (place,) in place_totals.filter(contains_split).select("key").collect()
    ]
    split_readings = enrich_readings(
        readings, stations.filter(col("place").isin(split_places))
    )
    per_key = split_readings.groupBy(row_key().alias("key")).count()
    other_places = place_totals.filter(~contains_split).select("key", "count")
    key_totals, _ = with_running_total(
        per_key.union(other_places), ["key"], col("count")
    )
    split_no = explode(sequence(first_split, last_split)).alias("split_no")
    return key_totals.filter(contains_split).select(
        split_no, col("key").alias("split_key")
    )


def find_write_hotspots(cells: DataFrame, min_fraction: float = 0.01) -> DataFrame:
    """Find locations that account for at least ``min_fraction`` of all writes, including replays.

    Counts are exact. Files are sorted by key, so each task sees few locations and shuffles one partial count for each.
    """
    counts = cells.groupBy(extract_key_place().alias("place")).agg(
        count("*").alias("writes")
    )
    return counts.filter(
        col("writes") / counts.agg(F.sum("writes")).scalar() >= min_fraction
    )
