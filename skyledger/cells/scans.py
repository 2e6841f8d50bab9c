"""Prefix scans and spatial queries on the cell table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    left,
    lit,
    when,
)

from skyledger.cells.layout import TEMP_CELL, decode_numeric_value
from skyledger.functions.keys import KEY_LENGTH, PLACE_LENGTH, extract_key_place
from skyledger.operators.joins import lookup_join
from skyledger.operators.sizes import materialize_with_size
from skyledger.operators.spatial import join_points_to_areas
from skyledger.sources.scratch import materialize


def compute_extremes_by_place(cells: DataFrame, prefix: str = "") -> DataFrame:
    """Compute the count, minimum and maximum of live temperatures per location, for keys with a literal ``prefix``.

    The prefix filter is pushed down to the Parquet reader, which skips files outside the key range.
    """
    matching_cells = cells.filter(
        col("row_key").startswith(prefix) & TEMP_CELL.matches()
    )
    latest = matching_cells.groupBy("row_key").agg(
        TEMP_CELL.live_version().alias("cell")
    )
    temps = latest.select(
        extract_key_place().alias("place"),
        decode_numeric_value("cell.value").alias("temp"),
    )
    return temps.groupBy("place").agg(
        count("temp").alias("readings"),
        count_if(col("temp").isNull()).alias("bad_values"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
    )


def summarise_prefix_scans(records: DataFrame, scans: DataFrame) -> DataFrame:
    """Summarise the records matching each scan's literal ``key_prefix``. A null prefix matches nothing.

    Records are pre-aggregated by prefix and each scan joins to one group, so overlapping scans add no cost. A prefix
    longer than ``place`` matches a single location, so only that location's records are exploded, once per requested
    length. Shorter prefixes cover whole locations and are rolled up from the per-location summaries.
    """
    prefix_length = F.length("key_prefix")
    prefixes = materialize_with_size(
        scans.select("key_prefix").filter(prefix_length <= KEY_LENGTH).distinct()
    )
    short_lengths = [
        length
        for (length,) in prefixes.filter(prefix_length <= PLACE_LENGTH)
        .select(prefix_length)
        .distinct()
        .collect()
    ]
    prefixes_by_place = prefixes.filter(prefix_length > PLACE_LENGTH).groupBy(
        extract_key_place("key_prefix").alias("place")
    )
    record_summaries = records.select(
        "place",
        lit(1).alias("records"),
        col("row_key").alias("first_key"),
        col("row_key").alias("last_key"),
        col("mean_temp").alias("min_temp"),
        col("mean_temp").alias("max_temp"),
    )

    def explode_prefixes(df: DataFrame, lengths: Column) -> DataFrame:
        return df.withColumn("length", explode(lengths)).withColumn(
            "key_prefix", left("first_key", "length")
        )

    with_lengths = lookup_join(
        record_summaries,
        materialize_with_size(
            prefixes_by_place.agg(collect_set(prefix_length).alias("asked"))
        ),
        ["place"],
        "left",
    )
    place_lengths = concat(lit([PLACE_LENGTH]), coalesce("asked", array()))
    place_summaries = materialize(
        explode_prefixes(with_lengths, place_lengths)
        .groupBy("key_prefix")
        .agg(*_summary_merge_aggregates())
    )
    rollup_lengths = when(prefix_length > PLACE_LENGTH, array(prefix_length)).otherwise(
        lit(short_lengths)
    )
    requested_summaries = lookup_join(
        explode_prefixes(place_summaries, rollup_lengths),
        prefixes,
        ["key_prefix"],
        "left_semi",
    )
    prefix_summaries = requested_summaries.groupBy("key_prefix").agg(
        count("*").alias("places"), *_summary_merge_aggregates()
    )

    scan_results = lookup_join(scans, prefix_summaries, ["key_prefix"], "left")
    columns = [
        "scan_id",
        "records",
        "places",
        "first_key",
        "last_key",
        "min_temp",
        "max_temp",
    ]
    return scan_results.select(*columns).fillna(0, ["records", "places"])


def _summary_merge_aggregates() -> list[Column]:
    return [
        F.sum("records").alias("records"),
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
    ]


def compute_area_monthly_temps(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute monthly temperature statistics for each area that contains records.

    Keys with signed coordinates do not sort spatially, so a range scan cannot cover a bounding box. Records are
    pre-aggregated by location and month, then spatially joined to the areas.
    """
    monthly = records.groupBy("place", "lat", "lon", "year", "month").agg(
        count("*").alias("records"),
        F.sum("mean_temp").alias("total"),
        F.min("mean_temp").alias("min_temp"),
        F.max("mean_temp").alias("max_temp"),
    )
    points = monthly.withColumns(
        {axis: col(axis).cast("float") for axis in ("lat", "lon")}
    )
    return (
        join_points_to_areas(points, areas)
        .groupBy("area_id", "year", "month")
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("places"),
            (F.sum("total") / F.sum("records")).alias("avg_temp"),
            F.min("min_temp").alias("min_temp"),
            F.max("max_temp").alias("max_temp"),
        )
    )
