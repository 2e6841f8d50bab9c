"""Data quality reports for the observation archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    regexp_extract,
    when,
)

from skyledger.catalog.lookup import with_station_number
from skyledger.climate.validity import is_plausible
from skyledger.functions.dates import is_valid_date
from skyledger.readings.validation import is_usable, with_station_id


def diagnose_unmatched_stations(
    station_stats: DataFrame, rejected_lines: DataFrame
) -> DataFrame:
    """Return unmatched stations with a ``cause``: not_in_catalog, or their catalog line's rejection reason."""
    unmatched_stats = station_stats.filter(isnull("station_id") & (col("readings") > 0))
    unmatched_stations = with_station_id(
        unmatched_stats.select("station_number", "readings", "first_year", "last_year")
    )
    line_station_id = regexp_extract("line", r'\A"([^"]*+)"', 1).alias("station_id")
    rejects_by_station = rejected_lines.groupBy(line_station_id).agg(
        count("*").alias("rejected_lines"), F.min("reason").alias("cause")
    )
    return unmatched_stations.join(rejects_by_station, "station_id", "left").fillna(
        {"rejected_lines": 0, "cause": "not_in_catalog"}
    )


def count_quality_issues_by_year(
    observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count each type of data quality issue per year. A row can have more than one issue."""

    def count_where(condition: Column, count_column: str = "copies") -> Column:
        return F.sum(when(condition, col(count_column)).otherwise(0))

    min_temp = col("min_temperature")
    max_temp = col("max_temperature")
    deduplicated = observations.groupBy(*observations.columns).agg(
        count("*").alias("copies")
    )
    station_year_counts = deduplicated.groupBy("station_number", "year").agg(
        F.sum("copies").alias("readings"),
        count_where(is_usable()).alias("usable"),
        count_where(~is_valid_date()).alias("bad_dates"),
        count_where(~is_plausible(col("mean_temp"))).alias("implausible"),
        count_where(
            is_plausible(min_temp) & is_plausible(max_temp) & (min_temp > max_temp)
        ).alias("swapped"),
        F.sum(col("copies") - 1).alias("repeats"),
    )
    return (
        station_year_counts.join(
            with_station_number(stations), "station_number", "left"
        )
        .groupBy(coalesce(col("year").cast("string"), lit("unknown")).alias("period"))
        .agg(
            F.sum("readings").alias("readings"),
            F.sum(col("readings") - col("usable")).alias("rejected"),
            count_where(col("station_id").isNull(), "usable").alias("unmatched"),
            *[
                F.sum(name).alias(name)
                for name in ("bad_dates", "implausible", "swapped", "repeats")
            ],
        )
    )
