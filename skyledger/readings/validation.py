"""Validation of raw observations and conversion of the usable ones to typed readings.

Only rows that would fail the job are rejected here. Invalid dates and implausible temperatures pass, because the
published tables mirror the source; ``skyledger.climate.validity`` applies the stricter rules that analyses need.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from skyledger import schemas
from skyledger.functions.keys import station_id
from skyledger.functions.numbers import is_finite
from skyledger.operators.screening import filter_rejected

DATE_PARTS = ("year", "month", "day")
# Sentinel value for sites without a WBAN number.
NO_WBAN_NUMBER = 99999


def _is_complete() -> Column:
    has_station, has_year, has_month, has_day, has_temp = (
        isnotnull(name) for name in ("station_number", *DATE_PARTS, "mean_temp")
    )
    return has_station & has_year & has_month & has_day & has_temp


def _has_int_date() -> Column:
    year_fits_int, month_fits_int, day_fits_int = (
        col(part).between(-(2**31), 2**31 - 1) for part in DATE_PARTS
    )
    return year_fits_int & month_fits_int & day_fits_int


def _has_float_temp() -> Column:
    return is_finite(col("mean_temp").cast("float"))


def is_usable() -> Column:
    """Check that an observation has a station, date parts that fit in 32 bits and a finite temperature. Never null."""
    return _is_complete() & _has_int_date() & _has_float_temp()


def rejection_reason() -> Column:
    """Return the reason code of the first failed validation check, or null if the observation is usable."""
    return (
        when(~_is_complete(), "null_field")
        .when(~_has_int_date(), "bad_integer")
        .when(~_has_float_temp(), "bad_number")
    )


def normalised_wban_number() -> Column:
    """Return ``wban_number`` with nulls replaced by the ``NO_WBAN_NUMBER`` sentinel."""
    return coalesce("wban_number", lit(NO_WBAN_NUMBER))


def reading_columns() -> dict[str, Column]:
    """Return ``withColumns`` expressions that cast a usable observation's date parts and temperature to 32 bits."""
    return {
        **{part: col(part).try_cast("int") for part in DATE_PARTS},
        "mean_temp": col("mean_temp").cast("float"),
    }


def to_typed_readings(observations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast the usable observations to typed readings, retaining the extra columns in ``keep``."""
    return (
        observations.filter(is_usable())
        .withColumns(reading_columns())
        .select(*schemas.READING_SCHEMA.names, *keep)
    )


def with_station_id(df: DataFrame) -> DataFrame:
    """Replace ``station_number`` with ``station_id``, in the format used by the catalog and all reports."""
    formatted = df.withColumn("station_number", station_id(col("station_number")))
    return formatted.withColumnRenamed("station_number", "station_id")


def get_rejected_observations(observations: DataFrame) -> DataFrame:
    """Return the unusable observations, unchanged, with their rejection ``reason``."""
    return filter_rejected(observations.withColumn("reason", rejection_reason()))


def preview(observations: DataFrame, year: int, limit: int) -> DataFrame:
    """Return up to ``limit`` arbitrary raw observations from ``year`` to preview a source."""
    return observations.filter(col("year") == year).limit(limit)
