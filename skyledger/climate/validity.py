"""Validity checks for analysis: an observation needs a station, a valid date and a plausible temperature."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from skyledger.functions.dates import is_valid_date, try_make_date
from skyledger.functions.keys import station_id

PLAUSIBLE_RANGE_F = (-150, 150)


def is_plausible(temp: Column) -> Column:
    """Check that ``temp`` is in the plausible range. False for NaN and sentinels such as 9999.9; null for null."""
    return temp.between(*PLAUSIBLE_RANGE_F)


def is_valid() -> Column:
    """Check that an observation has a station, a valid date and a plausible mean temperature. Never null."""
    temp = col("mean_temp")
    return (
        col("station_number").isNotNull()
        & temp.isNotNull()
        & is_plausible(temp)
        & is_valid_date()
    )


def filter_valid_observations(observations: DataFrame) -> DataFrame:
    """Filter to valid observations and add ``station_id`` and ``obs_date``."""
    derived_cols = {
        "station_id": station_id(col("station_number")),
        "obs_date": try_make_date(),
    }
    return observations.filter(is_valid()).withColumns(derived_cols)
