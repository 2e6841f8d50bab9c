"""Date expressions that tolerate invalid input and do not depend on the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    make_date,
    pmod,
    trunc,
    unix_micros,
    when,
)

# Readings dated outside these years are treated as undated. This caps a station's series at 73,049 days,
# which keeps per-station windows safe at any scale.
FIRST_YEAR = 1900
LAST_YEAR = 2099


def is_valid_month() -> Column:
    """Check that ``year`` and ``month`` form a valid month in the supported years. May be null if either is null."""
    return col("year").between(FIRST_YEAR, LAST_YEAR) & col("month").between(1, 12)


def is_valid_date() -> Column:
    """Check that ``year``, ``month`` and ``day`` form a valid date in the supported years. Never null."""
    year, month = col("year"), col("month")
    is_leap_year = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    days_in_month = (
        when(month == 2, 28 + is_leap_year.cast("int"))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    return coalesce(is_valid_month() & col("day").between(1, days_in_month), lit(False))


def try_make_date() -> Column:
    """Build a date from the ``year``, ``month`` and ``day`` columns, or return null if they are invalid."""
    return when(
        is_valid_date(),
        make_date(*[col(part).cast("int") for part in ("year", "month", "day")]),
    )


def year_and_month(date_col: str = "obs_date") -> list[Column]:
    """Extract ``year`` and ``month`` from a date column for use as grouping keys."""
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def month_label(year: Column, month: Column) -> Column:
    """Format a valid year and month as a string, such as 2010-03."""
    return concat(year.cast("string"), lit("-"), lpad(month.cast("string"), 2, "0"))


def week_label(date: Column) -> Column:
    """Format the Monday of a date's week as a string, such as 2012-01-02."""
    return trunc(date, "week").cast("string")


def time_bucket(timestamp: Column, interval: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``interval`` that contains ``timestamp``."""
    micros = unix_micros(timestamp)
    interval_micros = lit(interval // timedelta(microseconds=1))
    return call_function("div", micros - pmod(micros, interval_micros), interval_micros)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))
