"""Station ids, row keys and report labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    isnotnull,
    lit,
    lpad,
    regexp_replace,
    substring,
    when,
)

from skyledger.functions.numbers import format_padded_integer, format_two_decimals

STATION_ID_WIDTH = 6

# Published output formats. They are built from parts so that the coordinates can be formatted once per station.
#   row key         %+09.4f|%+09.4f|%04d-%02d-%02d    latitude, longitude, year, month, day
#   station label   %s: %+09.4f|%+09.4f               name, latitude, longitude
#   reading label   %04d-%02d-%02d: %.2f @ %s         year, month, day, temperature, station label
PLACE_FORMAT = "%+09.4f|%+09.4f"
PLACE_LENGTH = 19
KEY_LENGTH = 30
PLACE_PATTERN = r"[+-]\d{3}\.\d{4}\|[+-]\d{3}\.\d{4}"
ROW_KEY_PATTERN = rf"\A{PLACE_PATTERN}\|\d{{4}}-\d\d-\d\d\z"
YEAR_AS_MONTH_KEY_PATTERN = rf"\A{PLACE_PATTERN}\|(\d{{4}})-\1-\d\d\z"


def station_id(number: Column) -> Column:
    """Format a station number as a zero-padded catalog id: 994 becomes 000994. Longer numbers are not truncated."""
    text = number.cast("string")
    needs_padding = (number > -(10 ** (STATION_ID_WIDTH - 2))) & (
        number < 10 ** (STATION_ID_WIDTH - 1)
    )
    return when(needs_padding, lpad(text, STATION_ID_WIDTH, "0")).otherwise(text)


def station_number(identifier: Column) -> Column:
    """Parse an id into its station number. Null unless it round-trips through ``station_id``, e.g. 994 or A00001."""
    number = regexp_replace(identifier, r"\A0+(?=.)", "").try_cast("bigint")
    return when(station_id(number) == identifier, number)


def format_place() -> Column:
    """Format ``lat`` and ``lon`` as a location key. Formatting is slow, so apply it per station, not per reading."""
    return when(
        isnotnull("lat") & isnotnull("lon"), format_string(PLACE_FORMAT, "lat", "lon")
    )


def format_date() -> Column:
    """Format the ``year``, ``month`` and ``day`` columns like 2015-09-28, without validating the date."""
    year, month, day = (
        format_padded_integer(col(part), width)
        for part, width in (("year", 4), ("month", 2), ("day", 2))
    )
    return concat(year, lit("-"), month, lit("-"), day)


def row_key(place_col: str = "place") -> Column:
    """Build the row key, which clusters readings by location, then date. Null if any component is null."""
    return concat(place_col, lit("|"), format_date())


def extract_key_place(key_col: str = "row_key") -> Column:
    """Extract the location prefix from a row key."""
    return substring(key_col, 1, PLACE_LENGTH)


def extract_key_month(key_col: str = "row_key") -> Column:
    """Extract the year and month, such as 2015-09, from a row key. Assumes the key is well-formed."""
    return substring(key_col, PLACE_LENGTH + 2, 7)


def classify_key_error(key_col: str = "row_key") -> Column:
    """Classify a malformed row key as ``year_as_month`` or, otherwise, ``bad_key``. Null for a well-formed key."""
    error_type = when(
        col(key_col).rlike(YEAR_AS_MONTH_KEY_PATTERN), "year_as_month"
    ).otherwise("bad_key")
    return when(~col(key_col).rlike(ROW_KEY_PATTERN), error_type)


def parse_row_key(key_col: str = "row_key") -> dict[str, Column]:
    """Parse a well-formed row key into coordinates and date parts, for ``withColumns``. Adding 0.0 normalises -0.0."""
    return {
        "lat": substring(key_col, 1, 9).try_cast("double") + 0.0,
        "lon": substring(key_col, 11, 9).try_cast("double") + 0.0,
        "year": substring(key_col, 21, 4).try_cast("int"),
        "month": substring(key_col, 26, 2).try_cast("int"),
        "day": substring(key_col, 29, 2).try_cast("int"),
    }


def station_label() -> Column:
    """Format a report label from the ``name`` and ``place`` columns: ``HILL TOP: +023.4568|-042.1012``."""
    return concat("name", lit(": "), "place")


def reading_label() -> Column:
    """Format a report label for a reading and its station: ``2015-09-28: 23.46 @ HILL TOP: +023.4568|-042.1012``."""
    return concat(
        format_date(),
        lit(": "),
        format_two_decimals(col("mean_temp")),
        lit(" @ "),
        station_label(),
    )
