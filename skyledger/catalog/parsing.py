"""Simple catalog parser that determines the set of stations used by the batch job.

A catalog line has eleven quoted, comma-separated fields. This parser splits on every comma and strips one character
from each end of a field, without interpreting quotes. Invalid lines are flagged rather than dropped, so one pass
yields both the station records and the quarantined lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    length,
    regexp_replace,
    size,
    split,
    substring,
    when,
)

from skyledger import schemas
from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.numbers import parse_number
from skyledger.operators.screening import accepted, flag_rejected, filter_rejected

# Catalog file format: the header prefix and the field order.
HEADER_PREFIX = '"USAF'
FIELDS = (
    "station_id",
    "wban_number",
    "name",
    "country",
    "district",
    "call_sign",
    "lat",
    "lon",
    "elevation_m",
    "opened",
    "closed",
)


def field(name: str) -> Column:
    """Return the named field from the ``fields`` array as is, or null if the line has too few fields."""
    return get("fields", FIELDS.index(name))


def strip_enclosing_chars(text: Column) -> Column:
    """Strip the first and last character of ``text``, whether or not they are quotes."""
    return substring(text, 2, length(text) - 2)


def strip_trailing_commas() -> Column:
    """Strip trailing empty fields from ``line``."""
    return regexp_replace("line", r"(?<!,),++\z", "")


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop all header lines, including those in the middle of concatenated files."""
    return lines.filter(~col("line").startswith(HEADER_PREFIX))


def split_fields(lines: DataFrame) -> DataFrame:
    """Split lines into ``fields`` and flag those without exactly eleven, ignoring trailing empty fields."""
    with_fields = lines.withColumn(
        "fields", evaluate_once(split(strip_trailing_commas(), ","))
    )
    return with_fields.withColumn(
        "reason", when(size("fields") != len(FIELDS), "field_count")
    )


def extract_station_fields(lines: DataFrame) -> DataFrame:
    """Add ``station_id``, ``name``, ``lat_text`` and ``lon_text``, and flag ids or names too short to unquote."""
    source_fields = {
        "station_id": "station_id",
        "name": "name",
        "lat_text": "lat",
        "lon_text": "lon",
    }
    unquoted = lines.withColumns(
        {
            column: strip_enclosing_chars(field(source))
            for column, source in source_fields.items()
        }
    )
    return flag_rejected(
        unquoted,
        (length(field("station_id")) < 2) | (length(field("name")) < 2),
        "short_field",
    )


def flag_missing_coordinates(lines: DataFrame) -> DataFrame:
    """Flag lines with an empty latitude or longitude."""
    return flag_rejected(
        lines, (field("lat") == '""') | (field("lon") == '""'), "missing_coord"
    )


def cast_coordinates(lines: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` as 32-bit floats, and flag lines where either is not a finite number."""
    parsed = lines.withColumns(
        {"lat": parse_number(col("lat_text")), "lon": parse_number(col("lon_text"))}
    )
    return flag_rejected(
        parsed, col("lat").isNull() | col("lon").isNull(), "bad_number"
    )


def screen_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate non-header lines, adding the station columns and the rejection ``reason``, if any."""
    validated = cast_coordinates(
        flag_missing_coordinates(
            extract_station_fields(split_fields(drop_headers(lines)))
        )
    )
    return validated.select(*lines.columns, *schemas.STATION_SCHEMA.names, "reason")


def parse_station_records(lines: DataFrame) -> DataFrame:
    """Return one station record per valid line. Ids are not deduplicated and coordinates are not range-checked."""
    return accepted(screen_lines(lines)).drop("line")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines, each with the first ``reason`` that applies."""
    return filter_rejected(screen_lines(lines)).select(*lines.columns, "reason")
