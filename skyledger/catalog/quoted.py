"""Quote-aware CSV catalog parser that supports commas in names and keeps WBAN number, elevation and service dates.

Spark's CSV parser silently repairs malformed quoting and converts empty strings to null. Malformed lines must be
quarantined and empty names preserved, so this parser uses a regex instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)

from skyledger.catalog.parsing import (
    FIELDS,
    drop_headers,
    field,
    strip_enclosing_chars,
    strip_trailing_commas,
)
from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.numbers import parse_number
from skyledger.operators.screening import accepted

# A field is either fully quoted, with inner quotes escaped by doubling, or contains no commas or quotes.
CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'


def _unquote_field(written: Column) -> Column:
    return when(
        written.startswith('"'),
        replace(strip_enclosing_chars(written), lit('""'), lit('"')),
    ).otherwise(written)


def _parse_date(field_name: str) -> Column:
    text = field(field_name)
    iso_date = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(text.rlike(r"\A(?!0000)\d{8}\z"), iso_date.try_cast("date"))


def screen_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate non-header lines, adding the site columns and the rejection ``reason``, if any.

    An unparseable WBAN number, elevation or service date becomes null and does not reject the line.
    """
    terminated_line = concat(strip_trailing_commas(), lit(","))
    raw_fields = regexp_extract_all(terminated_line, lit(rf"\G({CSV_FIELD_PATTERN}),"))
    with_fields = drop_headers(lines).withColumn(
        "fields", evaluate_once(transform(raw_fields, _unquote_field))
    )
    parsed = with_fields.withColumns(
        {
            "station_id": field("station_id"),
            "wban_number": when(
                field("wban_number").rlike(r"\A\d{1,18}\z"),
                field("wban_number").try_cast("bigint"),
            ),
            "name": field("name"),
            "country": field("country"),
            "lat": parse_number(field("lat")),
            "lon": parse_number(field("lon")),
            "elevation_m": parse_number(field("elevation_m")),
            "opened": _parse_date("opened"),
            "closed": _parse_date("closed"),
        }
    )
    reason = (
        when(
            ~terminated_line.rlike(rf"\A(?:(?:{CSV_FIELD_PATTERN}),)*+\z"),
            "bad_quoting",
        )
        .when(size("fields") != len(FIELDS), "field_count")
        .when(col("station_id") == "", "missing_id")
        .when((field("lat") == "") | (field("lon") == ""), "missing_coord")
        .when(col("lat").isNull() | col("lon").isNull(), "bad_number")
    )
    return parsed.withColumn("reason", reason).drop("fields")


def parse_site_records(lines: DataFrame) -> DataFrame:
    """Return one record per well-formed CSV line that has an id and coordinates."""
    return accepted(screen_csv_lines(lines)).drop("line")
