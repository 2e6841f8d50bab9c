"""Parsing and validation of readings from a JSON Lines export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    greatest,
    json_array_length,
    lit,
    regexp_replace,
    when,
)

from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.keys import STATION_ID_WIDTH
from skyledger.functions.numbers import pad_zeros, parse_number
from skyledger.readings.validation import DATE_PARTS
from skyledger.schemas import STRING, build_schema

# Exported numbers may be quoted or unquoted, so every field is read as a string and cast afterwards.
EXPORT_SCHEMA = build_schema(
    station_number=STRING, year=STRING, month=STRING, day=STRING, mean_temp=STRING
)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# Captures everything up to the next -0 literal that is not part of a string or an exponent.
_NEGATIVE_ZERO_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[eE]-|[^"-]|-(?!0[\s,}]))*+)-0'


def _any_null(columns: list[Column]) -> Column:
    return greatest(*[column.isNull() for column in columns])


def _is_single_json_value(line: Column) -> Column:
    """Check that the line holds exactly one JSON value, since Spark's parser ignores trailing content.

    Wrapped in an array, a valid line has length 1, or 2 with an element appended. The second check catches lines
    that close the array themselves, which give the same length both times.
    """
    wrapped_length, extended_length = (
        json_array_length(concat(lit("["), line, lit(suffix)))
        for suffix in ("]", ",0]")
    )
    return wrapped_length.eqNullSafe(1) & extended_length.eqNullSafe(2)


def _quote_negative_zero(line: Column) -> Column:
    """Quote -0 literals to preserve their sign, since Spark's parser converts an unquoted -0 to 0."""
    return when(
        line.contains("-0"), regexp_replace(line, _NEGATIVE_ZERO_PATTERN, '$1"-0"')
    ).otherwise(line)


def screen_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into a typed reading, or set its rejection ``reason``: bad_json, null_field or bad_value."""
    line, raw_fields = col("line"), col("text")
    json_struct = from_json(
        _quote_negative_zero(line),
        build_schema(EXPORT_SCHEMA, damage=STRING),
        STRICT_JSON_OPTIONS,
    )
    parsed = lines.withColumn("text", evaluate_once(json_struct))
    is_single_object = (
        line.rlike(r"\A\s*+\{")
        & raw_fields["damage"].isNull()
        & _is_single_json_value(line)
    )
    station_number = raw_fields["station_number"]
    typed_columns = {
        "station_id": when(
            station_number.rlike(r"\A\d++\z"),
            pad_zeros(station_number, STATION_ID_WIDTH),
        ),
        **{
            part: when(
                raw_fields[part].rlike(r"\A[+-]?\d++\z"),
                raw_fields[part].try_cast("int"),
            )
            for part in DATE_PARTS
        },
        "mean_temp": parse_number(raw_fields["mean_temp"]),
    }
    reason = (
        when(~is_single_object, "bad_json")
        .when(
            _any_null([raw_fields[name] for name in EXPORT_SCHEMA.names]), "null_field"
        )
        .when(_any_null([col(name) for name in typed_columns]), "bad_value")
    )
    validated = parsed.withColumns(typed_columns).withColumn("reason", reason)
    is_valid = col("reason").isNull()
    return validated.select(
        "line",
        "reason",
        *[when(is_valid, col(name)).alias(name) for name in typed_columns]
    )
