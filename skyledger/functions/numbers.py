"""Numeric helpers, including locale-independent parsing and formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    floor,
    format_string,
    get,
    length,
    lit,
    lpad,
    printf,
    regexp_replace,
    rint,
    shiftright,
    size,
    split,
    when,
)

# Optional sign, digits with an optional fraction, optional exponent, and optional surrounding whitespace.
DECIMAL_NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
)


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def parse_number(text: Column, data_type: str = "float") -> Column:
    """Parse ``text`` as a decimal number, returning null if it is malformed or overflows ``data_type``."""
    number = text.try_cast(data_type)
    return when(text.rlike(DECIMAL_NUMBER_PATTERN) & is_finite(number), number)


def floor_to(number: Column, step: int) -> Column:
    """Round ``number`` down to a multiple of ``step``."""
    return (floor(number / step) * step).cast("int")


def exceeds_threshold(difference: Column, threshold: float) -> Column:
    """Check that ``difference`` exceeds ``threshold``, rounding to six decimals to ignore floating-point error."""
    # Rounding is slow, so the first comparison short-circuits it for nearly all rows.
    return (difference > threshold - 1e-6) & (F.round(difference, 6) > threshold)


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles, returning 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    count = size(values)
    return (
        get(values, shiftright(count - 1, 1)) + get(values, shiftright(count, 1))
    ) / 2


def pad_zeros(text: Column, width: int) -> Column:
    """Left-pad ``text`` with zeros to ``width`` characters. Unlike ``lpad``, this never truncates."""
    return when(length(text) < width, lpad(text, width, "0")).otherwise(text)


def format_padded_integer(number: Column, width: int) -> Column:
    """Format an integer to at least ``width`` characters, zero-padded after any minus sign."""
    # format_string is slow, so use a lookup for 0-31 and a plain cast for values that need no padding.
    precomputed = get(
        split(lit(" ".join(f"{value:0{width}d}" for value in range(32))), " "), number
    )
    is_full_width = number >= 10 ** (width - 1)
    formatted = when(is_full_width, number.cast("string")).when(
        ~is_full_width, format_string(f"%0{width}d", number)
    )
    return coalesce(precomputed, formatted)


def format_two_decimals(number: Column) -> Column:
    """Format a 32-bit float with exactly two decimal places, rounding half away from zero.

    Multiplying a float by 100 is exact in double precision, so integer arithmetic matches ``format_string`` and is
    much faster. Falls back to ``format_string`` for very large values and for zero, as comparisons cannot detect -0.0.
    """
    magnitude = F.abs(number.cast("double"))
    hundredths = floor(magnitude * 100 + 0.5)
    text = concat(
        when(number < 0, "-").otherwise(""),
        floor(hundredths / 100).cast("string"),
        lit("."),
        lpad((hundredths % 100).cast("string"), 2, "0"),
    )
    return when((magnitude > 0) & (magnitude < 1e9), text).otherwise(
        format_string("%.2f", number)
    )


def format_shortest_float(number: Column) -> Column:
    """Format a 32-bit float as the shortest decimal string that round-trips, such as 50.0, -3.4, 1.0E-4 or 1.0E7.

    A cast is sufficient for values printed in plain notation. In scientific notation, JVMs before 19 print extra
    digits, so this searches for the lowest precision that parses back to the same float.
    """
    formats = [f"%.{decimals}E" for decimals in range(1, 8)]
    round_trip_formats = [
        when(format_string(fmt, number).cast("float") == number, fmt) for fmt in formats
    ]
    scientific = printf(coalesce(*round_trip_formats, lit("%.8E")), number)
    is_plain = ((F.abs(number) >= 1e-3) & (F.abs(number) < 1e7)) | (number == 0)
    return when(is_plain, number.cast("string")).otherwise(
        regexp_replace(scientific, r"E\+?(-?)0*", "E$1")
    )


def to_shortest_double(number: Column) -> Column:
    """Convert a 32-bit float to the double nearest its ``format_shortest_float`` string: 20.1, not 20.100000381469727.

    Distinct six-digit decimals map to distinct floats, so string conversion is skipped if one rounds to ``number``.
    """
    rounded = rint(number.cast("double") * 100) / 100
    is_short_decimal = (F.abs(number) < 1e4) & (rounded.cast("float") == number)
    return when(is_short_decimal, rounded).otherwise(
        format_shortest_float(number).cast("double")
    )
