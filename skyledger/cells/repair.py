"""Repair cells corrupted by earlier loads, where the correct data can be recovered from the cells alone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, replace, when

from skyledger.cells.layout import TEMP_CELL
from skyledger.functions.keys import ROW_KEY_PATTERN, classify_key_error

# Matches numbers with a decimal comma. Skips a comma followed by exactly three digits, a possible thousands separator.
DECIMAL_COMMA_PATTERN = r"\A[+-]?\d++,(?!\d{3}\z)\d++\z"


def repair_and_validate_cells(cells: DataFrame) -> DataFrame:
    """Repair every cell version where possible, and return unrecoverable ones unchanged with a rejection ``reason``.

    Decimal commas in keys and temperatures become decimal points. ``ts_ms`` is preserved, so each version sorts
    correctly in the repaired key's history. A key that is still malformed does not identify a location and date: if
    the year was written in the month field, readings from all twelve months have overwritten each other.
    """
    normalized_key = replace("row_key", lit(","), lit("."))
    is_repairable = col("row_key").contains(",") & normalized_key.rlike(ROW_KEY_PATTERN)
    with_repaired_keys = cells.withColumn(
        "row_key", when(is_repairable, normalized_key).otherwise(col("row_key"))
    )

    text = col("value").cast("string")
    has_decimal_comma = (
        isnull("reason")
        & TEMP_CELL.matches()
        & text.contains(",")
        & text.rlike(DECIMAL_COMMA_PATTERN)
    )
    repaired_value = when(
        has_decimal_comma, replace(text, lit(","), lit(".")).cast("binary")
    ).otherwise(col("value"))
    return with_repaired_keys.withColumn("reason", classify_key_error()).withColumn(
        "value", repaired_value
    )
