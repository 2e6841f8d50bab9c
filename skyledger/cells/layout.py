"""Encode enriched readings as cells, and decode cells back into records."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    spark_partition_id,
    struct,
    try_validate_utf8,
    when,
)

from skyledger import schemas
from skyledger.functions.keys import (
    ROW_KEY_PATTERN,
    extract_key_month,
    parse_row_key,
    extract_key_place,
    row_key,
)
from skyledger.functions.numbers import parse_number, format_shortest_float
from skyledger.operators.dedupe import greatest_per_key
from skyledger.operators.partitions import repartition_if_large


class CellColumn(NamedTuple):
    family: str
    qualifier: str

    def matches(self) -> Column:
        return (col("family") == self.family) & (col("qualifier") == self.qualifier)

    def holding(self, text: Column) -> Column:
        """Build a cell struct for this column, with ``text`` encoded as UTF-8 bytes."""
        family = lit(self.family).alias("family")
        qualifier = lit(self.qualifier).alias("qualifier")
        return struct(family, qualifier, text.cast("binary").alias("value"))

    def live_version(self) -> Column:
        """Aggregate a row key's cells to the ``ts_ms`` and ``value`` of this column's latest version."""
        return F.max(when(self.matches(), struct("ts_ms", "value")))


# The two columns of the cell table.
NAME_CELL = CellColumn("location", "Station Name")
TEMP_CELL = CellColumn("weather", "mean_temp")


def value_text(value_column: str = "value") -> Column:
    """Decode a cell's bytes as a string, returning null for invalid UTF-8."""
    return try_validate_utf8(col(value_column).cast("string"))


def decode_numeric_value(value_column: str = "value") -> Column:
    """Parse a cell's bytes as a double, returning null if they are not a finite number."""
    return parse_number(col(value_column).cast("string"), "double")


def with_row_key(readings: DataFrame) -> DataFrame:
    """Add ``row_key`` to readings enriched with their station's ``place``. Keys are not necessarily unique."""
    return readings.withColumn("row_key", row_key())


def to_cells(keyed_readings: DataFrame, version_ms: Column | int) -> DataFrame:
    """Convert each reading to a name cell and a temperature cell, both with version ``version_ms``."""
    cell_structs = array(
        NAME_CELL.holding(col("name")), TEMP_CELL.holding(col("temp_text"))
    )
    formatted = keyed_readings.withColumns(
        {"ts_ms": lit(version_ms), "temp_text": format_shortest_float(col("mean_temp"))}
    )
    return schemas.conform_to_schema(
        formatted.select("row_key", "ts_ms", inline(cell_structs)), schemas.CELL_SCHEMA
    )


def cluster_cells(cells: DataFrame) -> DataFrame:
    """Add ``cluster``, a hash of the key's location and month, and repartition large inputs by it for grouping."""
    with_cluster = cells.withColumn(
        "cluster", F.hash(extract_key_place(), extract_key_month())
    )
    key_columns = ["cluster", "row_key", "family", "qualifier"]
    return repartition_if_large(
        with_cluster,
        ["cluster"],
        lambda df: greatest_per_key(df, key_columns, ["ts_ms", "value"]),
    )


def to_records(cells: DataFrame) -> DataFrame:
    """Pivot cells into one typed record per well-formed key with a numeric live temperature. ``name`` may be null."""
    latest = (
        cluster_cells(cells)
        .filter(NAME_CELL.matches() | TEMP_CELL.matches())
        .filter(col("row_key").rlike(ROW_KEY_PATTERN))
        .groupBy("cluster", "row_key")
        .agg(
            NAME_CELL.live_version().alias("name_cell"),
            TEMP_CELL.live_version().alias("temp_cell"),
        )
    )
    records = latest.select(
        "row_key",
        extract_key_place().alias("place"),
        *[part.alias(name) for name, part in parse_row_key().items()],
        value_text("name_cell.value").alias("name"),
        decode_numeric_value("temp_cell.value").alias("mean_temp"),
        "temp_cell.ts_ms",
    )
    return records.filter(col("mean_temp").isNotNull())


def range_partition_by_key(df: DataFrame) -> DataFrame:
    """Range-partition and sort by ``row_key``, so each file covers one key range and prefix scans can skip files."""
    # Salt with the source partition id so that a single hot key can be spread over several partitions.
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        "row_key", "_origin"
    )
    return partitioned.drop("_origin").sortWithinPartitions("row_key")
