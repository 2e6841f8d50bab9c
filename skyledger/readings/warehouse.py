"""Mapping of enriched readings to the warehouse table schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger import schemas
from skyledger.functions.numbers import to_shortest_double


def to_warehouse_rows(enriched: DataFrame) -> DataFrame:
    """Convert each reading to a warehouse row, widening the temperature to double without floating-point artifacts."""
    renamed = enriched.withColumns(
        {"stationName": col("name"), "meanTemp": to_shortest_double(col("mean_temp"))}
    )
    return schemas.conform_to_schema(renamed, schemas.WAREHOUSE_ROW_SCHEMA)
