"""Helpers to flag and filter rejected rows. The ``reason`` column holds the rejection reason, or null if valid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when


def flag_rejected(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reason`` on the rows that match ``condition`` and have not already been rejected."""
    return df.withColumn("reason", coalesce("reason", when(condition, reason)))


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(col("reason").isNull()).drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    return df.filter(col("reason").isNotNull())
