"""Readers for text files, Parquet files, SQL queries and file streams."""

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources import folders

BATCH_BYTES_PER_CORE = 32 * 2**20
OBSERVATION_QUERY = """
    SELECT wban_number, station_number, year, month, day, mean_temp, min_temperature, max_temperature
    FROM {source}
"""


def read_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read the UTF-8 text files at ``path`` into a ``line`` column, splitting on standard line endings by default."""
    return spark.read.schema(schemas.LINE_SCHEMA).text(path, lineSep=separator)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Read the eight required observation columns from the Parquet archive at ``path``."""
    return _cast_to_observation_schema(spark.read.parquet(path))


def query_observations(spark: SparkSession, query: str) -> DataFrame:
    """Read observations from a SQL query, e.g. on a catalog table. It must return all eight required columns."""
    return _cast_to_observation_schema(spark.sql(query))


def _cast_to_observation_schema(df: DataFrame) -> DataFrame:
    """Cast to the observation schema. Failed casts become null, so rows that require the value are quarantined."""
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    if missing := [
        name for name in schemas.OBSERVATION_SCHEMA.names if name not in source_types
    ]:
        raise ValueError(f"the observations lack the columns {', '.join(missing)}")
    fields_to_cast = [
        field
        for field in schemas.OBSERVATION_SCHEMA
        if source_types[field.name] != field.dataType
    ]
    typed_df = df.withColumns(
        {
            field.name: col(field.name).try_cast(field.dataType)
            for field in fields_to_cast
        }
    )
    return df.sparkSession.sql(OBSERVATION_QUERY, source=typed_df)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream.

    Micro-batches are limited to ``files_per_batch`` files if set, otherwise to a byte size scaled to the core count.
    """
    if folders.is_file(spark, path):
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, "{" + re.escape(name) + "}")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
