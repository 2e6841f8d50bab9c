"""Explicit schemas for the inputs and the main tables. Schemas are never inferred from data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*parents: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parents`` followed by ``columns``."""
    parent_fields = [field for parent in parents for field in parent]
    return StructType(
        parent_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema`` in order, casting any whose type differs."""
    actual_types = {field.name: field.dataType for field in df.schema}
    mismatched_fields = [
        field for field in schema if actual_types.get(field.name) != field.dataType
    ]
    cast_df = df.withColumns(
        {
            field.name: col(field.name).cast(field.dataType)
            for field in mismatched_fields
        }
    )
    return cast_df.selectExpr(*[f"`{name}`" for name in schema.names])


LINE_SCHEMA = build_schema(line=STRING)

STATION_SCHEMA = build_schema(station_id=STRING, name=STRING, lat=FLOAT, lon=FLOAT)
STATION_UPDATE_SCHEMA = build_schema(update_id=BIGINT, issued_at=TIMESTAMP, line=STRING)

OBSERVATION_SCHEMA = build_schema(
    wban_number=BIGINT,
    station_number=BIGINT,
    year=BIGINT,
    month=BIGINT,
    day=BIGINT,
    mean_temp=DOUBLE,
    min_temperature=DOUBLE,
    max_temperature=DOUBLE,
)
REJECTED_OBSERVATION_SCHEMA = build_schema(OBSERVATION_SCHEMA, reason=STRING)

MESSAGE_SCHEMA = build_schema(
    build_schema(message_id=BIGINT, sent_at=TIMESTAMP), OBSERVATION_SCHEMA
)
REJECTED_MESSAGE_SCHEMA = build_schema(MESSAGE_SCHEMA, reason=STRING)

READING_SCHEMA = build_schema(
    station_number=BIGINT, year=INT, month=INT, day=INT, mean_temp=FLOAT
)
ENRICHED_READING_SCHEMA = build_schema(
    station_id=STRING,
    year=INT,
    month=INT,
    day=INT,
    mean_temp=FLOAT,
    name=STRING,
    lat=FLOAT,
    lon=FLOAT,
)

CELL_SCHEMA = build_schema(
    row_key=STRING, family=STRING, qualifier=STRING, ts_ms=BIGINT, value=BINARY
)
WAREHOUSE_ROW_SCHEMA = build_schema(
    stationName=STRING, year=BIGINT, month=BIGINT, day=BIGINT, meanTemp=DOUBLE
)

KEY_SCAN_SCHEMA = build_schema(scan_id=BIGINT, key_prefix=STRING)
AREA_SCHEMA = build_schema(
    area_id=BIGINT,
    area_name=STRING,
    center_lat=DOUBLE,
    center_lon=DOUBLE,
    half_width=DOUBLE,
)
