"""Uncompressed size estimates for deciding whether a table can be broadcast.

File size is a poor guide: a million stations that share one long name take less than a megabyte on disk.
"""

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from skyledger.sources.scratch import materialize

# A hash table cannot spill, so cap how much of a lookup table one task may hold.
HASHED_BYTES_PER_TASK = 64 * 2**20

_ROW_BYTES: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def materialize_with_size(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and record its uncompressed size during the write. A no-op if the size is already recorded."""
    if df in _ROW_BYTES:
        return df
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, F.sum(_value_bytes(struct("*"), df.schema)).alias("bytes")
        )
    )
    _ROW_BYTES[materialized] = observation.get["bytes"] or 0
    return materialized


def materialize_with_size_if_small(df: DataFrame) -> DataFrame:
    """Apply ``materialize_with_size`` unless the sources' stored size already exceeds the broadcast threshold."""
    return (
        materialize_with_size(df)
        if source_bytes(df) <= _broadcast_threshold(df)
        else df
    )


def renamed(df: DataFrame, **new_names: str) -> DataFrame:
    """Rename columns of ``df``, preserving its recorded size if it has one."""
    result = df.toDF(*[new_names.get(name, name) for name in df.columns])
    if df in _ROW_BYTES:
        _ROW_BYTES[result] = _ROW_BYTES[df]
    return result


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``lookup`` was ``measured`` and is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return df in _ROW_BYTES and _ROW_BYTES[df] <= _broadcast_threshold(df)


def fits_hash_join(df: DataFrame, num_tasks: int) -> bool:
    """Return whether ``df`` has a recorded size that fits in memory when split across ``num_tasks`` tasks."""
    return df in _ROW_BYTES and _ROW_BYTES[df] <= num_tasks * HASHED_BYTES_PER_TASK


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the files and tables that ``df`` reads. PySpark has no public API for this."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value in a Spark row: an eight-byte slot plus any variable-length data."""
    slot_bytes = lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in kind),
            slot_bytes,
        )
    if isinstance(kind, MapType):
        key_bytes = _value_bytes(map_keys(value), ArrayType(kind.keyType))
        return key_bytes + _value_bytes(map_values(value), ArrayType(kind.valueType))
    if isinstance(kind, ArrayType):
        array_bytes = aggregate(
            value, slot_bytes, lambda acc, x: acc + _value_bytes(x, kind.elementType)
        )
        return coalesce(array_bytes, slot_bytes)
    return (
        slot_bytes + zeroifnull(octet_length(value))
        if isinstance(kind, StringType | BinaryType)
        else slot_bytes
    )
