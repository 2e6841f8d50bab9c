"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import is_local
from skyledger.sources import folders


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that lasts until the application ends, and return its path."""
    path = f"{_shared_root(spark)}/skyledger-{uuid.uuid4().hex}"
    folders.create_temp_folder(spark, path)
    return path


def materialize(rows: DataFrame, spread: bool = False) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back.

    This truncates the lineage, avoids recomputation across consumers, and gives downstream joins size statistics.
    Spark sizes tasks by bytes, so set ``spread`` to repartition small but compute-heavy data across all cores.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    stored_df = spark.read.schema(rows.schema).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        stored_df.repartition(num_cores)
        if spread and stored_df.rdd.getNumPartitions() < num_cores
        else stored_df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
