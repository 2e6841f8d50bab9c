"""SparkSession setup for the CLI. The library itself works with any classic (non-Connect) session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from skyledger.sources import folders

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # No job adds classes to its session, so disable isolation to compile generated code once instead of twice.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # Readings compress to about five bytes per row, so the default 128 MB split is too large for one task.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "256k",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Rows expand to about 15 times their on-disk size while a task sorts them.
STORED_BYTES_PER_PARTITION = 32 * 2**20
MAX_SHUFFLE_PARTITIONS = 200_000


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one set by spark-submit is used."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**STARTUP_SETTINGS, **(overrides or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_if_missing(spark, DEFAULT_SETTINGS)
    return spark


def set_if_missing(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` not already configured by the user or the cluster, and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def tune_shuffle_partitions(spark: SparkSession, input_paths: Iterable[str]) -> None:
    """Set the shuffle partition count from the input size, unless already set. AQE coalesces small partitions."""
    estimated_partitions = (
        sum(folders.stored_bytes(spark, path) for path in input_paths)
        // STORED_BYTES_PER_PARTITION
    )
    num_partitions = min(
        max(estimated_partitions, spark.sparkContext.defaultParallelism),
        MAX_SHUFFLE_PARTITIONS,
    )
    set_if_missing(spark, {SHUFFLE_PARTITIONS: str(num_partitions)})


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so small ones do not leave the cluster idle, and return their results.

    Actions inherit the caller's job group and tags. If one fails, its exception is raised after all the others finish.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
