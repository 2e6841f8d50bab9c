"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, which is independent of the working directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of all files and folders matching a path or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def stored_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of everything matching a path or glob pattern, including nested files."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small new file. Fails if the path already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(content)


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. Fails if the path already exists."""
    fs, hadoop_path = _create_new_folder(spark, path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def removed_on_success(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a folder and delete it only if the ``with`` block succeeds. Fails if the path already exists."""
    fs, hadoop_path = _create_new_folder(spark, path)
    yield path
    fs.delete(hadoop_path, True)


def _create_new_folder(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path
