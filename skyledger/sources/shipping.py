"""Distribute this package to executors so that tasks can import it without installing it."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from skyledger.sources import folders
from skyledger.sources.scratch import create_scratch_folder

PACKAGE_DIR = Path(__file__).parents[1]

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package sources to shared storage and register them with ``addPyFile``, once per application."""
    with _LOCK:
        if spark.sparkContext not in _SHIPPED_CONTEXTS:
            path = folders.absolute_path(
                spark, f"{create_scratch_folder(spark)}/{PACKAGE_DIR.name}-tasks.zip"
            )
            folders.write_bytes(spark, path, _zip_sources())
            spark.sparkContext.addPyFile(path)
            _SHIPPED_CONTEXTS.add(spark.sparkContext)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(PACKAGE_DIR.parent))
    return buffer.getvalue()
