"""Store readings with no matching station and replay them once the catalog is fixed."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.readings.enrichment import enrich_readings, find_unmatched
from skyledger.session import run_concurrently
from skyledger.sources.table import Table


class ReadingStore:
    """Stores each reading in exactly one of two tables in a folder: ``located`` (matched) or ``parked`` (unmatched)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.located = Table(
            spark,
            f"{folder}/located",
            schemas.ENRICHED_READING_SCHEMA,
            partition_by="load",
        )
        self.parked = Table(spark, f"{folder}/parked", schemas.READING_SCHEMA)

    def exists(self) -> bool:
        """Return whether an initial load has written both tables."""
        return self.located.exists() and self.parked.exists()

    def load(self, readings: DataFrame, stations: DataFrame) -> None:
        """Run a full load, overwriting both tables."""
        run_concurrently(
            readings.sparkSession,
            lambda: self.parked.replace(find_unmatched(readings, stations)),
            lambda: self.located.replace(
                enrich_readings(readings, stations), partition="first"
            ),
        )

    def replay(self, stations: DataFrame) -> DataFrame:
        """Move readings that now match ``stations`` from ``parked`` to ``located``, and return the stored rows.

        The target partition is named after the source version of ``parked``. If a replay fails between its two
        writes, the retry therefore overwrites the same partition instead of appending duplicates.
        """
        partition = f"replay-{self.parked.version()}"
        unmatched_df = self.parked.read()
        recovered_df = enrich_readings(unmatched_df, stations)
        if self.located.has_partition(partition) or not recovered_df.isEmpty():
            self.located.write_partition(partition, recovered_df)
            self.parked.replace(find_unmatched(unmatched_df, stations))
        return self.located.read_partitions([partition])
