"""Shared utilities for streaming jobs: query startup, deduplication and sinks.

Each job stores its checkpoint and tables in one directory, and resumes when rebuilt on that directory. Spark then
replays the interrupted micro-batch, so every write in a micro-batch must be safe to retry.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.operators.upsert import upsert
from skyledger.session import SHUFFLE_PARTITIONS, is_local, set_if_missing
from skyledger.sources.inputs import read_parquet
from skyledger.sources.scratch import cached
from skyledger.sources.table import Table

# These jobs accept arbitrarily late data, so their state outgrows the heap. Unless overridden in the session, use
# RocksDB with changelog checkpointing, and disable row count tracking, which would cost a read per write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, and a function that reads its current ``result``."""

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "1 minute", or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        temp_conf_keys = set_if_missing(self.spark, STATE_SETTINGS)
        if is_local(self.spark):
            # Spark cannot coalesce stateful partitions, and the default of 200 is excessive in local mode.
            num_cores = self.spark.sparkContext.defaultParallelism
            temp_conf_keys += set_if_missing(
                self.spark, {SHUFFLE_PARTITIONS: str(num_cores)}
            )
        try:
            return self.writer.trigger(**trigger).start()
        finally:
            for key in temp_conf_keys:
                self.spark.conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available input and return the result."""
        self.start().awaitTermination()
        return self.result()


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``. No watermark is used, as it would drop late messages and evict seen IDs."""
    return messages.dropDuplicates(["message_id"])


def drop_local_duplicates(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate by ``keys`` within each Arrow record batch.

    Streaming ``dropDuplicates`` shuffles all rows for a key to one task, so running this first reduces skew from hot
    keys. Rows pass through Python, so the overhead is only worthwhile when keys are heavily duplicated.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "position", [np.arange(len(batch))]
            )
            first_positions = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("position", "min")]
            )
            yield batch.take(first_positions["position_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def build_foreach_batch_job(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
    output_mode: str = "append",
) -> StreamJob:
    """Build a job that caches each micro-batch for reuse and passes it to ``write_batch`` with its batch ID."""

    def write_cached(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_cached)
    return StreamJob(
        stream.sparkSession,
        writer.option("checkpointLocation", f"{folder}/checkpoint"),
        read_result,
    )


def build_upsert_job(
    agg_df: DataFrame,
    folder: str,
    table: Table,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> StreamJob:
    """Build a job that upserts a streaming aggregate's updated rows. ``order_by`` must increase with each update."""
    table.create_if_missing()
    return build_foreach_batch_job(
        agg_df,
        folder,
        lambda batch_df, _: upsert(table, batch_df, keys, order_by),
        table.read,
        "update",
    )


def build_append_job(
    stream: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Build a job that appends each row to ``folder/name`` exactly once, using Spark's file sink."""
    spark = stream.sparkSession
    path = f"{folder}/{name}"
    writer = stream.writeStream.format("parquet").partitionBy(*partition_by)
    writer = writer.options(path=path, checkpointLocation=f"{folder}/checkpoint")
    return StreamJob(spark, writer, lambda: read_parquet(spark, path, stream.schema))
