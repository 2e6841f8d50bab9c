"""Streaming jobs that monitor the feed: running totals, health metrics, delays and reporting sessions."""

from dataclasses import replace
from datetime import timedelta
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    floor,
    isnull,
    lag,
    unix_micros,
    when,
    window,
)

from skyledger.climate.validity import is_valid
from skyledger.functions.dates import try_make_date, time_bucket, utc_date
from skyledger.functions.geo import DEFAULT_BOX, Box
from skyledger.readings.enrichment import build_station_index
from skyledger.readings.tallies import (
    RUN_METRICS_SCHEMA,
    combine_metrics,
    run_metric_aggregates,
    compute_station_stats,
)
from skyledger.readings.validation import is_usable
from skyledger.schemas import BIGINT, TIMESTAMP, build_schema
from skyledger.sources.scratch import materialize
from skyledger.sources.table import Table
from skyledger.streaming.job import (
    StreamJob,
    build_append_job,
    build_foreach_batch_job,
    deduplicate_messages,
    drop_local_duplicates,
    build_upsert_job,
)

SLOTS_PER_PARTITION = 8
WINDOW_HEALTH_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    messages=BIGINT,
    stations=BIGINT,
    rejected=BIGINT,
    unmatched=BIGINT,
)


def build_running_totals_job(
    feed: DataFrame, stations: DataFrame, folder: str, bbox: Box = DEFAULT_BOX
) -> StreamJob:
    """Build a job that writes cumulative run metrics to ``folder/totals``. Its result is the latest totals.

    Each micro-batch adds its metrics to the previous batch's totals, so replays are idempotent.
    """
    station_lookup = materialize(stations)
    totals_table = Table(
        feed.sparkSession, f"{folder}/totals", RUN_METRICS_SCHEMA, "batch"
    ).create_if_missing()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_metrics = compute_station_stats(batch_df, station_lookup).agg(
            *run_metric_aggregates(bbox)
        )
        totals_table.write_partition(
            batch_id,
            combine_metrics(
                batch_metrics.union(totals_table.read_partitions([batch_id - 1]))
            ),
        )

    def read_latest_totals() -> DataFrame:
        committed_ids = filter(
            totals_table.has_partition,
            sorted(map(int, totals_table.partitions()), reverse=True),
        )
        renames = {
            "source_rows": "messages",
            "rejected_rows": "rejected",
            "unmatched_rows": "unmatched",
        }
        return combine_metrics(
            totals_table.read_partitions(islice(committed_ids, 1))
        ).withColumnsRenamed(renames)

    return build_foreach_batch_job(
        deduplicate_messages(feed), folder, write_batch, read_latest_totals
    )


def build_feed_health_job(
    feed: DataFrame,
    stations: DataFrame,
    folder: str,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> StreamJob:
    """Build a job that counts distinct stations and total, rejected and unmatched messages per sliding window.

    Streaming does not support exact distinct counts. Instead, a station's first occurrence in a window is emitted as
    a separate row and counted alongside the messages, which avoids holding a set of stations in each window's state.
    Each micro-batch writes its increments to ``folder/windows``, and they are summed on read. Messages are
    pre-aggregated by station before the catalog join.
    """
    window_start = window("sent_at", window_duration, slide_duration).start.alias(
        "window_start"
    )
    station_index = build_station_index(stations.select("station_id"))
    count_columns = WINDOW_HEALTH_SCHEMA.names[1:]
    increments_table = Table(
        feed.sparkSession, f"{folder}/windows", WINDOW_HEALTH_SCHEMA, "batch"
    ).create_if_missing()

    def sum_by_window(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start").agg(
            *[F.sum(name).alias(name) for name in count_columns]
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        station_counts = batch_df.groupBy("window_start", "station_number").agg(
            count("is_usable").alias("messages"),
            count_if(isnull("is_usable")).alias("stations"),
            count_if(~col("is_usable")).alias("rejected"),
        )
        unmatched_count = when(
            isnull("station_id"), col("messages") - col("rejected")
        ).otherwise(0)
        joined_df = station_counts.join(
            station_index, "station_number", "left"
        ).withColumn("unmatched", unmatched_count)
        increments_table.write_partition(batch_id, sum_by_window(joined_df))

    flagged_df = feed.select(
        "message_id", "sent_at", "station_number", is_usable().alias("is_usable")
    )
    messages = deduplicate_messages(flagged_df).select(
        window_start, "station_number", "is_usable"
    )
    senders = feed.dropna(subset="station_number").select(
        window_start, "station_number"
    )
    events = messages.unionByName(
        drop_local_duplicates(senders, senders.columns).distinct(),
        allowMissingColumns=True,
    )
    return build_foreach_batch_job(
        events, folder, write_batch, lambda: sum_by_window(increments_table.read())
    )


def build_delay_routing_job(
    feed: DataFrame, folder: str, grace_days: int = 3
) -> StreamJob:
    """Build a job that routes deduplicated messages to ``folder/messages/route=...``: on_time, late, future or invalid.

    ``delay_days`` is measured from the observation date to the send date, so it is independent of arrival time.
    """
    delay = col("delay_days")
    route = (
        when(delay.isNull(), "invalid")
        .when(delay < 0, "future")
        .when(delay <= grace_days, "on_time")
    )
    routed_df = (
        deduplicate_messages(feed)
        .withColumn(
            "delay_days",
            when(is_valid(), datediff(utc_date(col("sent_at")), try_make_date())),
        )
        .withColumn("route", route.otherwise("late"))
    )
    return build_append_job(routed_df, folder, "messages", partition_by=["route"])


def build_reporting_sessions_job(
    feed: DataFrame, folder: str, session_gap: timedelta = timedelta(hours=36)
) -> StreamJob:
    """Build a job that sessionizes each station's messages, splitting on gaps longer than ``session_gap``.

    Event time is bucketed by ``session_gap``, so a station's messages in one bucket always share a session.
    ``folder/spans`` stores the first and last send time per station and bucket, so it stays small regardless of message
    volume. Spans are merged on read, so a late message that bridges two sessions needs no retraction.
    """
    spans = (
        deduplicate_messages(feed.dropna(subset="station_number"))
        .groupBy(
            "station_number", time_bucket(col("sent_at"), session_gap).alias("slot")
        )
        .agg(
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            count("*").alias("messages"),
        )
    )
    partition_expr = floor(col("slot") / SLOTS_PER_PARTITION).cast("string")
    table = Table(
        feed.sparkSession, f"{folder}/spans", spans.schema, "era", partition_expr
    )
    job = build_upsert_job(
        spans, folder, table, ["station_number", "slot"], ["messages"]
    )
    return replace(
        job, result=lambda: _merge_spans_into_sessions(table.read(), session_gap)
    )


def _merge_spans_into_sessions(spans: DataFrame, session_gap: timedelta) -> DataFrame:
    station_window = Window.partitionBy("station_number").orderBy("slot")
    gap_us = unix_micros("first_sent") - unix_micros(
        lag("last_sent").over(station_window)
    )
    flagged_df = spans.withColumn(
        "follows_silence", gap_us > session_gap // timedelta(microseconds=1)
    )
    sessionized_df = flagged_df.withColumn(
        "session", count_if("follows_silence").over(station_window)
    )
    sessions = sessionized_df.groupBy("station_number", "session").agg(
        F.min("first_sent").alias("first_sent"),
        F.max("last_sent").alias("last_sent"),
        F.sum("messages").alias("messages"),
    )
    return sessions.drop("session")
