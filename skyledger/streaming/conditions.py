"""Streaming jobs for current conditions, daily temperature maps and record temperature alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, count, lit, month, when

from skyledger.catalog.lookup import get_gridded_stations
from skyledger.climate.summaries import temp_aggregates
from skyledger.climate.validity import filter_valid_observations
from skyledger.functions.dates import utc_date, week_label
from skyledger.operators.dedupe import greatest_per_key
from skyledger.operators.joins import lookup_join
from skyledger.operators.sizes import materialize_with_size
from skyledger.operators.upsert import ChangeLog, get_affected_partitions, upsert
from skyledger.readings.enrichment import enrich_readings, build_station_index
from skyledger.readings.validation import normalised_wban_number
from skyledger.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP, build_schema
from skyledger.sources.scratch import cached
from skyledger.sources.table import Table
from skyledger.streaming.job import (
    StreamJob,
    build_foreach_batch_job,
    deduplicate_messages,
)

# When messages share a key, the most recently sent takes precedence.
RECENCY_COLUMNS = ("sent_at", "message_id")

CONDITIONS_SCHEMA = build_schema(
    station_id=STRING,
    name=STRING,
    obs_date=DATE,
    mean_temp=DOUBLE,
    sent_at=TIMESTAMP,
    message_id=BIGINT,
)
CELL_DAY_SCHEMA = build_schema(obs_date=DATE, grid_lat=INT, grid_lon=INT)
MAPPED_MESSAGE_SCHEMA = build_schema(
    CELL_DAY_SCHEMA,
    station_id=STRING,
    wban_number=BIGINT,
    mean_temp=DOUBLE,
    sent_at=TIMESTAMP,
    message_id=BIGINT,
)
MAP_ROW_SCHEMA = build_schema(
    CELL_DAY_SCHEMA,
    readings=BIGINT,
    avg_temp=DOUBLE,
    min_temp=DOUBLE,
    max_temp=DOUBLE,
    batch_id=BIGINT,
)
ALERT_SCHEMA = build_schema(
    message_id=BIGINT,
    station_id=STRING,
    obs_date=DATE,
    mean_temp=DOUBLE,
    kind=STRING,
    record_temp=DOUBLE,
)


def build_current_conditions_job(
    feed: DataFrame, stations: DataFrame, folder: str
) -> StreamJob:
    """Build a job that maintains each station's latest reading, with corrections applied, in ``folder/conditions``.

    Readings dated after the day they were sent are ignored. The table is a ``ChangeLog``.
    """
    station_names = materialize_with_size(stations.select("station_id", "name"))
    order_by = ["obs_date", *RECENCY_COLUMNS]
    table = Table(
        feed.sparkSession, f"{folder}/conditions", CONDITIONS_SCHEMA
    ).create_if_missing()
    change_log = ChangeLog(table, ["station_id"], order_by)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        change_log.add(lookup_join(batch_df, station_names, ["station_id"], "left"))

    valid_df = filter_valid_observations(feed).filter(
        col("obs_date") <= utc_date(col("sent_at"))
    )
    latest_df = greatest_per_key(
        valid_df.select("station_id", "mean_temp", *order_by), ["station_id"], order_by
    )
    return build_foreach_batch_job(
        latest_df, folder, write_batch, change_log.read, "update"
    )


def build_daily_map_job(feed: DataFrame, stations: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains temperature aggregates per date and one-degree grid cell in ``folder/map``.

    Corrections replace the original reading, but a min or max cannot be retracted from an aggregate. Messages are
    therefore logged to ``folder/messages``, partitioned by week, and each micro-batch recomputes only the affected
    cells and dates. Duplicate log entries do not affect the result.
    """
    spark = feed.sparkSession
    week = week_label(col("obs_date"))
    message_log = Table(
        spark, f"{folder}/messages", MAPPED_MESSAGE_SCHEMA, "week", week
    ).create_if_missing()
    map_table = Table(
        spark, f"{folder}/map", MAP_ROW_SCHEMA, "week", week
    ).create_if_missing()
    station_index = build_station_index(
        get_gridded_stations(stations).select("station_id", "grid_lat", "grid_lon")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = enrich_readings(batch_df, station_index)
        message_log.append(enriched_df)
        log_df = message_log.read_partitions(
            get_affected_partitions(message_log, batch_df)
        )
        affected_df = lookup_join(
            log_df,
            enriched_df.select(*CELL_DAY_SCHEMA.names).distinct(),
            CELL_DAY_SCHEMA.names,
            "left_semi",
        )
        latest_df = greatest_per_key(
            affected_df, ["station_id", "wban_number", "obs_date"], RECENCY_COLUMNS
        )
        cell_stats = latest_df.groupBy(*CELL_DAY_SCHEMA.names).agg(
            count("*").alias("readings"), *temp_aggregates()
        )
        with cached(cell_stats.withColumn("batch_id", lit(batch_id))) as updates:
            upsert(map_table, updates, CELL_DAY_SCHEMA.names, ["batch_id"])

    valid_df = (
        filter_valid_observations(feed)
        .withColumn("wban_number", normalised_wban_number())
        .drop("station_id")
    )
    return build_foreach_batch_job(
        valid_df, folder, write_batch, lambda: map_table.read().drop("batch_id")
    )


def build_record_alerts_job(
    feed: DataFrame, station_months: DataFrame, folder: str, min_days: int = 60
) -> StreamJob:
    """Build a job that writes a row to ``folder/alerts`` for each message that breaks a record high or low.

    Records are computed per station and calendar month from the archived ``station_months``, and must be based on
    at least ``min_days`` readings.
    """
    extremes = station_months.groupBy(
        "station_id", col("month").alias("calendar_month")
    ).agg(
        F.min(array_min("temps")).alias("low"),
        F.max(array_max("temps")).alias("high"),
        F.sum("days").alias("days"),
    )
    thresholds = materialize_with_size(
        extremes.filter(col("days") >= min_days).drop("days")
    )

    alerts_table = Table(
        feed.sparkSession, f"{folder}/alerts", ALERT_SCHEMA, "batch"
    ).create_if_missing()
    is_high = col("mean_temp") > col("high")
    is_low = col("mean_temp") < col("low")
    alert_columns = {
        "kind": when(is_high, "high").otherwise("low"),
        "record_temp": when(is_high, col("high")).otherwise(col("low")),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_month_df = batch_df.withColumn("calendar_month", month("obs_date"))
        alerts = lookup_join(
            with_month_df,
            thresholds,
            ["station_id", "calendar_month"],
            condition=is_high | is_low,
        )
        alerts_table.write_partition(batch_id, alerts.withColumns(alert_columns))

    valid_df = filter_valid_observations(feed).select(
        "message_id", "station_id", "obs_date", "mean_temp"
    )
    return build_foreach_batch_job(
        deduplicate_messages(valid_df), folder, write_batch, alerts_table.read
    )
