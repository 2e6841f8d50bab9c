"""Streaming jobs that enrich incoming readings with station locations and write them to output tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_date, unix_millis

from skyledger import schemas
from skyledger.catalog.history import UPDATE_ORDER_COLUMNS
from skyledger.catalog.lookup import with_place
from skyledger.catalog.parsing import parse_station_records
from skyledger.cells.layout import range_partition_by_key, to_cells, with_row_key
from skyledger.functions.dates import utc_date, week_label
from skyledger.jobs.stations import STORED_STATION_SCHEMA
from skyledger.operators.dedupe import greatest_per_key
from skyledger.operators.joins import lookup_join
from skyledger.operators.screening import filter_rejected
from skyledger.operators.sequences import as_of_join
from skyledger.operators.sizes import materialize_with_size
from skyledger.operators.upsert import ChangeLog
from skyledger.readings.enrichment import (
    select_enriched_readings,
    validate_and_enrich_observations,
    build_station_index,
)
from skyledger.readings.validation import to_typed_readings, with_station_id
from skyledger.readings.warehouse import to_warehouse_rows
from skyledger.schemas import BIGINT, FLOAT, STRING, TIMESTAMP, build_schema
from skyledger.session import run_concurrently
from skyledger.sources.scratch import cached, materialize
from skyledger.sources.table import MissingTableError, Table
from skyledger.streaming.job import (
    StreamJob,
    build_foreach_batch_job,
    deduplicate_messages,
)

SENT_READING = build_schema(
    message_id=BIGINT, sent_at=TIMESTAMP, station_id=STRING, mean_temp=FLOAT
)
LOCATED_MESSAGE = build_schema(
    SENT_READING,
    name=STRING,
    lat=FLOAT,
    lon=FLOAT,
    issued_at=TIMESTAMP,
    update_id=BIGINT,
)


def build_publish_job(
    feed: DataFrame, stations: DataFrame, cells: Table, folder: str
) -> StreamJob:
    """Build the streaming equivalent of the batch job. Its result is the ``cells`` table, which must already exist.

    Each enriched message adds one row to ``folder/warehouse`` and two cells, versioned by ``sent_at`` so that late data
    never supersedes a newer reading. Rejected messages are quarantined in ``folder/set_aside`` with the reason.
    """
    if not cells.exists():
        raise MissingTableError(f"there is no cell table at {cells.path}")
    spark = feed.sparkSession
    station_index = build_station_index(with_place(stations))
    warehouse_table = Table(
        spark, f"{folder}/warehouse", schemas.WAREHOUSE_ROW_SCHEMA, "load"
    ).create_if_missing()
    quarantine_table = Table(
        spark, f"{folder}/set_aside", schemas.REJECTED_MESSAGE_SCHEMA, "load"
    ).create_if_missing()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable across restarts and prevents load ID collisions with other streams.
        load_id = f"stream-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        with cached(
            validate_and_enrich_observations(batch_df, station_index)
        ) as validated_df:
            enriched_df = select_enriched_readings(validated_df)
            keyed_df = with_row_key(enriched_df).select(
                "row_key", "name", "mean_temp", "sent_at"
            )
            # Run this write first to populate the cache, since only one Spark job may update the streaming state.
            quarantine_table.write_partition(load_id, filter_rejected(validated_df))
            run_concurrently(
                spark,
                lambda: warehouse_table.write_partition(
                    load_id, to_warehouse_rows(enriched_df)
                ),
                lambda: cells.write_partition(
                    load_id,
                    to_cells(range_partition_by_key(keyed_df), unix_millis("sent_at")),
                ),
            )

    return build_foreach_batch_job(
        deduplicate_messages(feed), folder, write_batch, cells.read
    )


def build_enrichment_job(
    feed: DataFrame, updates: DataFrame, stations: DataFrame, folder: str
) -> StreamJob:
    """Build a job that enriches each usable message with its station record as of ``sent_at``, if there is one.

    ``stations`` is the initial lookup and ``updates`` is a stream of changes to it. Updates can arrive late, so the
    station's stored messages from ``issued_at`` onward are re-enriched. Earlier weekly partitions are pruned, only the
    affected stations' records are shuffled, and only changed rows are written to the ``ChangeLog`` at
    ``folder/located``.
    """
    spark = feed.sparkSession
    initial_stations = materialize(stations)
    updates_table = Table(
        spark, f"{folder}/records", STORED_STATION_SCHEMA
    ).create_if_missing()
    week = week_label(utc_date(col("sent_at")))
    enriched_table = Table(
        spark, f"{folder}/located", LOCATED_MESSAGE, "week", week
    ).create_if_missing()
    change_log = ChangeLog(enriched_table, ["message_id"], UPDATE_ORDER_COLUMNS)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        pending_df = batch_df.filter(col("message_id").isNotNull()).select(
            *SENT_READING.names
        )
        new_records = parse_station_records(
            batch_df.filter(col("update_id").isNotNull()).select(
                *schemas.STATION_UPDATE_SCHEMA.names
            )
        )
        (min_issued_day,) = new_records.agg(
            F.min(unix_date(utc_date(col("issued_at"))))
        ).first()
        affected_df = enriched_table.read_partitions([])
        if min_issued_day is not None:
            updates_table.append(new_records)
            affected_df = _find_affected_messages(
                enriched_table.read(
                    unix_date(col("week").cast("date")) > min_issued_day - 7
                ),
                new_records,
            )
        existing_df = affected_df.select(
            *SENT_READING.names, struct(*UPDATE_ORDER_COLUMNS).alias("known")
        )
        pending_df = greatest_per_key(
            pending_df.unionByName(existing_df, allowMissingColumns=True),
            ["message_id"],
            ["known"],
        )

        station_ids = materialize_with_size(
            batch_df.select("station_id")
            .union(new_records.select("station_id"))
            .distinct()
        )
        station_history = initial_stations.unionByName(
            updates_table.read(), allowMissingColumns=True
        )
        station_records = lookup_join(
            station_history, station_ids, ["station_id"], "left_semi"
        )
        station_versions = greatest_per_key(
            station_records, ["station_id", "issued_at"], ["update_id"]
        )
        enriched_df = as_of_join(
            pending_df, station_versions, "station_id", "sent_at", "issued_at"
        )
        change_log.add(
            enriched_df.filter(~col("known").eqNullSafe(struct(*UPDATE_ORDER_COLUMNS)))
        )

    messages = with_station_id(
        to_typed_readings(feed, keep=["message_id", "sent_at"])
    ).select(*SENT_READING.names)
    return build_foreach_batch_job(
        messages.unionByName(updates, allowMissingColumns=True),
        folder,
        write_batch,
        change_log.read,
    )


def _find_affected_messages(
    stored_messages: DataFrame, station_updates: DataFrame
) -> DataFrame:
    """Return stored messages sent at or after their station's earliest ``issued_at`` in ``station_updates``."""
    earliest_updates = station_updates.groupBy("station_id").agg(
        F.min("issued_at").alias("changed_at")
    )
    is_affected = col("sent_at") >= col("changed_at")
    return lookup_join(
        stored_messages,
        materialize_with_size(earliest_updates),
        ["station_id"],
        "left_semi",
        is_affected,
    )
