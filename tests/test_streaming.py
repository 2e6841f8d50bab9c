"""Streaming jobs must match the batch results despite out-of-order input and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger import schemas
from skyledger.cells.versions import decode_cell_values, live_cells
from skyledger.jobs.publishing import cell_table
from skyledger.plans import streams_sql
from skyledger.plans.dataset import Dataset
from skyledger.sources.inputs import stream_parquet
from skyledger.sources.table import Table
from skyledger.streaming import conditions, monitoring, publishing
from skyledger.streaming.job import drop_local_duplicates
from tests.awkward_data import write_edge_case_tables
from tests.support import (
    assert_same_table,
    make_catalog_line,
    create_df,
    observation,
    collect_sorted_rows,
    run_sql,
    write_parquet,
)

NUM_BATCHES = 3


class StreamingJobHarness:
    """Set up a job's working directory and feed the edge-case tables to its input streams in batches."""

    def __init__(self, spark, tables_dir: Path, folder: Path):
        self.data = Dataset(spark, str(tables_dir))
        self.root = folder
        self.folder = str(folder)
        for name in ("observation_feed", "station_updates"):
            (folder / name).mkdir(parents=True)
        self.feed = stream_parquet(
            spark, str(folder / "observation_feed"), schemas.MESSAGE_SCHEMA
        )
        self.updates = stream_parquet(
            spark, str(folder / "station_updates"), schemas.STATION_UPDATE_SCHEMA
        )
        self.stations = self.data.stations()

    def deliver(self, batch_id: int) -> None:
        for name in ("observation_feed", "station_updates"):
            table = pq.read_table(self.data.path(name))
            batch = table.take(list(range(batch_id, table.num_rows, NUM_BATCHES)))
            pq.write_table(batch, self.root / name / f"{batch_id}.parquet")

    def forget_commit(self, batch_id: int) -> None:
        """Delete a micro-batch's checkpoint commit to simulate a crash after its writes but before its commit."""
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            (self.root / "checkpoint" / "commits" / name).unlink()

    def cells(self) -> Table:
        return cell_table(self.data.spark, f"{self.folder}/cells").create_if_missing()


JOBS = {
    "STREAM_PUBLISH_OUTPUTS": lambda harness: publishing.build_publish_job(
        harness.feed, harness.stations, harness.cells(), harness.folder
    ),
    "STREAM_ENRICH_WITH_UPDATES": lambda harness: publishing.build_enrichment_job(
        harness.feed, harness.updates, harness.stations, harness.folder
    ),
    "STREAM_REGION_METRICS": lambda harness: monitoring.build_running_totals_job(
        harness.feed, harness.stations, harness.folder
    ),
    "STREAM_FEED_HEALTH": lambda harness: monitoring.build_feed_health_job(
        harness.feed, harness.stations, harness.folder
    ),
    "STREAM_ROUTE_LATE_MESSAGES": lambda harness: monitoring.build_delay_routing_job(
        harness.feed, harness.folder
    ),
    "STREAM_REPORTING_SESSIONS": lambda harness: monitoring.build_reporting_sessions_job(
        harness.feed, harness.folder
    ),
    "STREAM_CURRENT_CONDITIONS": lambda harness: conditions.build_current_conditions_job(
        harness.feed, harness.stations, harness.folder
    ),
    "STREAM_GRID_DAILY_TEMPS": lambda harness: conditions.build_daily_map_job(
        harness.feed, harness.stations, harness.folder
    ),
    "STREAM_RECORD_ALERTS": lambda harness: conditions.build_record_alerts_job(
        harness.feed, harness.data.months(), harness.folder
    ),
}


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    """Yield the edge-case table directory and a future per job, run with three batches, two restarts and one replay."""
    tables_dir = write_edge_case_tables(tmp_path_factory.mktemp("tables"))
    work_dir = tmp_path_factory.mktemp("streams")

    def run_job(name):
        harness = StreamingJobHarness(spark.newSession(), tables_dir, work_dir / name)
        for batch_id in range(NUM_BATCHES):
            harness.deliver(batch_id)
            result_df = JOBS[name](harness).catch_up()
            if batch_id == 1:
                harness.forget_commit(batch_id)
        return (
            decode_cell_values(live_cells(result_df))
            if "value" in result_df.columns
            else result_df
        )

    with ThreadPoolExecutor(5) as pool:
        yield tables_dir, {name: pool.submit(run_job, name) for name in JOBS}


@pytest.mark.parametrize("name", JOBS)
def test_results_are_independent_of_arrival_order_and_restarts(interrupted_runs, name):
    tables_dir, futures = interrupted_runs
    expected = run_sql(tables_dir, getattr(streams_sql, name))
    assert expected.num_rows > 0
    assert_same_table(
        futures[name].result().select(*expected.column_names).toArrow(), expected
    )


def make_message(message_id, offset_hours, station=1, mean=50.0):
    return (
        message_id,
        datetime(2012, 1, 1, tzinfo=UTC) + timedelta(hours=offset_hours),
        *observation(station, mean=mean),
    )


@pytest.fixture
def feed_folder(tmp_path) -> Path:
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


def test_failure_between_sink_writes_does_not_lose_or_duplicate_messages(
    spark, tmp_path, feed_folder, monkeypatch
):
    stations_df = create_df(
        spark, schemas.STATION_SCHEMA, [("000001", "HILL", 1.0, 2.0)]
    )
    cells = cell_table(spark, str(tmp_path / "cells")).create_if_missing()

    def run_job():
        feed_df = stream_parquet(spark, str(feed_folder), schemas.MESSAGE_SCHEMA)
        return publishing.build_publish_job(
            feed_df, stations_df, cells, str(tmp_path)
        ).catch_up()

    def raise_sink_error(*_):
        raise OSError("the cell table is unreachable")

    first_batch = [
        make_message(1, 0),
        make_message(2, 1, station=2),
        make_message(3, 2, mean=None),
    ]
    write_parquet(feed_folder / "first.parquet", schemas.MESSAGE_SCHEMA, first_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(publishing, "to_cells", raise_sink_error)
        run_job()
    write_parquet(
        feed_folder / "second.parquet",
        schemas.MESSAGE_SCHEMA,
        [*first_batch, make_message(4, 3, mean=51.0)],
    )

    assert run_job().count() == 4
    warehouse = Table(spark, str(tmp_path / "warehouse"), schemas.WAREHOUSE_ROW_SCHEMA)
    rejected_messages = Table(
        spark, str(tmp_path / "set_aside"), schemas.REJECTED_MESSAGE_SCHEMA
    )
    assert collect_sorted_rows(warehouse.read(), "meanTemp") == [(50.0,), (51.0,)]
    assert collect_sorted_rows(rejected_messages.read(), "message_id", "reason") == [
        (2, "unknown_station"),
        (3, "null_field"),
    ]


def test_redelivered_messages_are_deduplicated_before_shuffle(
    spark, tmp_path, feed_folder
):
    write_parquet(
        feed_folder / "loop.parquet",
        schemas.MESSAGE_SCHEMA,
        [make_message(1, 0)] * 30_000 + [make_message(2, 0)],
    )
    feed_df = drop_local_duplicates(
        stream_parquet(spark, str(feed_folder), schemas.MESSAGE_SCHEMA), ["message_id"]
    )
    job = monitoring.build_delay_routing_job(feed_df, str(tmp_path))
    query = job.start()
    query.awaitTermination()
    assert collect_sorted_rows(job.result(), "message_id") == [(1,), (2,)]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_skewed_station_windows_are_deduplicated_before_shuffle(
    spark, tmp_path, feed_folder
):
    write_parquet(
        feed_folder / "busy.parquet",
        schemas.MESSAGE_SCHEMA,
        [make_message(message_id, 0) for message_id in range(5000)],
    )
    stations_df = create_df(
        spark, schemas.STATION_SCHEMA, [("000001", "HILL", 1.0, 2.0)]
    )
    job = monitoring.build_feed_health_job(
        stream_parquet(spark, str(feed_folder), schemas.MESSAGE_SCHEMA),
        stations_df,
        str(tmp_path),
    )
    query = job.start()
    query.awaitTermination()
    assert collect_sorted_rows(job.result(), "messages", "stations") == [(5000, 1)] * 4
    assert (
        sum(
            operator.customMetrics.get("numDroppedDuplicateRows", 0)
            for operator in query.lastProgress.stateOperators
        )
        < 50
    )


def test_late_update_reenriches_stored_messages_without_scanning_earlier_partitions(
    spark, tmp_path, feed_folder
):
    stations_df = create_df(
        spark, schemas.STATION_SCHEMA, [("000001", "HILL", 1.0, 2.0)]
    )
    update_folder = tmp_path / "issued"
    update_folder.mkdir()

    def run_job():
        feed_df = stream_parquet(spark, str(feed_folder), schemas.MESSAGE_SCHEMA)
        updates_df = stream_parquet(
            spark, str(update_folder), schemas.STATION_UPDATE_SCHEMA
        )
        return publishing.build_enrichment_job(
            feed_df, updates_df, stations_df, str(tmp_path)
        ).catch_up()

    messages = [
        make_message(message_id, 24 * day)
        for message_id, day in enumerate((0, 13, 14, 30))
    ]
    write_parquet(feed_folder / "first.parquet", schemas.MESSAGE_SCHEMA, messages)
    run_job()

    # Corrupt the first week's partition while the update is applied, so any attempt to read it fails.
    (first_week_file,) = (tmp_path / "located" / "v1" / "week=2011-12-26").glob(
        "*.parquet"
    )
    original_bytes = first_week_file.read_bytes()
    first_week_file.write_bytes(bytes(len(original_bytes)))
    update = (1, messages[2][1], make_catalog_line("000001", "MOVED"))
    write_parquet(
        update_folder / "late.parquet", schemas.STATION_UPDATE_SCHEMA, [update]
    )
    enriched_df = run_job()
    first_week_file.write_bytes(original_bytes)
    assert collect_sorted_rows(enriched_df, "message_id", "name") == [
        (0, "HILL"),
        (1, "HILL"),
        (2, "MOVED"),
        (3, "MOVED"),
    ]

    # A backdated update applies only to the one message before the next update, so only that row is rewritten.
    update = (2, messages[1][1], make_catalog_line("000001", "X"))
    write_parquet(
        update_folder / "later.parquet", schemas.STATION_UPDATE_SCHEMA, [update]
    )
    assert [
        name for _, name in collect_sorted_rows(run_job(), "message_id", "name")
    ] == ["HILL", "X", "MOVED", "MOVED"]
    assert spark.read.parquet(f"{tmp_path}/located/v1").count() == 4 + 2 + 1


def test_incremental_batch_writes_only_updated_stations(spark, tmp_path, feed_folder):
    stations_df = create_df(
        spark, schemas.STATION_SCHEMA, [("000001", "HILL", 1.0, 2.0)]
    )
    for name, message_ids in (("all", range(1000)), ("few", range(1000, 1010))):
        write_parquet(
            feed_folder / name,
            schemas.MESSAGE_SCHEMA,
            [
                make_message(message_id, 0, message_id % 1000)
                for message_id in message_ids
            ],
        )
        feed_df = stream_parquet(spark, str(feed_folder), schemas.MESSAGE_SCHEMA)
        current_df = conditions.build_current_conditions_job(
            feed_df, stations_df, str(tmp_path)
        ).catch_up()
    assert collect_sorted_rows(current_df, "message_id") == [
        (message_id,) for message_id in range(10, 1010)
    ]
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "conditions").rglob("*.parquet")
        )
        == 1010
    )


def test_two_streams_can_share_a_cell_table(spark, tmp_path, feed_folder):
    stations_df = create_df(
        spark, schemas.STATION_SCHEMA, [("000001", "HILL", 1.0, 2.0)]
    )
    cells = cell_table(spark, str(tmp_path / "cells")).create_if_missing()
    for stream_id in (1, 2):
        path = write_parquet(
            feed_folder / f"{stream_id}.parquet",
            schemas.MESSAGE_SCHEMA,
            [make_message(stream_id, stream_id)],
        )
        feed_df = stream_parquet(spark, path, schemas.MESSAGE_SCHEMA)
        publishing.build_publish_job(
            feed_df, stations_df, cells, str(tmp_path / f"job-{stream_id}")
        ).catch_up()
    assert cells.read().count() == 4


def test_late_message_merges_two_sessions_in_running_stream(
    spark, tmp_path, feed_folder
):
    job = monitoring.build_reporting_sessions_job(
        stream_parquet(spark, str(feed_folder), schemas.MESSAGE_SCHEMA), str(tmp_path)
    )
    write_parquet(
        feed_folder / "first.parquet",
        schemas.MESSAGE_SCHEMA,
        [make_message(1, 0), make_message(2, 72)],
    )
    late_file = Path(
        write_parquet(
            tmp_path / "late.parquet", schemas.MESSAGE_SCHEMA, [make_message(3, 36)]
        )
    )
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.result(), "messages") == [(1,), (1,)]
        (feed_folder / late_file.name).hardlink_to(late_file)
        query.processAllAvailable()
        assert collect_sorted_rows(job.result(), "messages") == [(3,)]
    finally:
        query.stop()
