"""Tests for the batch jobs: outputs, failure recovery and idempotency."""

from dataclasses import replace
from datetime import UTC, datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    md5,
    raise_error,
    spark_partition_id,
    when,
)

from skyledger import schemas
from skyledger.catalog.lookup import with_place
from skyledger.cells.versions import decode_cell_values, live_cells
from skyledger.jobs import archive, fan_out, publishing, stations
from skyledger.jobs.etl import EtlOptions, run_etl
from skyledger.jobs.ingestion import UnusableRowsError
from skyledger.jobs.recovery import ReadingStore
from skyledger.readings.tallies import compute_station_stats
from skyledger.sources.table import MissingTableError, Table
from tests.support import (
    make_catalog_line,
    create_df,
    observation,
    collect_sorted_rows,
    write_parquet,
)

ROW_KEY = "+040.5000|-074.0000|2010-01-01"
EXISTING_CELLS = [
    (ROW_KEY, "location", "Station Name", 5000, b"FROM THE FUTURE"),
    ("old", "weather", "mean_temp", 1, b"1.0"),
]
EXISTING_ROW = ("OLD", 2006, 1, 1, 1.0)


class SimulatedJobFailure(Exception):
    """Simulates any failure that interrupts a running job."""


def stop(*_):
    raise SimulatedJobFailure


@pytest.fixture
def options(spark, tmp_path) -> EtlOptions:
    (tmp_path / "catalog.csv").write_text(
        "\r\n".join(
            ['"USAF"', make_catalog_line("000001", "HILL", "40.5", "-74"), "cut"]
        )
    )
    rows = [
        observation(1, mean=9.5),
        observation(1, mean=10.5),
        observation(2),
        observation(1, mean=None),
    ]
    cell_table = publishing.cell_table(spark, str(tmp_path / "cells"))
    warehouse_table = publishing.warehouse_table(spark, str(tmp_path / "warehouse"))
    return EtlOptions(
        catalog=str(tmp_path / "catalog.csv"),
        observations=write_parquet(
            tmp_path / "observations.parquet", schemas.OBSERVATION_SCHEMA, rows
        ),
        cell_table=publishing.replace_cells(
            cell_table, create_df(spark, schemas.CELL_SCHEMA, EXISTING_CELLS)
        ).path,
        warehouse_table=warehouse_table.replace(
            create_df(spark, schemas.WAREHOUSE_ROW_SCHEMA, [EXISTING_ROW])
        ).path,
        reports=str(tmp_path / "reports"),
        version_ms=1000,
    )


def read_published_tables(spark, options):
    cells_df = publishing.cell_table(spark, options.cell_table).read()
    return cells_df, publishing.warehouse_table(spark, options.warehouse_table).read()


def test_etl_publishes_both_tables_and_reports_rejected_and_unmatched_records(
    spark, options
):
    assert collect_sorted_rows(run_etl(spark, options)) == [
        (1, 1, 1, 1, 9.5, 10.5, 2, 3)
    ]
    cells_df, warehouse_df = read_published_tables(spark, options)
    assert collect_sorted_rows(
        decode_cell_values(live_cells(cells_df)), "ts_ms", "value_text"
    ) == [
        (1, "1.0"),
        (1000, "9.5"),
        (5000, "FROM THE FUTURE"),
    ]
    assert collect_sorted_rows(warehouse_df) == [
        ("HILL", 2010, 1, 1, 9.5),
        ("HILL", 2010, 1, 1, 10.5),
    ]

    def read_report(name):
        return collect_sorted_rows(spark.read.parquet(f"{options.reports}/{name}/v1"))

    assert read_report("rejected_lines") == [("cut", "field_count")]
    assert read_report("rejected_rows") == [(*observation(1, mean=None), "null_field")]
    assert read_report("unknown_stations") == [
        ("000002", 1, 2010, 2010, 0, "not_in_catalog")
    ]


def test_etl_resumes_after_failure_between_outputs_without_duplicates(spark, options):
    with pytest.raises(SimulatedJobFailure):
        run_etl(spark, options, after_step=lambda step: step == "cells" and stop())
    cells_df, warehouse_df = read_published_tables(spark, options)
    assert cells_df.count() == len(EXISTING_CELLS) + 4
    assert collect_sorted_rows(warehouse_df) == [EXISTING_ROW]

    summary = run_etl(spark, replace(options, count_cells=False)).first()
    assert (summary.warehouse_rows, summary.live_cells) == (2, None)
    cells_after_df, warehouse_after_df = read_published_tables(spark, options)
    assert sorted(cells_after_df.inputFiles()) == sorted(cells_df.inputFiles())
    assert warehouse_after_df.count() == 2


def test_different_readings_with_same_version_are_appended(spark, options):
    run_etl(spark, options)
    columns = "wban_number, station_number, year + 1 AS year, month, day, mean_temp, min_temperature, max_temperature"
    query = f"SELECT {columns} FROM parquet.`{options.observations}`"
    assert (
        run_etl(spark, replace(options, observations=None, observations_query=query))
        .first()
        .live_cells
        == 5
    )


def test_etl_refreshes_warehouse_view(spark, options):
    publishing.warehouse_table(spark, options.warehouse_table).point_view("daily_temps")
    assert collect_sorted_rows(spark.table("daily_temps")) == [EXISTING_ROW]
    run_etl(spark, replace(options, warehouse_view="daily_temps"))
    view_df, (_, warehouse_df) = spark.table("daily_temps"), read_published_tables(
        spark, options
    )
    assert (view_df.dtypes, collect_sorted_rows(view_df)) == (
        warehouse_df.dtypes,
        collect_sorted_rows(warehouse_df),
    )


def test_named_warehouse_table_is_created_then_replaced_atomically(spark, options):
    name = "weather.named_temps"
    table = publishing.warehouse_table(spark, options.warehouse_table)
    table.register(name)
    with pytest.raises(Exception, match="lost"):
        publishing.publish_warehouse(
            table, table.read().withColumn("day", raise_error("lost")), name
        )
    assert collect_sorted_rows(spark.table(name)) == [EXISTING_ROW]

    run_etl(spark, replace(options, warehouse_name=name))
    assert collect_sorted_rows(spark.sql(f"SELECT meanTemp FROM {name}")) == [
        (9.5,),
        (10.5,),
    ]
    publishing.publish_warehouse(
        table, create_df(spark, schemas.WAREHOUSE_ROW_SCHEMA, []), name
    )
    assert (spark.table(name).schema, spark.table(name).count()) == (
        schemas.WAREHOUSE_ROW_SCHEMA,
        0,
    )


def test_malformed_or_conflicting_warehouse_name_is_rejected_before_any_write(
    spark, options
):
    spark.range(1).write.saveAsTable("somebody_elses")
    for name in ("somebody_elses", "a; DROP TABLE b"):
        with pytest.raises(ValueError, match="name"):
            run_etl(spark, replace(options, warehouse_name=name))
    assert not Path(options.reports).exists()


def test_file_and_partition_counts_stay_low_with_many_tasks_and_invalid_years(
    spark, tmp_path
):
    year = when(col("id") % 3 == 0, col("id") + 3000).when(
        col("id") > 9, col("id") % 2 + 2009
    )
    columns = dict(
        zip(schemas.WAREHOUSE_ROW_SCHEMA.names, map(lit, EXISTING_ROW)), year=year
    )
    df = spark.range(0, 3000, numPartitions=30).withColumns(columns)
    table = publishing.publish_warehouse(
        publishing.warehouse_table(spark, str(tmp_path)), df
    )
    assert sorted(table.partitions()) == ["2009", "2010", "undated"]
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
    assert collect_sorted_rows(table.read(), "year") == collect_sorted_rows(
        df.select(year)
    )


def test_fan_out_balances_range_partitions_despite_key_skew(spark, monkeypatch):
    monkeypatch.setattr(fan_out, "LEAST_READINGS_PER_RANGE", 1)
    lookup_df = with_place(
        create_df(
            spark,
            schemas.STATION_SCHEMA,
            [(f"{n:06d}", "HILL", n / 2, 1.0) for n in range(100)],
        )
    )
    station_expr = "if(id % 2 = 0, 50, id div 2 % 100) AS station_number"
    constant_exprs = ["2010 AS year", "1 AS month", "1 AS day", "1F AS mean_temp"]
    readings_df = spark.range(0, 8000, numPartitions=40).selectExpr(
        station_expr, *constant_exprs
    )
    cells_df = fan_out.fan_out(
        readings_df, compute_station_stats(readings_df, lookup_df), 0
    ).cells
    ranges = collect_sorted_rows(
        cells_df.groupBy(spark_partition_id()).agg(
            F.min("row_key"), F.max("row_key"), count("*")
        )
    )
    assert (
        sum(size for *_, size in ranges) == 16_000
        and max(size for *_, size in ranges) < 4000
    )
    assert all(previous[2] <= current[1] for previous, current in pairwise(ranges))


def test_etl_writes_nothing_if_cell_table_or_input_is_missing(spark, options, tmp_path):
    with pytest.raises(MissingTableError):
        run_etl(spark, replace(options, cell_table=str(tmp_path / "absent")))
    with pytest.raises(FileNotFoundError, match="no input"):
        run_etl(spark, replace(options, catalog=str(tmp_path / "absent")))
    assert not Path(options.reports).exists() and not (tmp_path / "absent").exists()


def test_strict_mode_publishes_nothing_if_any_row_is_invalid(spark, options):
    with pytest.raises(UnusableRowsError, match="1 observations"):
        run_etl(spark, replace(options, strict=True))
    cells_df, warehouse_df = read_published_tables(spark, options)
    assert (cells_df.count(), collect_sorted_rows(warehouse_df)) == (
        len(EXISTING_CELLS),
        [EXISTING_ROW],
    )


@pytest.mark.parametrize(
    "change",
    [
        {"observations": None},
        {"observations_query": "q"},
        {"version_ms": -1},
        {"reports": "c/"},
        {"catalog": ""},
    ],
)
def test_invalid_options_are_rejected(change):
    valid_options = EtlOptions(
        catalog="a",
        observations="b",
        cell_table="c",
        warehouse_table="d",
        reports="e",
        version_ms=0,
    )
    with pytest.raises(ValueError):
        replace(valid_options, **change)


def test_cell_files_have_sorted_non_overlapping_key_ranges(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    columns = dict(
        zip(
            schemas.CELL_SCHEMA.names,
            [md5(col("id").cast("string")), *map(lit, EXISTING_CELLS[0][1:])],
        )
    )
    publishing.replace_cells(
        publishing.cell_table(session, str(tmp_path)),
        session.range(2000).withColumns(columns),
    )
    keys_per_file = sorted(
        pq.read_table(path)["row_key"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    )
    assert len(keys_per_file) > 1
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(
        previous[-1] < current[0] for previous, current in pairwise(keys_per_file)
    )


def test_compaction_keeps_latest_versions_and_is_idempotent(spark, tmp_path):
    writes = [(1, b"a"), (2, b"\x7f"), (2, b"\xff"), (3, b"c"), (3, b"c")]
    cells_df = create_df(
        spark,
        schemas.CELL_SCHEMA,
        [(ROW_KEY, "weather", "mean_temp", *write) for write in writes],
    )
    table = publishing.replace_cells(
        publishing.cell_table(spark, str(tmp_path)), cells_df
    )
    for _ in range(2):
        assert collect_sorted_rows(
            publishing.compact_cells(table).read(), "ts_ms", "value"
        ) == [(2, b"\xff"), (3, b"c")]


def test_repair_retry_loses_no_cells_and_quarantines_no_duplicates(
    spark, tmp_path, monkeypatch
):
    # The malformed keys are synthetic test data.
    writes = [
        (ROW_KEY, 1, b"1.0"),
        (ROW_KEY.replace(".", ","), 2, b"2,5"),
        ("hopeless", 3, b"3.0"),
    ]
    cells_df = create_df(
        spark,
        schemas.CELL_SCHEMA,
        [(key, "weather", "mean_temp", *version) for key, *version in writes],
    )
    table = publishing.replace_cells(
        publishing.cell_table(spark, str(tmp_path / "cells")), cells_df
    )
    quarantine = Table(spark, str(tmp_path / "quarantine"), publishing.REJECTED_CELL)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(publishing, "replace_cells", stop)
        publishing.repair_cells(table, quarantine.path)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(cells_df)

    for _ in range(2):
        publishing.repair_cells(table, quarantine.path)
        assert collect_sorted_rows(table.read(), "row_key", "ts_ms", "value") == [
            (ROW_KEY, 1, b"1.0"),
            (ROW_KEY, 2, b"2.5"),
        ]
        assert collect_sorted_rows(quarantine.read(), "row_key", "reason") == [
            ("hopeless", "bad_key")
        ]


def test_empty_warehouse_table_preserves_columns(spark, tmp_path):
    table = publishing.warehouse_table(spark, str(tmp_path)).replace(
        create_df(spark, schemas.WAREHOUSE_ROW_SCHEMA, [EXISTING_ROW])
    )
    publishing.publish_warehouse(
        table, create_df(spark, schemas.WAREHOUSE_ROW_SCHEMA, [])
    )
    stored_df = spark.read.parquet(table.location())
    assert (stored_df.count(), set(stored_df.columns)) == (
        0,
        {*schemas.WAREHOUSE_ROW_SCHEMA.names, "period"},
    )


def test_backfill_overwrites_or_clears_only_target_year(spark, tmp_path):
    existing_rows = [
        EXISTING_ROW,
        ("NO YEAR", None, 1, 1, None),
        ("STALE", 2007, 1, 1, 1.0),
        ("STALE", 2008, 1, 1, 1.0),
    ]
    table = publishing.warehouse_table(spark, str(tmp_path)).replace(
        create_df(spark, schemas.WAREHOUSE_ROW_SCHEMA, existing_rows)
    )
    files_before = table.read_partitions([2006]).inputFiles()
    observations_df = create_df(
        spark,
        schemas.OBSERVATION_SCHEMA,
        [observation(year=2007), observation(year=2009)],
    )
    lookup_df = create_df(spark, schemas.STATION_SCHEMA, [("000001", "HILL", 1.0, 1.0)])
    for year in (2007, 2008, 2007):
        publishing.backfill_year(table, observations_df, lookup_df, year)
    assert collect_sorted_rows(table.read()) == [
        ("HILL", 2007, 1, 1, 50.0),
        existing_rows[1],
        EXISTING_ROW,
    ]
    assert table.read_partitions([2006]).inputFiles() == files_before


def test_replay_moves_readings_exactly_once_after_failure(spark, tmp_path, monkeypatch):
    lookup_df = create_df(
        spark,
        schemas.STATION_SCHEMA,
        [("000001", "FIRST", 1.0, 1.0), ("000002", "REPAIRED", 2.0, 2.0)],
    )
    store = ReadingStore(spark, str(tmp_path))
    store.load(
        create_df(
            spark,
            schemas.READING_SCHEMA,
            [(number, 2010, 1, 1, 5.0) for number in (1, 2, 2, 3)],
        ),
        lookup_df.limit(1),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Table, "replace", stop)
        store.replay(lookup_df)

    assert collect_sorted_rows(store.replay(lookup_df), "name") == [("REPAIRED",)] * 2
    files_before = set(tmp_path.rglob("*"))
    assert store.replay(lookup_df).isEmpty()
    assert set(tmp_path.rglob("*")) == files_before
    assert (
        store.located.read().count(),
        collect_sorted_rows(store.parked.read(), "station_number"),
    ) == (3, [(3,)])


def test_merge_handles_out_of_order_and_duplicate_station_updates(spark, tmp_path):
    def create_update_df(update_id, line):
        return create_df(
            spark,
            schemas.STATION_UPDATE_SCHEMA,
            [(update_id, datetime(2012, 1, update_id, tzinfo=UTC), line)],
        )

    table = stations.write_stations(
        create_df(spark, schemas.STATION_SCHEMA, [("1", "FIRST", 1.0, 1.0)]),
        str(tmp_path / "table"),
    )
    malformed_df = create_update_df(3, "cut")
    for updates_df in (
        create_update_df(2, make_catalog_line("1", "NEWER")),
        malformed_df,
        create_update_df(1, make_catalog_line("1", "OLDER")),
        malformed_df,
    ):
        stations.merge_updates(table, updates_df, str(tmp_path / "quarantine"))
    assert collect_sorted_rows(table.read(), "name", "update_id") == [("NEWER", 2)]
    quarantine = Table(
        spark, str(tmp_path / "quarantine"), stations.REJECTED_UPDATE_SCHEMA
    )
    assert collect_sorted_rows(quarantine.read(), "update_id", "reason") == [
        (3, "field_count")
    ]


def test_correction_retracts_maximum_and_is_not_overwritten_by_older_message(
    spark, tmp_path
):
    def create_message_df(message_id, mean):
        sent_at = datetime(2012, 1, message_id, tzinfo=UTC)
        return create_df(
            spark,
            schemas.MESSAGE_SCHEMA,
            [(message_id, sent_at, *observation(mean=mean, wban=None))],
        )

    rows = [
        observation(mean=99.0, high=105.0),
        observation(day=2, mean=20.0),
        observation(2),
        observation(month=2),
    ]
    rows.append(observation(year=2011, month=3))
    table = archive.write_archive(
        create_df(spark, schemas.OBSERVATION_SCHEMA, rows), str(tmp_path / "archive")
    )
    summary = archive.write_summary(table, str(tmp_path / "summary"))

    def list_unaffected_files():
        return (
            table.read_partitions(["2010-02"]).inputFiles(),
            summary.read_partitions(["2011"]).inputFiles(),
        )

    files_before = list_unaffected_files()
    for messages_df in (create_message_df(2, 10.0), create_message_df(1, 77.0)):
        archive.refresh_summary(
            summary,
            archive.merge_feed(table, messages_df, str(tmp_path / "quarantine")),
            messages_df,
        )
    assert collect_sorted_rows(
        table.read().dropna(subset="message_id"), "mean_temp", "max_temperature"
    ) == [(10.0, None)]
    assert collect_sorted_rows(
        summary.read().select(
            "station_number", "month", "max_temp", isnotnull("refreshed_at")
        )
    ) == [
        (1, 1, 20.0, True),
        (1, 2, 50.0, False),
        (1, 3, 50.0, False),
        (2, 1, 50.0, False),
    ]
    assert all(files_before) and list_unaffected_files() == files_before
