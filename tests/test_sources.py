"""Test input readers, table storage, scratch folders and Spark session utilities."""

import threading

import pytest
from pyspark.sql.functions import col, floor, lit

from skyledger import schemas, session
from skyledger.jobs.retention import find_expired_folders
from skyledger.operators.upsert import ChangeLog, overwrite_by_key, upsert
from skyledger.sources import folders, inputs
from skyledger.sources.scratch import materialize
from skyledger.sources.table import MissingTableError, Table
from tests.support import create_df, get_physical_plan, collect_sorted_rows

ID_SCHEMA = schemas.build_schema(id=schemas.BIGINT)
VERSIONED_SCHEMA = schemas.build_schema(ID_SCHEMA, version=schemas.INT)


def test_read_lines_handles_mixed_line_endings(spark, tmp_path):
    (tmp_path / "catalog.txt").write_bytes("a\r\nb\n\nZoë".encode())
    assert collect_sorted_rows(inputs.read_lines(spark, str(tmp_path))) == [
        ("",),
        ("Zoë",),
        ("a",),
        ("b",),
    ]


def test_source_query_is_conformed_to_declared_schema(spark):
    columns = ", ".join(
        f"'7' AS {name}" for name in reversed(schemas.OBSERVATION_SCHEMA.names)
    )
    observations_df = inputs.query_observations(
        spark, f"SELECT 'unused' AS extra, {columns}"
    )
    assert (
        observations_df.dtypes
        == create_df(spark, schemas.OBSERVATION_SCHEMA, []).dtypes
    )


def test_missing_table_raises_on_read_and_append(spark, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"), ID_SCHEMA)
    with pytest.raises(MissingTableError):
        table.read()
    with pytest.raises(MissingTableError):
        table.append(spark.range(1))
    assert collect_sorted_rows(table.create_if_missing().read()) == []


def test_failed_replace_preserves_existing_data(spark, tmp_path):
    table = Table(spark, str(tmp_path), ID_SCHEMA).replace(spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert collect_sorted_rows(table.replace(table.read().filter("id = 1")).read()) == [
        (1,)
    ]


def test_filter_on_partition_column_prunes_partitions(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), ID_SCHEMA, "tens", floor(col("id") / 10).cast("string")
    ).create_if_missing()
    assert (
        table.partitions(),
        collect_sorted_rows(table.read(where=col("tens") > 1)),
    ) == ([], [])

    filtered_df = table.replace(spark.range(22)).read(where=col("tens") > 1)
    assert (sorted(table.partitions()), collect_sorted_rows(filtered_df)) == (
        ["0", "1", "2"],
        [(20,), (21,)],
    )
    assert "PartitionFilters: [isnotnull(tens" in get_physical_plan(filtered_df)


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        VERSIONED_SCHEMA,
        "tens",
        floor(col("id") / 10).cast("string"),
    )
    table.replace(create_df(spark, VERSIONED_SCHEMA, [(1, 1), (11, 1), (12, 5)]))
    unaffected_files = table.read_partitions([0]).inputFiles()

    upsert(
        table,
        create_df(spark, VERSIONED_SCHEMA, [(11, 2), (11, 3), (12, 4), (21, 1)]),
        ["id"],
        ["version"],
    )
    assert collect_sorted_rows(table.read()) == [(1, 1), (11, 3), (12, 5), (21, 1)]
    assert table.read_partitions([0]).inputFiles() == unaffected_files


@pytest.mark.parametrize(
    "stops",
    [["replace"], ["overwrite_partitions"], ["overwrite_partitions"] * 2 + ["replace"]],
)
def test_upsert_recovers_from_interrupted_overwrite_without_data_loss(
    spark, tmp_path, monkeypatch, stops
):
    table = Table(spark, str(tmp_path), VERSIONED_SCHEMA, "part", lit("only")).replace(
        create_df(spark, VERSIONED_SCHEMA, [(1, 1)])
    )
    upsert(table, create_df(spark, VERSIONED_SCHEMA, [(2, 1)]), ["id"], ["version"])
    assert [folder.name for folder in tmp_path.iterdir()] == ["v1"]

    def simulate_write_failure(target, *_, **__):
        if target.exists():
            target.write_partition("only", create_df(spark, VERSIONED_SCHEMA, []))
        raise OSError(
            "stopped with the old files gone and the new ones not yet in place"
        )

    changes_df = create_df(spark, VERSIONED_SCHEMA, [(2, 2), (3, 1)])
    for failing_method in stops:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(Table, failing_method, simulate_write_failure)
            upsert(table, changes_df, ["id"], ["version"])
        assert bool(find_expired_folders(table)) == (failing_method == "replace")
    upsert(table, changes_df, ["id"], ["version"])
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 2), (3, 1)]

    overwrite_by_key(table, create_df(spark, VERSIONED_SCHEMA, [(2, 0)]), ["id"])
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 0), (3, 1)]
    assert len(find_expired_folders(table)) == len(set(stops))


def test_only_superseded_versions_expire(spark, tmp_path):
    table = Table(spark, str(tmp_path), ID_SCHEMA)
    with pytest.raises(MissingTableError):
        find_expired_folders(table)
    for _ in range(3):
        table.replace(spark.range(1))
    for name in ("v4", "various notes"):
        (tmp_path / name).mkdir()
    assert list(find_expired_folders(table)) == [f"{tmp_path}/v1", f"{tmp_path}/v2"]
    assert list(find_expired_folders(table, keep_versions=2)) == [f"{tmp_path}/v1"]


def test_change_log_merges_on_read_and_compacts_when_size_doubles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("skyledger.operators.upsert.APPENDS_PER_SIZING", 3)
    change_log = ChangeLog(
        Table(spark, str(tmp_path), VERSIONED_SCHEMA).create_if_missing(),
        ["id"],
        ["version"],
    )
    for stored_row_count, change in (
        (1, (1, 5)),
        (2, (1, 4)),
        (1, (1, 5)),
        (2, (1, 3)),
    ):
        change_log.add(create_df(spark, VERSIONED_SCHEMA, [change]))
        assert (
            collect_sorted_rows(change_log.read()),
            change_log.table.read().count(),
        ) == ([(1, 5)], stored_row_count)


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 10)
    (tmp_path / "input").write_bytes(bytes(50_000))
    isolated_session = spark.newSession()
    session.tune_shuffle_partitions(isolated_session, [str(tmp_path)])
    assert isolated_session.conf.get(session.SHUFFLE_PARTITIONS) == "8"

    isolated_session.conf.unset(session.SHUFFLE_PARTITIONS)
    session.tune_shuffle_partitions(
        isolated_session, [str(tmp_path), str(tmp_path / "absent")]
    )
    assert isolated_session.conf.get(session.SHUFFLE_PARTITIONS) == "5000"


def test_actions_run_concurrently_and_inherit_job_tags(spark):
    start_barrier = threading.Barrier(2, timeout=30)

    def run_action(name):
        start_barrier.wait()
        return name, set(spark.sparkContext.getJobTags())

    spark.sparkContext.addJobTag("nightly")
    try:
        results = session.run_concurrently(
            spark, lambda: run_action("first"), lambda: run_action("second")
        )
    finally:
        spark.sparkContext.clearJobTags()
    assert results == [("first", {"nightly"}), ("second", {"nightly"})]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir is None:
        pytest.skip("this installation names no checkpoint folder")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_create_temp_folder_raises_if_folder_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        folders.create_temp_folder(spark, str(tmp_path))
