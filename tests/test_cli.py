"""End-to-end tests for the CLI commands."""

import json
import shlex
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from skyledger import schemas
from skyledger.cli import STREAM_INPUTS, main
from skyledger.plans.index import all_plans
from tests.support import (
    make_catalog_line,
    observation,
    collect_sorted_rows,
    write_parquet,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its output. ``@`` expands to the test data directory."""
    sent_at = datetime(2012, 1, 1, tzinfo=UTC)
    (tmp_path / "catalog").write_text(make_catalog_line("000001") + "\ncut\n")
    write_parquet(
        tmp_path / "observations",
        schemas.OBSERVATION_SCHEMA,
        [observation(1), observation(2)],
    )
    write_parquet(
        tmp_path / "feed",
        schemas.MESSAGE_SCHEMA,
        [(1, sent_at, *observation(1, mean=60.0))],
    )
    write_parquet(
        tmp_path / "updates",
        schemas.STATION_UPDATE_SCHEMA,
        [(1, sent_at, make_catalog_line("000002"))],
    )

    def run_command(command: str, status: int = 0) -> str:
        assert main(shlex.split(command.replace("@", f"{tmp_path}/"))) == status
        captured = capsys.readouterr()
        return (captured.err if status else captured.out).strip()

    return run_command


ETL_COMMAND = "etl --catalog @catalog --observations @observations --cell-table @cells --warehouse-table @rows --reports @out"


def test_load_and_maintain_published_tables(spark, run, tmp_path):
    assert "no cell table" in run(ETL_COMMAND, status=1)
    run("create-cell-table --cell-table @cells")
    assert "already" in run("create-cell-table --cell-table @cells", status=1)

    summary = json.loads(run(f"{ETL_COMMAND} --version-ms 7 --box 10 20 0.5"))
    assert (
        summary["warehouse_rows"],
        summary["unmatched_rows"],
        summary["max_temp"],
    ) == (1, 1, 50.0)

    findings = json.loads(
        run("audit --cell-table @cells --warehouse-table @rows --reports @audit")
    )
    assert findings == {"key_problems": 0, "disagreements": 0}

    write_parquet(
        tmp_path / "reissued", schemas.OBSERVATION_SCHEMA, [observation(1, mean=51.0)]
    )
    conflicts_path = run(
        "preview --catalog @catalog --observations @reissued --cell-table @cells --output @conflicts"
    )
    assert collect_sorted_rows(
        spark.read.parquet(conflicts_path), "stored_text", "new_text"
    ) == [("50.0", "51.0")]

    run("repair --cell-table @cells --quarantine @lost")
    run("compact --cell-table @cells --keep-versions 1")
    run("snapshot --cell-table @cells --cutoff-ms 7 --output @past")
    places_df = spark.read.parquet(
        run("scan --cell-table @past --prefix +010. --output @places")
    )
    assert collect_sorted_rows(places_df) == [("+010.0000|+020.0000", 1, 0, 50.0, 50.0)]

    run(
        "backfill --catalog @catalog --observations @observations --warehouse-table @rows --year 2010"
    )
    assert spark.read.parquet(f"{tmp_path}/rows/v1").count() == 1

    expired_paths = [
        line.split("\t")[1] for line in run("retention --table @cells").splitlines()
    ]
    assert expired_paths == [f"{tmp_path}/cells/v1", f"{tmp_path}/cells/v2"]


def test_invalid_source_or_bounding_box_leaves_both_tables_unchanged(
    spark, run, tmp_path
):
    run("create-cell-table --cell-table @cells")
    columns = "* EXCEPT (mean_temp), if(station_number = 1, '50.5', 'N/A') AS mean_temp"
    command_template = ETL_COMMAND.replace(
        " @observations", '-query "SELECT {} FROM parquet.`@observations`"'
    )
    summary = json.loads(run(command_template.format(columns)))
    assert (summary["warehouse_rows"], summary["rejected_rows"]) == (1, 1)

    renamed_table = pq.read_table(tmp_path / "observations").rename_columns(
        {"mean_temp": "temp"}
    )
    pq.write_table(renamed_table, tmp_path / "renamed")
    files_before = set(tmp_path.rglob("*"))
    assert "mean_temp" in run(
        ETL_COMMAND.replace("@observations", "@renamed"), status=1
    )
    assert "mean_temp" in run(command_template.format("* EXCEPT (mean_temp)"), status=1)
    backfill_command = "backfill --catalog @catalog --observations @renamed --warehouse-table @rows --year 2010"
    assert "mean_temp" in run(backfill_command, status=1)
    for bbox in ("nan 0 1", "0 0 -1", "0 0 inf", "91 0 1"):
        assert "box" in run(f"{ETL_COMMAND} --box {bbox}", status=1)
    assert set(tmp_path.rglob("*")) == files_before


def test_repair_catalog_and_recover_readings(spark, run, tmp_path):
    run("ingest catalog --lines @catalog --folder @parsed")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/parsed/quarantine/v1")
    ) == [("cut", "field_count")]

    write_parquet(tmp_path / "none", schemas.STATION_UPDATE_SCHEMA, [])
    update_command = "update-stations --station-table @stations --catalog @catalog --quarantine @bad --updates"
    recover_command = (
        "recover --folder @store --station-table @stations --observations @observations"
    )
    run(f"{update_command} @none")
    assert json.loads(run(recover_command)) == {"recovered": 0, "parked": 1}
    run(f"{update_command} @updates")
    assert json.loads(run(recover_command)) == {"recovered": 1, "parked": 0}


def test_merge_feed_is_idempotent(spark, run, tmp_path):
    for _ in range(2):
        run(
            "merge-feed --archive @archive --observations @observations --feed @feed --reports @out --summary @sum"
        )
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/sum/v1"), "station_number", "avg_temp"
        ) == [(1, 60), (2, 50)]


@pytest.mark.parametrize("job", STREAM_INPUTS)
def test_stream_runs_with_only_required_inputs(run, tmp_path, job):
    if "cell-table" in STREAM_INPUTS[job]:
        run("create-cell-table --cell-table @cell-table")
    run(
        f"stream {job} --feed @feed --folder @job "
        + " ".join(f"--{name} @{name}" for name in STREAM_INPUTS[job])
    )
    assert (tmp_path / "job" / "checkpoint" / "commits" / "0").exists()


def test_stream_reports_missing_inputs(run):
    assert "--catalog and --updates" in run(
        "stream locate --feed @feed --folder @job", status=1
    )


def test_list_and_run_queries(run, data_root):
    assert [line.split()[0] for line in run("list-queries").splitlines()] == list(
        all_plans()
    )
    assert "max_temp" in run(
        f"query region_temp_extremes --data {data_root / 'sf0.001'}"
    )
