"""Tests for how often each job scans the archive. Counts come from Spark's event log, which needs a separate process."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

from skyledger import schemas
from skyledger.jobs.etl import EtlOptions, run_etl
from skyledger.jobs.ingestion import enrich
from skyledger.jobs.publishing import cell_table
from skyledger.session import build_session
from skyledger.sources.inputs import read_observations
from tests.support import make_catalog_line, create_df, observation, write_parquet

ROW_COUNT = 100
MAX_SCANS = {"etl": 3, "enrich": 2}
CASES = [(job, limit) for job in MAX_SCANS for limit in ("10m", "-1")]


def run_jobs(work_dir: Path) -> None:
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(work_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
    }
    spark = build_session("local[2]", spark_conf)
    (work_dir / "catalog").write_text(make_catalog_line("000001"))
    paths = {
        name: str(work_dir / name)
        for name in ("catalog", "cell_table", "warehouse_table", "reports")
    }
    cell_table(spark, paths["cell_table"]).create_if_missing()
    for case_index, (job, limit) in enumerate(CASES):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        rows = [
            observation(row_index % 3, mean=None if row_index == 7 else 1.0)
            for row_index in range(ROW_COUNT)
        ]
        archive_path = write_parquet(
            work_dir / f"{job}{limit}.parquet", schemas.OBSERVATION_SCHEMA, rows
        )
        if job == "etl":
            run_etl(
                spark,
                EtlOptions(observations=archive_path, version_ms=case_index, **paths),
            )
        else:
            stations_df = create_df(
                spark, schemas.STATION_SCHEMA, [("000001", "HILL", 1.0, 2.0)]
            )
            enrich(
                read_observations(spark, archive_path),
                stations_df,
                str(work_dir / "quarantine"),
            ).located.collect()
    spark.stop()


@pytest.fixture(scope="module")
def events(tmp_path_factory) -> list[dict]:
    work_dir = tmp_path_factory.mktemp("scans")
    subprocess.run(
        [sys.executable, "-m", __name__, work_dir],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=600,
    )
    (event_log,) = work_dir.glob("local-*")
    return [json.loads(line) for line in event_log.read_text().splitlines()]


@pytest.mark.parametrize("job, limit", CASES)
def test_archive_scan_count_does_not_exceed_maximum(events, job, limit):
    def find_scan_accumulator_ids(node):
        if (
            node["nodeName"].startswith("Scan")
            and f"{job}{limit}.parquet" in node["simpleString"]
        ):
            yield from (
                metric["accumulatorId"]
                for metric in node["metrics"]
                if metric["name"] == "number of output rows"
            )
        for child in node["children"]:
            yield from find_scan_accumulator_ids(child)

    accumulator_ids = {
        acc_id
        for event in events
        if "sparkPlanInfo" in event
        for acc_id in find_scan_accumulator_ids(event["sparkPlanInfo"])
    }
    tasks = [
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    rows_scanned = sum(
        int(acc["Update"])
        for task in tasks
        for acc in task["Accumulables"]
        if acc["ID"] in accumulator_ids
    )
    assert ROW_COUNT <= rows_scanned <= MAX_SCANS[job] * ROW_COUNT


if __name__ == "__main__":
    run_jobs(Path(sys.argv[1]))
