"""The command line: ``python -m skyledger COMMAND``. Each command's docstring is its help text."""

import argparse
import json
import logging
import sys
import time
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.catalog.lookup import deduplicate_stations, with_place
from skyledger.catalog.parsing import screen_lines, parse_station_records
from skyledger.catalog.quoted import screen_csv_lines
from skyledger.cells.audit import (
    reconcile_with_warehouse,
    key_problems,
    find_load_conflicts,
)
from skyledger.cells.layout import to_cells, to_records, with_row_key
from skyledger.cells.scans import compute_extremes_by_place
from skyledger.climate.months import build_station_months
from skyledger.functions.geo import DEFAULT_BOX, Box
from skyledger.jobs import archive, ingestion, publishing, stations
from skyledger.jobs.etl import EtlOptions, run_etl
from skyledger.jobs.recovery import ReadingStore
from skyledger.jobs.retention import find_expired_folders
from skyledger.plans.index import all_plans
from skyledger.readings.enrichment import enrich_readings
from skyledger.readings.export import screen_export_lines
from skyledger.readings.validation import to_typed_readings
from skyledger.session import build_session, tune_shuffle_partitions
from skyledger.sources.inputs import (
    read_lines,
    read_observations,
    read_parquet,
    stream_parquet,
)
from skyledger.sources.table import Table, store
from skyledger.streaming import conditions, monitoring
from skyledger.streaming.job import StreamJob, drop_local_duplicates
from skyledger.streaming.publishing import build_enrichment_job, build_publish_job

logger = logging.getLogger("skyledger")

LOCATION_HELP = {
    "archive": "the archive table, with one row per site and day",
    "catalog": "the station catalog's text files",
    "cell-table": "the cell table",
    "cells": "Parquet files of cells to start with",
    "data": "a folder of input tables, each called <name>.parquet",
    "feed": "Parquet files of reading messages",
    "folder": "the folder that the job keeps its tables in",
    "lines": "the text files to read",
    "observations": "Parquet files of raw observations",
    "output": "the table to write",
    "quarantine": "the table for rows that cannot be used",
    "reports": "the folder for the job's reports, such as the rows it could not use",
    "station-table": "the stored station lookup",
    "summary": "the archive's monthly summary table",
    "table": "any table that a command has written",
    "updates": "Parquet files of newly issued catalog lines",
    "warehouse-table": "the warehouse table",
}
BULK_INPUTS = ("observations", "data", "archive", "feed", "cells", "cell-table")
LINE_FORMATS = {
    "catalog": screen_lines,
    "catalog-csv": screen_csv_lines,
    "json-export": screen_export_lines,
}
STREAM_INPUTS = {
    "publish": ["catalog", "cell-table"],
    "locate": ["catalog", "updates"],
    "totals": ["catalog"],
    "health": ["catalog"],
    "conditions": ["catalog"],
    "map": ["catalog"],
    "alerts": ["observations"],
    "route": [],
    "sessions": [],
}


class Invocation(Namespace):
    """A command's options, and the session and inputs behind them. Spark starts only once something needs it."""

    @cached_property
    def spark(self) -> SparkSession:
        spark = SparkSession.getActiveSession() or build_session(self.master)
        if self.run is not stream:
            tune_shuffle_partitions(
                spark, filter(None, map(self.location, BULK_INPUTS))
            )
        return spark

    def location(self, name: str) -> str | None:
        return getattr(self, name.replace("-", "_"), None)

    def read_lookup(self) -> DataFrame:
        return deduplicate_stations(
            parse_station_records(read_lines(self.spark, self.catalog))
        )

    def read_observations(self) -> DataFrame:
        return read_observations(self.spark, self.observations)

    def open_cell_table(self) -> Table:
        return publishing.cell_table(self.spark, self.cell_table)


def etl(args: Invocation) -> None:
    """Run the whole batch job and print its summary as JSON."""
    options = EtlOptions(
        catalog=args.catalog,
        observations=args.observations,
        observations_query=args.observations_query,
        cell_table=args.cell_table,
        warehouse_table=args.warehouse_table,
        warehouse_name=args.warehouse_name,
        warehouse_view=args.warehouse_view,
        reports=args.reports,
        version_ms=args.version_ms,
        box=Box(*args.box) if args.box else DEFAULT_BOX,
        strict=args.strict,
        count_cells=not args.skip_cell_count,
    )
    logger.info(
        "if this run stops, finish it by repeating the command with --version-ms %d",
        options.version_ms,
    )
    print(json.dumps(run_etl(args.spark, options).first().asDict()))


def preview(args: Invocation) -> None:
    """List the stored cell values that a run of etl would overwrite, and those that would hide its own."""
    located = enrich_readings(
        to_typed_readings(args.read_observations()), with_place(args.read_lookup())
    )
    load = to_cells(with_row_key(located), args.version_ms)
    _write_or_show(
        find_load_conflicts(args.open_cell_table().read(), load), args.output
    )


def create_cell_table(args: Invocation) -> None:
    """Create the cell table, empty or from existing cells."""
    table = args.open_cell_table()
    if table.exists():
        raise FileExistsError(f"there already is a table at {table.path}")
    if args.cells:
        publishing.replace_cells(
            table, read_parquet(args.spark, args.cells, schemas.CELL_SCHEMA)
        )
    else:
        table.create_if_missing()


def scan(args: Invocation) -> None:
    """Report the temperatures per place under a row key prefix."""
    _write_or_show(
        compute_extremes_by_place(args.open_cell_table().read(), args.prefix),
        args.output,
    )


def compact(args: Invocation) -> None:
    """Rewrite the cell table without replays and surplus old versions."""
    publishing.compact_cells(args.open_cell_table(), args.keep_versions)


def repair(args: Invocation) -> None:
    """Mend decimal commas in the cell table, and move cells with hopeless keys to a quarantine."""
    publishing.repair_cells(args.open_cell_table(), args.quarantine)


def snapshot(args: Invocation) -> None:
    """Write the cell table as it stood at a past moment to a new table."""
    publishing.snapshot_cells(
        args.open_cell_table().read(), args.cutoff_ms, args.output
    )


def backfill(args: Invocation) -> None:
    """Reload one year of the warehouse table."""
    table = publishing.warehouse_table(args.spark, args.warehouse_table)
    publishing.backfill_year(
        table, args.read_observations(), args.read_lookup(), args.year
    )


def audit(args: Invocation) -> None:
    """Check the cell table for damage and against the warehouse table, and print the number of findings as JSON."""
    cells = args.open_cell_table().read()
    findings = {"key_problems": key_problems(cells)}
    if args.warehouse_table:
        rows = publishing.warehouse_table(args.spark, args.warehouse_table).read()
        findings["disagreements"] = reconcile_with_warehouse(to_records(cells), rows)
    print(
        json.dumps(
            {
                name: store(found, f"{args.reports}/{name}").read().count()
                for name, found in findings.items()
            }
        )
    )


def retention(args: Invocation) -> None:
    """Print the size and path of each folder of a table that is superseded and safe to remove."""
    for path, size in find_expired_folders(
        Table(args.spark, args.table, schemas.build_schema()), args.keep_versions
    ).items():
        print(size, path, sep="\t")


def ingest(args: Invocation) -> None:
    """Parse text files into an accepted table and a quarantine."""
    ingestion.write_validated_lines(
        LINE_FORMATS[args.format](read_lines(args.spark, args.lines)), args.folder
    )


def update_stations(args: Invocation) -> None:
    """Upsert catalog updates into the station table, which --catalog starts if it does not exist."""
    table = stations.station_table(args.spark, args.station_table)
    if args.catalog and not table.exists():
        stations.write_stations(args.read_lookup(), table.path)
    stations.merge_updates(
        table,
        read_parquet(args.spark, args.updates, schemas.STATION_UPDATE_SCHEMA),
        args.quarantine,
    )


def recover(args: Invocation) -> None:
    """Replay parked readings against the station table. --observations starts the store if it does not exist."""
    readings = ReadingStore(args.spark, args.folder)
    lookup = stations.station_table(args.spark, args.station_table).read()
    if args.observations and not readings.exists():
        readings.load(to_typed_readings(args.read_observations()), lookup)
    print(
        json.dumps(
            {
                "recovered": readings.replay(lookup).count(),
                "parked": readings.parked.read().count(),
            }
        )
    )


def merge_feed(args: Invocation) -> None:
    """Upsert messages into the archive, which --observations starts if it does not exist, and refresh its summary."""
    table = archive.archive_table(args.spark, args.archive)
    messages = read_parquet(args.spark, args.feed, schemas.MESSAGE_SCHEMA)
    if args.observations and not table.exists():
        ingestion.quarantine_observations(
            args.read_observations(), f"{args.reports}/rejected_rows"
        )
        archive.write_archive(args.read_observations(), table.path)
    archive.merge_feed(table, messages, f"{args.reports}/rejected_messages")
    if args.summary:
        summary = archive.summary_table(args.spark, args.summary)
        if summary.exists():
            archive.refresh_summary(summary, table, messages)
        else:
            archive.write_summary(table, summary.path)


def stream(args: Invocation) -> None:
    """Run a streaming job over the feed, or resume it from its folder."""
    missing = [
        f"--{name}" for name in STREAM_INPUTS[args.job] if not args.location(name)
    ]
    if missing:
        raise ValueError(f"the {args.job} stream needs {' and '.join(missing)}")
    job = _build_stream_job(args)
    job.start(args.interval).awaitTermination()
    _write_or_show(job.result(), args.output)


def query(args: Invocation) -> None:
    """Run one of the ready-made queries on a folder of input tables."""
    _write_or_show(all_plans()[args.name](args.spark, args.data), args.output)


def list_queries(_: Invocation) -> None:
    """List the ready-made queries."""
    for name, plan in all_plans().items():
        print(f"{name:28} {plan.__doc__}")


def _write_or_show(result: DataFrame, output: str | None) -> None:
    """Write a result and print where it is, or without ``output`` show its first rows."""
    if output:
        print(store(result, output).location())
    else:
        result.show(truncate=False)


def _build_stream_job(args: Invocation) -> StreamJob:
    feed = stream_parquet(
        args.spark, args.feed, schemas.MESSAGE_SCHEMA, args.files_per_batch
    )
    if args.thin_redeliveries:
        feed = drop_local_duplicates(feed, ["message_id"])
    match args.job:
        case "publish":
            return build_publish_job(
                feed, args.read_lookup(), args.open_cell_table(), args.folder
            )
        case "locate":
            updates = stream_parquet(
                args.spark,
                args.updates,
                schemas.STATION_UPDATE_SCHEMA,
                args.files_per_batch,
            )
            return build_enrichment_job(feed, updates, args.read_lookup(), args.folder)
        case "totals":
            return monitoring.build_running_totals_job(
                feed, args.read_lookup(), args.folder
            )
        case "health":
            return monitoring.build_feed_health_job(
                feed, args.read_lookup(), args.folder
            )
        case "conditions":
            return conditions.build_current_conditions_job(
                feed, args.read_lookup(), args.folder
            )
        case "map":
            return conditions.build_daily_map_job(feed, args.read_lookup(), args.folder)
        case "alerts":
            return conditions.build_record_alerts_job(
                feed, build_station_months(args.read_observations()), args.folder
            )
        case "route":
            return monitoring.build_delay_routing_job(feed, args.folder)
        case _:
            return monitoring.build_reporting_sessions_job(feed, args.folder)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Weather-station data jobs on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[Invocation], None], needs: str = "", takes: str = ""
    ) -> argparse.ArgumentParser:
        """Add a command with the required and the optional ``LOCATIONS`` that these two lists of words name."""
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in needs.split() + takes.split():
            added.add_argument(
                f"--{name}",
                required=name in needs.split(),
                metavar="PATH",
                help=LOCATION_HELP[name],
            )
        return added

    version = {
        "type": int,
        "default": time.time_ns() // 10**6,
        "help": "the version of the new cells; by default now",
    }

    add = command(
        etl, "catalog cell-table warehouse-table reports", "observations"
    ).add_argument
    add(
        "--observations-query",
        metavar="SQL",
        help="a query for the observations, instead of a path",
    )
    add(
        "--warehouse-name",
        metavar="NAME",
        help="a table in Spark's catalog to create or replace, like weather.temps",
    )
    add(
        "--warehouse-view",
        metavar="NAME",
        help="a view in Spark's catalog to point at the new warehouse table",
    )
    add("--version-ms", **version)
    add(
        "--box",
        type=float,
        nargs=3,
        metavar=("LAT", "LON", "HALF_WIDTH"),
        help="the box to measure, in degrees",
    )
    add(
        "--strict",
        action="store_true",
        help="fail before publishing if any observation is unusable",
    )
    add(
        "--skip-cell-count",
        action="store_true",
        help="do not read the whole cell table to count its live cells",
    )

    add = command(
        stream, "feed folder", "catalog cell-table updates observations output"
    ).add_argument
    add("job", choices=STREAM_INPUTS)
    add(
        "--interval",
        help='keep running, with a micro-batch this often, such as "1 minute"',
    )
    add(
        "--files-per-batch",
        type=int,
        help="the most files to take into one micro-batch",
    )
    add(
        "--thin-redeliveries",
        action="store_true",
        help="drop repeats before the shuffle, for a bus that loops",
    )

    command(preview, "catalog observations cell-table", "output").add_argument(
        "--version-ms", **version
    )
    command(create_cell_table, "cell-table", "cells")
    command(scan, "cell-table", "output").add_argument(
        "--prefix", default="", help="such as --prefix=-033."
    )
    command(audit, "cell-table reports", "warehouse-table")
    command(compact, "cell-table").add_argument("--keep-versions", type=int, default=2)
    command(retention, "table").add_argument("--keep-versions", type=int, default=1)
    command(repair, "cell-table quarantine")
    command(snapshot, "cell-table output").add_argument(
        "--cutoff-ms", type=int, required=True
    )
    command(backfill, "catalog observations warehouse-table").add_argument(
        "--year", type=int, required=True
    )
    command(ingest, "lines folder").add_argument("format", choices=LINE_FORMATS)
    command(update_stations, "station-table updates quarantine", "catalog")
    command(recover, "folder station-table", "observations")
    command(merge_feed, "archive feed reports", "observations summary")
    command(query, "data", "output").add_argument(
        "name", choices=all_plans(), metavar="NAME"
    )
    command(list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Bad options, bad or missing inputs and strict rejections end it with a message and status 1."""
    args = build_parser().parse_args(argv, Invocation())
    logging.basicConfig(format="%(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(args)
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        print(f"skyledger: {error}", file=sys.stderr)
        return 1
    return 0
