"""The whole batch job: from the raw catalog and archive to the cell table, the warehouse table and the reports.

The two tables cannot be committed together, so a run is made safe to repeat instead. Its cells go to a load that
is named after the run's version and contents, which a repeat recognises and skips; the warehouse table keeps its
old contents until the new ones are complete.

The archive is scanned three times and never cached, since its few compressed columns are cheaper to read again than its
joined rows are to hold: once to take stock, before anything is published, and once for each table. Spark's listeners
get the metrics that are observed on the way to the warehouse table. The summary takes them from the tallies, which a
retried task cannot inflate.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from skyledger import schemas
from skyledger.catalog.lookup import deduplicate_stations, with_place
from skyledger.catalog.parsing import rejected_lines, parse_station_records
from skyledger.cells.versions import count_live_cells
from skyledger.functions.geo import DEFAULT_BOX, Box
from skyledger.jobs.fan_out import fan_out
from skyledger.jobs.ingestion import write_rejected_rows
from skyledger.jobs.publishing import (
    cell_table,
    publish_cells,
    publish_warehouse,
    warehouse_table,
)
from skyledger.readings.quality import diagnose_unmatched_stations
from skyledger.readings.tallies import (
    fingerprint,
    run_metric_aggregates,
    compute_stats_and_rejects,
)
from skyledger.readings.validation import to_typed_readings
from skyledger.session import run_concurrently
from skyledger.sources import folders
from skyledger.sources.inputs import query_observations, read_lines, read_observations
from skyledger.sources.scratch import materialize
from skyledger.sources.table import MissingTableError, Table, store

logger = logging.getLogger(__name__)

RUN_SUMMARY_SCHEMA = schemas.build_schema(
    rejected_lines=schemas.BIGINT,
    stations=schemas.BIGINT,
    rejected_rows=schemas.BIGINT,
    unmatched_rows=schemas.BIGINT,
    min_temp=schemas.DOUBLE,
    max_temp=schemas.DOUBLE,
    warehouse_rows=schemas.BIGINT,
    live_cells=schemas.BIGINT,
)


@dataclass(frozen=True, kw_only=True)
class EtlOptions:
    """Where a run reads and writes. The archive is either Parquet at ``observations`` or an ``observations_query``.

    ``warehouse_name`` and ``warehouse_view`` publish the warehouse table in Spark's catalog, as a table or a view.
    Counting the live cells reads the whole cell table, which a small load may skip with ``count_cells=False``.
    """

    catalog: str
    observations: str | None = None
    observations_query: str | None = None
    cell_table: str
    warehouse_table: str
    warehouse_name: str | None = None
    warehouse_view: str | None = None
    reports: str
    version_ms: int
    box: Box = DEFAULT_BOX
    strict: bool = False
    count_cells: bool = True
    line_separator: str | None = None

    def __post_init__(self) -> None:
        if bool(self.observations) == bool(self.observations_query):
            raise ValueError("give either a path or a query for the observations")
        if self.version_ms < 0:
            raise ValueError("the version must not be negative")
        is_on_globe = abs(self.box.center_lat) <= 90 and abs(self.box.center_lon) <= 180
        if not (is_on_globe and 0 < self.box.half_width < math.inf):
            raise ValueError(
                "the box needs a centre on the globe and a finite, positive half-width"
            )
        outputs = [self.cell_table, self.warehouse_table, self.reports]
        paths = [path.rstrip("/") for path in self.input_paths() + outputs]
        if not all(paths) or len(set(paths)) < len(paths):
            raise ValueError("every input and output needs a location of its own")

    def input_paths(self) -> list[str]:
        return (
            [self.catalog, self.observations] if self.observations else [self.catalog]
        )


def _log_step(step: str) -> None:
    logger.info("finished: %s", step)


def run_etl(
    spark: SparkSession,
    options: EtlOptions,
    after_step: Callable[[str], None] = _log_step,
) -> DataFrame:
    """Run the job and return its one-row summary.

    ``options.reports`` receives the tables rejected_lines, rejected_rows, unknown_stations and summary.
    ``after_step`` is told when "reports", "cells" and "warehouse" are written, and may stop the run by raising.
    """
    cells = cell_table(spark, options.cell_table)
    warehouse = warehouse_table(spark, options.warehouse_table)
    if not cells.exists():
        raise MissingTableError(f"there is no cell table at {cells.path}")
    if options.warehouse_name:
        warehouse.check_name(options.warehouse_name)
    lines, observations = _read_inputs(spark, options)

    stations, bad_lines = run_concurrently(
        spark,
        lambda: materialize(
            with_place(deduplicate_stations(parse_station_records(lines)))
        ),
        lambda: store(
            rejected_lines(lines), f"{options.reports}/rejected_lines"
        ).read(),
    )
    tallies, rejects = compute_stats_and_rejects(observations, stations)
    outputs, metrics, *_ = run_concurrently(
        spark,
        lambda: fan_out(
            to_typed_readings(observations), tallies, options.version_ms, options.box
        ),
        lambda: tallies.agg(
            *run_metric_aggregates(options.box), fingerprint().alias("fingerprint")
        )
        .first()
        .asDict(),
        lambda: write_rejected_rows(
            rejects, f"{options.reports}/rejected_rows", options.strict
        ),
        lambda: store(
            diagnose_unmatched_stations(tallies, bad_lines),
            f"{options.reports}/unknown_stations",
        ),
    )
    logger.info("metrics: %s", metrics)
    after_step("reports")

    publish_cells(cells, outputs.cells, options.version_ms, metrics["fingerprint"])
    after_step("cells")
    _, metrics["live_cells"] = run_concurrently(
        spark,
        lambda: publish_warehouse(
            warehouse, outputs.warehouse_rows, options.warehouse_name
        ),
        lambda: (
            count_live_cells(cells.read()).first().live_cells
            if options.count_cells
            else None
        ),
    )
    if options.warehouse_view:
        warehouse.point_view(options.warehouse_view)
    after_step("warehouse")

    counted = {
        "rejected_lines": bad_lines,
        "stations": stations,
        "warehouse_rows": warehouse.read(),
    }
    counts = {name: rows.agg(count("*")).scalar() for name, rows in counted.items()}
    summary = spark.range(0, 1, numPartitions=1).withColumns(
        counts | {name: lit(metrics[name]) for name in metrics}
    )
    return (
        Table(spark, f"{options.reports}/summary", RUN_SUMMARY_SCHEMA)
        .replace(summary)
        .read()
    )


def _read_inputs(
    spark: SparkSession, options: EtlOptions
) -> tuple[DataFrame, DataFrame]:
    for path in options.input_paths():
        if not folders.list_matching_names(spark, path):
            raise FileNotFoundError(f"there is no input at {path}")
    lines = read_lines(spark, options.catalog, options.line_separator)
    if options.observations_query:
        # A query may be costly or see its tables change, so it runs once and every output is fed from that result.
        return lines, materialize(query_observations(spark, options.observations_query))
    return lines, read_observations(spark, options.observations)
