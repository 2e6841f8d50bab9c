"""Access to the input tables and the derived tables shared by most plans."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, monotonically_increasing_id, when

from skyledger import schemas
from skyledger.catalog.lookup import deduplicate_stations, with_place
from skyledger.catalog.parsing import parse_station_records
from skyledger.climate.months import build_station_months
from skyledger.climate.series import build_daily_means, build_daily_series
from skyledger.readings.enrichment import enrich_readings
from skyledger.readings.tallies import compute_station_stats
from skyledger.readings.validation import to_typed_readings
from skyledger.sources.inputs import read_lines, read_parquet, stream_parquet
from skyledger.sources.scratch import create_scratch_folder

# monotonically_increasing_id() starts each partition at a multiple of this value.
ROWS_PER_PARTITION_ID = 2**33

TABLES = {
    "station_lines": schemas.LINE_SCHEMA,
    "station_updates": schemas.STATION_UPDATE_SCHEMA,
    "observations": schemas.OBSERVATION_SCHEMA,
    "observation_feed": schemas.MESSAGE_SCHEMA,
    "export_lines": schemas.LINE_SCHEMA,
    "stored_cells": schemas.CELL_SCHEMA,
    "stored_temps": schemas.WAREHOUSE_ROW_SCHEMA,
    "key_scans": schemas.KEY_SCAN_SCHEMA,
    "target_areas": schemas.AREA_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Reader for ``TABLES``, each stored as a ``<name>.parquet`` file or directory in ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name), TABLES[name])

    def stream(self, name: str) -> DataFrame:
        return stream_parquet(self.spark, self.path(name), TABLES[name])

    def text_files(self, name: str) -> tuple[str, str | None]:
        """Export a table of lines as text files for the ingestion jobs.

        Returns the output path and a custom line separator, which is None unless a record contains a line break.
        """
        lines = self.table(name)
        path = f"{create_scratch_folder(self.spark)}/{name}"
        separator = (
            None
            if lines.filter(col("line").rlike(r"[\r\n]")).isEmpty()
            else f"<{uuid.uuid4()}>\n"
        )
        # Readers strip a leading byte order mark (BOM), so prepend one to each file to keep its first line intact.
        is_first_row = monotonically_increasing_id() % ROWS_PER_PARTITION_ID == 0
        lines_with_bom = lines.select(
            concat(when(is_first_row, "\ufeff").otherwise(""), "line")
        )
        lines_with_bom.write.option("maxRecordsPerFile", 0).text(
            path, lineSep=separator
        )
        return path, separator

    def text_lines(self, name: str) -> DataFrame:
        return read_lines(self.spark, *self.text_files(name))

    def stations(self) -> DataFrame:
        return deduplicate_stations(parse_station_records(self.table("station_lines")))

    def readings(self) -> DataFrame:
        return to_typed_readings(self.table("observations"))

    def located(self) -> DataFrame:
        """Return the readings that match a station, enriched with its columns and ``place``."""
        return enrich_readings(self.readings(), with_place(self.stations()))

    def tallies(self) -> DataFrame:
        return compute_station_stats(self.table("observations"), self.stations())

    def series(self) -> DataFrame:
        return build_daily_series(self.table("observations"))

    def means(self) -> DataFrame:
        return build_daily_means(self.table("observations"))

    def months(self) -> DataFrame:
        return build_station_months(self.table("observations"))
