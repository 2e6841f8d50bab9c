"""Helpers for building test data and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.climate.months import pack_daily_series
from skyledger.plans.dataset import TABLES

SERIES_SCHEMA = schemas.build_schema(
    station_id=schemas.STRING, obs_date=schemas.DATE, mean_temp=schemas.DOUBLE
)


def round_to_float32(value: float) -> float:
    return float(np.float32(value))


def create_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return create_df(spark, schemas.LINE_SCHEMA, [(line,) for line in lines])


def write_parquet(path: Path, schema: StructType, rows: Iterable[tuple]) -> str:
    pq.write_table(create_arrow_table(schema, rows), path)
    return str(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write record count of each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    record_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield record_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    record_counts += [
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def make_catalog_line(
    station_id,
    name="HILL",
    lat="+10.000",
    lon="+020.000",
    wban="99999",
    opened="",
    closed="",
) -> str:
    fields = [station_id, wban, name, "XX", "", "", lat, lon, "+0012.5", opened, closed]
    return ",".join(f'"{field}"' for field in fields)


def observation(
    station=1, year=2010, month=1, day=1, mean=50.0, low=None, high=None, wban=99999
) -> tuple:
    return wban, station, year, month, day, mean, low, high


def make_date_range(start: date, num_days: int) -> list[date]:
    return [start + timedelta(offset) for offset in range(num_days)]


def create_series_df(
    spark: SparkSession, start: date, **temps_by_station: list[float | None]
) -> DataFrame:
    """Create a daily temperature series for each station passed by keyword. None marks a missing day."""
    rows = [
        (station, day, float(temp))
        for station, temps in temps_by_station.items()
        for day, temp in zip(make_date_range(start, len(temps)), temps)
        if temp is not None
    ]
    return create_df(spark, SERIES_SCHEMA, rows)


def create_station_months_df(
    spark: SparkSession, start: date, **temps_by_station: list[float | None]
) -> DataFrame:
    """Pack the output of ``create_series_df`` into one row per station and month."""
    return pack_daily_series(create_series_df(spark, start, **temps_by_station))


def great_circle_distance_m(
    point_a: tuple[float, float], point_b: tuple[float, float]
) -> int:
    """Return the distance in meters using the angle between unit vectors, independently of the library's formula."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    start = to_unit_vector(*point_a)
    end = to_unit_vector(*point_b)
    return round(
        2
        * 6_371_000
        * math.atan2(
            math.dist(start, end), math.dist(start, [-component for component in end])
        )
    )


def run_sql(data_dir: Path, query: str, tables: Iterable[str] = TABLES) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_float64(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                index
                for index, value in enumerate(actual_col)
                if value != expected_col[index]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    return pa.table(columns, names=table.column_names).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
