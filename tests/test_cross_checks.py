"""Validate every plan against its DuckDB SQL on the sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.operators import joins
from skyledger.plans import (
    catalog_sql,
    cells_sql,
    climate_sql,
    loads_sql,
    readings_sql,
    streams_sql,
)
from skyledger.plans.index import all_plans
from tests.awkward_data import write_edge_case_tables, write_empty_tables
from tests.support import assert_same_table, run_sql

PLANS = all_plans()
SQL = {
    name: getattr(module, name.upper())
    for module in (
        catalog_sql,
        cells_sql,
        climate_sql,
        loads_sql,
        readings_sql,
        streams_sql,
    )
    for name in PLANS
    if hasattr(module, name.upper())
}
# Unique key columns for each plan that has no reference SQL.
KEY_COLUMNS = {
    "preview_observations": [],
    "approx_distinct_counts": ["period"],
    "approx_temp_quantiles": ["band", "month"],
    "station_steps": ["station_id", "step_date"],
    "homogenize_station_series": ["station_id", "obs_date"],
    "climate_zones": ["station_id"],
    "seasonal_cycle_fit": ["station_id"],
    "forecast_next_day": ["station_id", "obs_date"],
    "estimate_temp_from_location": ["station_id", "month"],
    "impute_min_max": ["station_id", "obs_date"],
    "leading_anomaly_patterns": ["mode", "grid_lat", "grid_lon"],
    "locate_unknown_stations": ["station_id"],
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, data_root, tmp_path_factory):
    """Yield the input directory and a future holding the result of each selected plan.

    Query planning dominates the runtime on small tables, so plans run concurrently. The edge-case tables also use
    a session time zone far from UTC and the join strategies that large inputs would get.
    """
    session = spark.newSession()
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        if request.param == "sample":
            data_dir = data_root / "sf0.01"
        elif request.param == "empty":
            data_dir = write_empty_tables(tmp_path_factory.mktemp("empty"))
        else:
            data_dir = write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
            session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
            patch.setattr(joins, "ROWS_PER_LANE", 50)

        def run_plan(plan):
            return plan(session, str(data_dir)).toArrow()

        yield data_dir, {
            name: pool.submit(run_plan, plan)
            for name, plan in PLANS.items()
            if name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
def test_plan_matches_reference_sql(outcomes, name):
    data_dir, futures = outcomes
    assert_same_table(futures[name].result(), run_sql(data_dir, SQL[name]))


@pytest.mark.parametrize("name", [name for name in PLANS if name not in SQL])
def test_plan_without_sql_has_unique_keys_and_only_source_stations_and_readings(
    outcomes, name
):
    data_dir, futures = outcomes
    result = futures[name].result()
    series = run_sql(data_dir, climate_sql.DAILY_SERIES)

    def get_distinct_rows(table, columns):
        return set(zip(*table.select(columns).to_pydict().values()))

    if key_columns := KEY_COLUMNS[name]:
        assert (
            len(
                [
                    key
                    for key in get_distinct_rows(result, key_columns)
                    if None not in key
                ]
            )
            == result.num_rows
        )
        shared_columns = [
            column
            for column in ("station_id", "obs_date", "mean_temp")
            if column in result.column_names
        ]
        assert get_distinct_rows(result, shared_columns) <= get_distinct_rows(
            series, shared_columns
        )
    else:
        assert (
            result.num_rows
            == run_sql(
                data_dir, "SELECT 1 FROM observations WHERE year = 2010 LIMIT 1000"
            ).num_rows
        )
