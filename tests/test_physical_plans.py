"""Test the physical plan properties that determine job cost on a large cluster."""

import re

import pytest

from skyledger.cells import scans
from skyledger.cells.versions import deduplicate_versions
from skyledger.plans import cells, climate, readings
from skyledger.plans.dataset import Dataset
from tests.support import get_physical_plan


@pytest.fixture
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


def operators(df) -> list[str]:
    """Return the physical operator names, ordered from the scans upward."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_small_lookup_is_broadcast_without_shuffling_readings(spark, folder):
    operator_names = operators(readings.enrich_observations(spark, folder))
    assert "BroadcastHashJoin" in operator_names
    assert "Exchange" not in operator_names


def test_lookup_above_threshold_is_not_broadcast(spark, folder, without_broadcast):
    assert "SortMergeJoin" in operators(readings.enrich_observations(spark, folder))


def test_unused_columns_are_pruned(spark, folder):
    plan = get_physical_plan(readings.region_temp_extremes(spark, folder))
    assert (
        "ReadSchema: struct<station_number:bigint,year:bigint,month:bigint,day:bigint,mean_temp:double>"
        in plan
    )


def test_year_and_key_prefix_filters_are_pushed_down(spark, folder):
    assert "EqualTo(year,2010)" in get_physical_plan(
        readings.preview_observations(spark, folder)
    )
    scan_df = scans.compute_extremes_by_place(
        Dataset(spark, folder).table("stored_cells"), "+040."
    )
    assert "StringStartsWith(row_key,+040.)" in get_physical_plan(scan_df)


def test_unrequested_prefixes_are_filtered_even_without_broadcast(
    spark, folder, without_broadcast, monkeypatch
):
    monkeypatch.setattr(scans, "materialize", lambda df: df)
    plan = get_physical_plan(cells.batch_prefix_scans(spark, folder))
    assert "SortMergeJoin LeftSemi" in plan and re.search(
        r"explode\(concat\(.*asked", plan
    )


def cell_versions(spark, folder):
    return deduplicate_versions(Dataset(spark, folder).table("stored_cells"))


@pytest.mark.parametrize(
    "plan", [cells.latest_cells, cell_versions, climate.daily_series]
)
def test_partial_aggregation_precedes_first_shuffle(spark, folder, plan):
    operator_names = operators(plan(spark, folder))
    assert operator_names[operator_names.index("Exchange") - 1].endswith("Aggregate")


@pytest.mark.parametrize(
    "plan",
    [
        climate.daily_anomalies,
        climate.temperature_spells,
        climate.record_temperatures,
        climate.station_trends,
    ],
)
def test_per_station_analyses_do_not_shuffle_after_exploding_months(
    spark, folder, plan
):
    operator_names = operators(plan(spark, folder))
    assert "Exchange" not in operator_names[operator_names.index("Generate") :]


def test_rankings_apply_window_group_limit_before_shuffle(spark, folder):
    operator_names = operators(climate.daily_hottest_coldest(spark, folder))
    assert operator_names[operator_names.index("WindowGroupLimit") + 1] == "Exchange"
