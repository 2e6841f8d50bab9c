"""Test the predefined queries against hand-computed results on small synthetic tables."""

import math
from datetime import UTC, date, datetime

import pytest
from pytest import approx

from skyledger.cells.layout import NAME_CELL, TEMP_CELL
from skyledger.plans.dataset import TABLES
from skyledger.plans.index import all_plans
from skyledger.plans.loads import LOAD_VERSION_MS, SNAPSHOT_CUTOFF_MS
from tests.support import (
    make_catalog_line,
    make_date_range,
    observation,
    collect_sorted_rows,
    write_parquet,
)

HILL = "+040.5000|-074.0000"
DALE = "-000.5000|+000.5000"
CATALOG = [
    (make_catalog_line("000001", "HILL", "40.5", "-74"),),
    (make_catalog_line("000002", "DALE", "-0.5", "0.5"),),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that collects sorted rows. Tables default to empty, except station_lines (CATALOG)."""

    def run_query(name: str, *columns: str, **tables: list[tuple]) -> list[tuple]:
        for table, schema in TABLES.items():
            write_parquet(
                tmp_path / f"{table}.parquet",
                schema,
                {"station_lines": CATALOG, **tables}.get(table, []),
            )
        return collect_sorted_rows(all_plans()[name](spark, str(tmp_path)), *columns)

    return run_query


def make_january_date(day: int) -> date:
    return date(2010, 1, day)


def make_observation_on(day: date, station: int, mean: float) -> tuple:
    return observation(station, day.year, day.month, day.day, mean)


def make_record_cells(
    location_key: str, day: int, temp: float, name: str = "HILL", month: int = 1
) -> list[tuple]:
    row_key = f"{location_key}|2010-{month:02d}-{day:02d}"
    return [
        (row_key, *NAME_CELL, 1, name.encode()),
        (row_key, *TEMP_CELL, 1, str(temp).encode()),
    ]


def make_message(message_id: int, sent_day: int, **observation_fields) -> tuple:
    return (
        message_id,
        datetime(2010, 1, sent_day, 23, 59, tzinfo=UTC),
        *observation(**observation_fields),
    )


def test_station_id_conflicts(run):
    extra_stations = [
        ("000001", "HILL", "40.5", "-74"),
        ("000001", "PEAK", "42.5", "-74"),
        ("000003", "A", "91", "0"),
    ]
    extra_stations += [("000003", "A", "1", "0"), ("000002", "DALE", "-0.50", "+0.5")]
    assert run(
        "station_id_conflicts",
        station_lines=CATALOG
        + [(make_catalog_line(*fields),) for fields in extra_stations],
    ) == [
        ("000001", 3, 2, 2, "PEAK", 222_390, True),
        ("000003", 2, 1, 2, "A", None, False),
    ]


def test_merge_station_updates_reports_change_type(run):
    lines = [
        CATALOG[0][0],
        make_catalog_line("000002", "DALE", "-0.5", "0.75"),
        make_catalog_line("000003"),
        "cut",
    ]
    updates = [
        (update_id, datetime(2012, 1, 1, tzinfo=UTC), line)
        for update_id, line in enumerate(lines)
    ]
    tables = {
        "station_lines": [*CATALOG, (make_catalog_line("000004"),)],
        "station_updates": updates,
    }
    assert run(
        "merge_station_updates", "station_id", "update_id", "change", **tables
    ) == [
        ("000001", 0, "unchanged"),
        ("000002", 1, "updated"),
        ("000003", 2, "inserted"),
        ("000004", None, "unchanged"),
    ]


def test_scan_text_lines_preserves_leading_bom_in_any_row_order(run):
    lines = [("\ufeff" + CATALOG[0][0],), CATALOG[1], ("",)]
    for ordered_lines in (lines, lines[::-1]):
        assert run("scan_text_lines", station_lines=ordered_lines) == sorted(lines)


def test_observation_quality_report(run):
    rows = [
        observation(),
        observation(),
        observation(9),
        observation(month=2, day=30),
        observation(mean=9999.9),
    ]
    rows += [observation(low=60.0, high=40.0), observation(low=9999.9, high=40.0)]
    rows += [observation(year=None, mean=math.nan)] * 2
    assert run("observation_quality_report", observations=rows) == [
        ("2010", 7, 0, 1, 1, 1, 1, 1),
        ("unknown", 2, 2, 0, 2, 2, 0, 1),
    ]


def test_area_temp_extremes(run):
    rows = [
        observation(1, mean=10.0),
        observation(1, mean=10.0),
        observation(2, mean=30.0),
        observation(9, mean=99.0),
    ]
    areas = [
        (1, None, 0.0, 0.0, 80.0),
        (2, None, 0.0, 0.0, 0.75),
        (3, None, 0.0, 0.0, 0.5),
        (4, None, None, 0.0, 80.0),
    ]
    assert run("area_temp_extremes", observations=rows, target_areas=areas) == [
        (1, 2, 3, 10.0, 30.0),
        (2, 1, 1, 30.0, 30.0),
        (3, 0, 0, None, None),
        (4, 0, 0, None, None),
    ]


def test_filter_within_tolerance_ignores_longitude_and_excludes_boundaries(run):
    latitudes = ["39.753876", "39.7539", "41.7538", "41.753876", "-40.75"]
    lines = [
        (make_catalog_line(f"{station_id:06d}", lat=lat, lon="120"),)
        for station_id, lat in enumerate(latitudes)
    ]
    rows = list(map(observation, range(5)))
    actual = run(
        "filter_within_tolerance", "station_id", station_lines=lines, observations=rows
    )
    assert actual == [("000001",), ("000002",)]


def test_fan_out_counts_each_observation_once_and_preserves_duplicates(run):
    rows = [
        observation(1, mean=20.1),
        observation(1, mean=20.1),
        observation(2, mean=90.0),
        observation(9),
    ]
    columns = ("output", "ts_ms", "value_text", "meanTemp", "metric", "metric_value")
    assert [
        tuple(filter(None, row)) for row in run("fan_out", *columns, observations=rows)
    ] == [
        *[
            ("cells", LOAD_VERSION_MS, text)
            for text in ("20.1", "20.1", "90.0", "DALE", "HILL", "HILL")
        ],
        ("metrics", "max_temp", approx(20.1)),
        ("metrics", "min_temp", approx(20.1)),
        ("metrics", "unmatched_rows", 1),
        *[("warehouse", temp) for temp in (20.1, 20.1, 90.0)],
    ]
    assert run("fan_out", "metric_value", observations=rows[-1:]) == [
        (None,),
        (None,),
        (1,),
    ]


def test_batch_prefix_scans(run):
    cells = (
        make_record_cells(HILL, 1, 10.0)
        + make_record_cells(HILL, 12, 30.0)
        + make_record_cells(DALE, 1, 50.0)
    )
    prefixes = [
        "",
        "+040.",
        HILL,
        f"{HILL}|2010-01-1",
        f"{HILL}|2010-01-2",
        "+04_",
        None,
        f"{DALE}|2010-01-01",
        "",
    ]
    first_key = f"{HILL}|2010-01-01"
    second_key = f"{HILL}|2010-01-12"
    third_key = f"{DALE}|2010-01-01"
    full_scan = (3, 2, first_key, third_key, 10, 50)
    hill_scan = (2, 1, first_key, second_key, 10, 30)
    empty_scan = (0, 0, *[None] * 4)
    expected = [
        full_scan,
        hill_scan,
        hill_scan,
        (1, 1, second_key, second_key, 30, 30),
        *[empty_scan] * 3,
        (1, 1, third_key, third_key, 50, 50),
    ]
    actual = run(
        "batch_prefix_scans", stored_cells=cells, key_scans=list(enumerate(prefixes))
    )
    assert [row[1:] for row in actual] == [*expected, full_scan]


def test_area_months_from_cells(run):
    cells = (
        make_record_cells(HILL, 1, 10.0)
        + make_record_cells(HILL, 2, 20.0)
        + make_record_cells(DALE, 1, 60.0)
        + make_record_cells(DALE, 1, 5.0, month=2)
    )
    areas = [
        (1, None, 0.0, 0.0, 80.0),
        (2, None, 40.0, -74.0, 1.0),
        (3, None, 0.0, 0.0, 0.5),
    ]
    assert run("area_months_from_cells", stored_cells=cells, target_areas=areas) == [
        (1, 2010, 1, 3, 2, 30, 10, 60),
        (1, 2010, 2, 1, 1, 5, 5, 5),
        (2, 2010, 1, 2, 1, 15, 10, 20),
    ]


def test_approx_hot_places(run):
    cells = (
        make_record_cells(HILL, 1, 1.0) * 493
        + make_record_cells(DALE, 1, 1.0) * 5
        + make_record_cells("+000.0000|+000.0000", 1, 1.0) * 2
    )
    assert run("approx_hot_places", stored_cells=cells) == [(HILL, 986), (DALE, 10)]


def test_reconcile_sinks_reports_each_mismatch_status(run):
    cells = [
        cell for day in (1, 2, 4, 5) for cell in make_record_cells(HILL, day, 10.0)
    ]
    daily_temps = [(1, 10.0), (3, 10.0), (4, 11.0), (4, None), (5, 10.0), (5, 12.0)]
    warehouse_rows = [("HILL", 2010, 1, *daily_temp) for daily_temp in daily_temps]
    assert [
        row[3:]
        for row in run(
            "reconcile_sinks", stored_cells=cells, stored_temps=warehouse_rows
        )
    ] == [
        (2, 1, 0, "only_cells"),
        (3, 0, 1, "only_warehouse"),
        (4, 1, 2, "value_differs"),
        (5, 1, 2, "count_differs"),
    ]


def test_cells_as_of_flags_superseded_versions(run):
    writes = [
        ("a", -1, b"old"),
        ("a", 0, b"at"),
        ("b", -1, b"same"),
        ("b", 1, b"same"),
        ("c", 1, b"later"),
    ]
    cells = [
        (key, *TEMP_CELL, SNAPSHOT_CUTOFF_MS + offset_ms, value)
        for key, offset_ms, value in writes
    ]
    actual = run(
        "cells_as_of", "row_key", "value_text", "superseded", stored_cells=cells
    )
    assert actual == [("a", "at", False), ("b", "same", True)]


def test_station_coverage(run):
    rows = [
        observation(day=1),
        observation(day=1),
        observation(day=4),
        observation(day=9, mean=9999.9),
        observation(9),
    ]
    assert run("station_coverage", observations=rows) == [
        ("000001", "HILL", 2, make_january_date(1), make_january_date(4), 0.5),
        ("000002", "DALE", 0, None, None, None),
        ("000009", None, 1, make_january_date(1), make_january_date(1), 1.0),
    ]


def test_station_monthly_summary(run):
    rows = [
        observation(day=1, mean=40.0, low=32.0),
        observation(day=2, mean=70.0, low=33.0),
    ]
    rows.append(observation(day=3, mean=55.0))
    assert run("station_monthly_summary", observations=rows) == [
        ("000001", 2010, 1, 3, 55, 32, None, 1, 35, 5)
    ]


def test_daily_anomalies_use_calendar_month_baseline_across_years(run):
    rows = [
        observation(mean=10.0),
        observation(day=2, mean=20.0),
        observation(year=2011, mean=30.0),
    ]
    rows.append(observation(month=2))
    actual = run(
        "daily_anomalies", "mean_temp", "anomaly", "z_score", observations=rows
    )
    assert actual == [
        (10, -10, approx(-1)),
        (20, 0, 0),
        (30, 10, approx(1)),
        (50, 0, None),
    ]


def test_neighbour_check_uses_median_of_stations_within_radius(run):
    # An increase of r over two days gives anomalies of -r/2 and r/2. The last station is outside the search radius.
    longitudes = [0, 0.1, 0.2, 0.3, 0.4, 9]
    temp_increases = [40.0, 2.0, 4.0, 6.0, 10.0, 90.0]
    lines = [
        (make_catalog_line(f"{station_id:06d}", lat="0", lon=str(lon)),)
        for station_id, lon in enumerate(longitudes)
    ]
    rows = [
        make_observation_on(make_january_date(day), station_id, (day - 1) * increase)
        for station_id, increase in enumerate(temp_increases)
        for day in (1, 2)
    ]
    assert run("neighbour_check", station_lines=lines, observations=rows) == [
        ("000000", make_january_date(1), 0, 4, -17.5),
        ("000000", make_january_date(2), 40, 4, 17.5),
    ]


def test_neighbour_correlation(run):
    lines = [
        (make_catalog_line(f"{station_id:06d}", lat="0", lon=str(lon)),)
        for station_id, lon in enumerate((0, 1, 3, 4))
    ]
    days = make_date_range(make_january_date(1), 365)
    rows = [
        make_observation_on(day, station_id, slope * day.day)
        for station_id, slope in enumerate((1.0, -2.0, 0.0))
        for day in days
    ]
    actual = run(
        "neighbour_correlation",
        station_lines=lines,
        observations=rows + [make_observation_on(day, 3, 1.0) for day in days[1:]],
    )
    assert actual[:3] == [
        ("000000", "000001", 111_195, 365, approx(-1)),
        ("000000", "000002", 333_585, 365, None),
        ("000001", "000000", 111_195, 365, approx(-1)),
    ]
    assert len(actual) == 6


def test_region_daily_temps(run):
    lines = [*CATALOG, (make_catalog_line("000003", lat="41", lon="-74"),)]
    rows = [
        make_observation_on(make_january_date(1), 1, 10.0),
        make_observation_on(make_january_date(1), 3, 30.0),
        make_observation_on(make_january_date(1), 2, 99.0),
        make_observation_on(make_january_date(3), 1, 50.0),
    ]
    actual = run(
        "region_daily_temps",
        station_lines=lines,
        observations=[*rows, make_observation_on(make_january_date(31), 1, 70.0)],
    )
    assert len(actual) == 31
    assert [actual[index] for index in (0, 1, 29, 30)] == [
        (make_january_date(1), 2, 20, 10, 30, 20),
        (make_january_date(2), 0, None, None, None, 20),
        (make_january_date(30), 0, None, None, None, 35),
        (make_january_date(31), 1, 70, 70, 70, 60),
    ]


def test_grid_time_rollup(run):
    rows = [
        observation(1, mean=10.0),
        observation(2, mean=20.0),
        observation(2, month=2, mean=60.0),
    ]
    actual = run("grid_time_rollup", observations=rows)
    assert len(actual) == 18
    assert [row for row in actual if row[3] == "2010"] == [
        (1, -1, 0, "2010", 1, 2, 40, 20, 60),
        (1, 40, -74, "2010", 1, 1, 10, 10, 10),
        (10, -10, 0, "2010", 1, 2, 40, 20, 60),
        (10, 40, -80, "2010", 1, 1, 10, 10, 10),
        (360, -90, -180, "2010", 2, 3, 30, 10, 60),
    ]


def test_global_anomaly_index_weights_cells_by_area(run):
    rows = [observation(1, 2010 + n, mean=10.0 * n) for n in range(3)] + [
        observation(2, 2010 + n) for n in range(3)
    ]
    north_weight = math.cos(math.radians(42.5))
    south_weight = math.cos(math.radians(-2.5))
    actual = run(
        "global_anomaly_index",
        observations=[*rows, observation(month=2), observation(year=2011, month=2)],
    )
    assert actual == [
        (
            2010 + n,
            1,
            2,
            2,
            approx(10 * (n - 1) * north_weight / (north_weight + south_weight)),
        )
        for n in range(3)
    ]


def test_located_series_keeps_boundary_coordinates(run):
    lines = [
        *CATALOG,
        (make_catalog_line("000003", lat="90", lon="180"),),
        (make_catalog_line("000004", lat="90.5"),),
    ]
    tables = {
        "station_lines": lines,
        "observations": list(map(observation, (2, 2, 3, 4, 5))),
    }
    actual = run("located_series", "station_id", "grid_lat", "grid_lon", **tables)
    assert actual == [("000002", -1, 0), ("000003", 89, -180)]


def test_heat_events_merge_across_antimeridian_but_not_poles_or_date_gaps(run):
    # Each station reads 20 on its hot days and 0 on an equal number of other days, so a hot day's anomaly is exactly 10.
    hot_days_by_location = {
        ("89.5", "179.5"): [1, 4],
        ("88.5", "-179.5"): [2],
        ("-89.5", "179.5"): [2],
    }
    lines = [
        (make_catalog_line(f"{station_id:06d}", lat=lat, lon=lon),)
        for station_id, (lat, lon) in enumerate(hot_days_by_location)
    ]
    rows = [
        make_observation_on(make_january_date(day + offset_days), station_id, mean)
        for station_id, hot_days in enumerate(hot_days_by_location.values())
        for day in hot_days
        for offset_days, mean in ((0, 20.0), (10, 0.0))
    ]
    assert run("track_heat_events", station_lines=lines, observations=rows) == [
        (make_january_date(1), 89, 179, make_january_date(2), 2, 2, 10),
        (make_january_date(2), -90, 179, make_january_date(2), 1, 1, 10),
        (make_january_date(4), 89, 179, make_january_date(4), 1, 1, 10),
    ]


def test_stream_current_conditions(run):
    feed = [
        make_message(1, 5, day=5, mean=1.0),
        make_message(2, 5, day=5, mean=2.0),
        make_message(3, 9, day=4),
        make_message(4, 5, day=6),
    ]
    actual = run(
        "stream_current_conditions",
        "name",
        "mean_temp",
        observation_feed=[*feed, make_message(5, 1, station=9)],
    )
    assert actual == [(None, 50.0), ("HILL", 2.0)]


def test_stream_grid_daily_temps_recomputes_extremes_after_correction(run):
    feed = [
        make_message(1, 1, mean=99.0),
        make_message(2, 2, mean=10.0, wban=None),
        make_message(3, 1, mean=20.0, wban=7),
    ]
    actual = run(
        "stream_grid_daily_temps",
        observation_feed=[*feed, *feed, make_message(4, 1, station=9)],
    )
    assert actual == [(make_january_date(1), 40, -74, 2, 15, 10, 20)]


def test_stream_record_alerts_require_sixty_days_of_history_and_ignore_ties(run):
    days = [date(year, 1, day) for year in (2008, 2009) for day in range(1, 31)]
    history = [make_observation_on(day, 1, day.day) for day in days] + [
        make_observation_on(day, 2, day.day) for day in days[1:]
    ]
    feed = [
        make_message(1, 1, mean=30.0),
        make_message(2, 1, mean=30.5),
        make_message(3, 1, mean=0.5),
        make_message(4, 1, station=2),
    ]
    tables = {"observations": history, "observation_feed": feed * 2}
    actual = run("stream_record_alerts", "message_id", "kind", "record_temp", **tables)
    assert actual == [(2, "high", 30.0), (3, "low", 1.0)]


def test_stream_route_late_messages(run):
    feed = [make_message(day, 5, day=day) for day in (1, 2, 5, 6, 32)]
    assert run(
        "stream_route_late_messages",
        "message_id",
        "route",
        "delay_days",
        observation_feed=feed * 2,
    ) == [
        (1, "late", 4),
        (2, "on_time", 3),
        (5, "on_time", 0),
        (6, "future", -1),
        (32, "invalid", None),
    ]
