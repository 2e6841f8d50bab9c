"""Tests for daily time series analyses, using hand-checkable inputs or synthetic data with known results."""

import math
import random
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.climate import areas, events, homogenization, maps, series, summaries
from skyledger.climate.months import pack_daily_series, explode_to_days
from skyledger.plans.dataset import Dataset
from skyledger.sources.scratch import materialize
from tests.awkward_data import write_edge_case_tables
from tests.support import (
    assert_same_table,
    make_date_range,
    create_df,
    create_station_months_df,
    observation,
    collect_sorted_rows,
    create_series_df,
)

START_DATE = date(2007, 1, 1)
FIVE_YEAR_DATES = make_date_range(START_DATE, 1826)


def make_january_date(day: int) -> date:
    return date(2007, 1, day)


def create_evenly_spaced_stations_df(spark, station_ids):
    return create_df(
        spark,
        schemas.STATION_SCHEMA,
        [
            (station_id, station_id, 10.0, 20 + index / 10)
            for index, station_id in enumerate(station_ids)
        ],
    )


def test_daily_series_selects_one_cleaned_row_per_day(spark):
    rows = [
        observation(mean=50.0, low=10.0, high=60.0),
        observation(mean=50.0, low=90.0, high=70.0),
        observation(mean=50.0, low=20.0, high=9999.9),
        observation(mean=40.0, low=30.0, high=99.0),
        observation(mean=9999.9),
    ]
    daily_df = series.build_daily_series(
        create_df(spark, schemas.OBSERVATION_SCHEMA, rows)
    )
    assert collect_sorted_rows(daily_df) == [
        ("000001", date(2010, 1, 1), 50.0, 10.0, 60.0, 4)
    ]


def test_fast_path_means_match_full_series(spark, tmp_path):
    dataset = Dataset(spark, str(write_edge_case_tables(tmp_path)))
    assert collect_sorted_rows(dataset.means()) == collect_sorted_rows(
        series.select_mean_temps(dataset.series())
    )


def test_station_months_and_daily_series_round_trip(spark, tmp_path):
    dataset = Dataset(spark, str(write_edge_case_tables(tmp_path)))
    daily_df = series.select_mean_temps(dataset.series())
    assert_same_table(
        series.select_mean_temps(explode_to_days(dataset.months())).toArrow(),
        daily_df.toArrow(),
    )
    assert collect_sorted_rows(pack_daily_series(daily_df)) == collect_sorted_rows(
        dataset.months()
    )


def test_normals_stddev_is_null_for_single_day_and_zero_for_constant_values(spark):
    normals_df = summaries.compute_normals(
        create_station_months_df(
            spark, START_DATE, single=[7], steady=[0.1] * 3, varied=[4, None, 1, 7]
        )
    )
    assert collect_sorted_rows(
        normals_df, "station_id", "days", "sd_temp", "p10", "p50", "p90"
    ) == [
        ("single", 1, None, 7, 7, 7),
        ("steady", 3, 0, 0.1, 0.1, 0.1),
        ("varied", 3, 3, 1, 4, 7),
    ]


def test_all_gaps_are_reported_and_only_short_gaps_are_filled(spark):
    daily_df = create_series_df(
        spark, START_DATE, a=[10, None, None, None, 30, None, None, None, None, 0]
    )
    assert collect_sorted_rows(series.find_reporting_gaps(daily_df)) == [
        ("a", make_january_date(2), make_january_date(4), 3),
        ("a", make_january_date(6), make_january_date(9), 4),
    ]
    filled_df = series.fill_short_gaps(daily_df).filter("filled")
    assert collect_sorted_rows(filled_df, "obs_date", "mean_temp") == [
        (make_january_date(2), 15),
        (make_january_date(3), 20),
        (make_january_date(4), 25),
    ]


def test_spikes_require_both_adjacent_days_and_gaps_reset_stuck_runs(spark):
    daily_df = create_series_df(
        spark,
        START_DATE,
        spike=[20.1, 45.1, 20.1, -5, 20.1, 60, None, 20],
        stuck=[1, 5, 5, 5, 5, 5, 2],
        interrupted=[5, 5, 5, None, 5, 5, 5],
    )
    flagged_rows = collect_sorted_rows(
        events.detect_sensor_faults(daily_df),
        "station_id",
        "obs_date",
        "flag",
        "run_days",
    )
    assert flagged_rows == [("spike", make_january_date(4), "spike", 1)] + [
        ("stuck", make_january_date(day), "stuck", 5) for day in range(2, 7)
    ]


def test_record_breaking_days_exclude_ties(spark):
    record_days_df = events.find_record_breaking_days(
        create_series_df(spark, START_DATE, a=[5, 9, 9, 10, 10, 4]), history_days=2
    )
    assert collect_sorted_rows(record_days_df) == [
        ("a", make_january_date(4), "high", 10, 9, make_january_date(2)),
        ("a", make_january_date(6), "low", 4, 5, make_january_date(1)),
    ]


def test_temperature_spell_spans_month_boundary(spark):
    spells_df = events.find_temperature_spells(
        create_station_months_df(
            spark, START_DATE, a=[0] * 29 + [7, 9, 9, 8] + [0] * 26
        )
    )
    assert collect_sorted_rows(spells_df) == [
        (
            "a",
            make_january_date(30),
            date(2007, 2, 2),
            "warm",
            4,
            9,
            make_january_date(31),
        )
    ]


def test_trend_is_robust_to_seasonality_and_outlier_month(spark):
    temps = [
        3 * day.month
        + 0.25 * day.year
        - 500
        + 40 * ((day.year, day.month) == (2011, 6))
        for day in FIVE_YEAR_DATES
    ]
    assert collect_sorted_rows(
        summaries.compute_trends(create_station_months_df(spark, START_DATE, a=temps))
    ) == [("a", 60, 120, pytest.approx(2.5))]


def test_new_warm_station_does_not_bias_blended_series(spark):
    station_months_df = create_station_months_df(
        spark, START_DATE, cold=[10] * 59, warm=[None] * 31 + [30] * 28
    )
    area_df = create_df(spark, schemas.AREA_SCHEMA, [(1, None, 10.0, 20.0, 1.0)])
    blended_df = areas.blend_area_months(
        station_months_df,
        create_evenly_spaced_stations_df(spark, ["cold", "warm"]),
        area_df,
    )
    (plain_before, blended_before), (plain_after, blended_after) = collect_sorted_rows(
        blended_df, "plain_temp", "blended_temp"
    )
    assert (plain_before, plain_after) == (10, 20)
    assert blended_after == pytest.approx(blended_before, abs=1e-3)


def test_interpolation_uses_farther_stations_only_when_nearer_readings_are_missing(
    spark,
):
    station_months_df = create_station_months_df(
        spark, START_DATE, near=[1] * 30 + [None], middle=[2] * 31, far=[3] * 32
    )
    area_df = create_df(spark, schemas.AREA_SCHEMA, [(1, None, 10.0, 20.0, None)])
    estimates_df = areas.interpolate_at_centers(
        station_months_df,
        create_evenly_spaced_stations_df(spark, ["near", "middle", "far"]),
        area_df,
        count=1,
    )
    assert [
        temp for _, temp in collect_sorted_rows(estimates_df, "obs_date", "temp")
    ] == pytest.approx([1] * 30 + [2, 3])


def test_map_interpolation_wraps_at_antimeridian_but_not_at_pole(spark):
    stations_df = create_df(spark, schemas.STATION_SCHEMA, [("a", "POLE", 90.0, 179.5)])
    grid_df = maps.interpolate_monthly_maps(
        create_station_months_df(spark, START_DATE, a=[4, 6]), stations_df, rings=9
    )
    offsets = [
        (south, east)
        for south in range(10)
        for east in range(-9, 10)
        if south + abs(east) <= 9
    ]
    expected = [
        (89 - south, (359 + east) % 360 - 180, 5, south + abs(east))
        for south, east in offsets
    ]
    assert collect_sorted_rows(
        grid_df, "grid_lat", "grid_lon", "temp", "fill_round"
    ) == sorted(expected)


def test_daily_rankings_are_exact_with_ties_and_sparse_days(spark):
    rng = random.Random(8)
    temps_by_station = {
        f"{station_number:02d}": [
            rng.randrange(12) for _ in range(1 + station_number % 40)
        ]
        for station_number in range(60)
    }
    ranked_df = maps.rank_daily_extremes(
        create_station_months_df(spark, START_DATE, **temps_by_station),
        create_evenly_spaced_stations_df(spark, temps_by_station),
    )

    expected = []
    for index, day in enumerate(make_date_range(START_DATE, 40)):
        for kind, sign in (("coldest", 1), ("hottest", -1)):
            ranking = sorted(
                (sign * temps[index], station_id)
                for station_id, temps in temps_by_station.items()
                if index < len(temps)
            )
            expected += [
                (day, kind, rank, station_id)
                for rank, (_, station_id) in enumerate(ranking[:3], 1)
            ]
    assert (
        collect_sorted_rows(ranked_df, "obs_date", "kind", "temp_rank", "station_id")
        == expected
    )


def test_station_changepoints_are_detected_and_corrected_but_regional_shift_is_ignored(
    spark,
):
    rng = random.Random(6)
    station_ids = list("abcdefg")
    injected_steps = {date(2008, 6, 1): 3.0, date(2010, 3, 1): -2.0}
    regional_temps = [
        20 * math.cos(day.toordinal() / 58.13) + rng.gauss(0, 6) + 5 * (day.year > 2008)
        for day in FIVE_YEAR_DATES
    ]
    temps_by_station = {
        station_id: [temp + offset + rng.gauss(0, 1.5) for temp in regional_temps]
        for offset, station_id in enumerate(station_ids)
    }
    shifts = [
        sum(step for step_date, step in injected_steps.items() if day >= step_date)
        for day in FIVE_YEAR_DATES
    ]
    temps_by_station["d"] = [
        temp + shift for temp, shift in zip(temps_by_station["d"], shifts)
    ]
    station_months_df = create_station_months_df(spark, START_DATE, **temps_by_station)

    changepoints_df = homogenization.detect_changepoints(
        station_months_df, create_evenly_spaced_stations_df(spark, station_ids)
    )
    expected_changepoints = [
        ("d", step_date, pytest.approx(step, abs=0.4))
        for step_date, step in injected_steps.items()
    ]
    assert (
        collect_sorted_rows(changepoints_df, "station_id", "step_date", "step")
        == expected_changepoints
    )

    adjusted_rows = collect_sorted_rows(
        homogenization.adjust_for_changepoints(station_months_df, changepoints_df),
        "station_id",
        "obs_date",
        "adjustment",
    )
    expected_adjustments = [
        shifts[-1] - shift if station_id == "d" else 0
        for station_id in station_ids
        for shift in shifts
    ]
    assert [adjustment for *_, adjustment in adjusted_rows] == pytest.approx(
        expected_adjustments, abs=0.4
    )


def test_homogenize_finds_all_changepoints_in_long_series_and_flags_untested_stations(
    spark,
):
    rng = random.Random(7)
    station_ids = list("abcdefg")
    days = make_date_range(date(1980, 1, 1), 10_958)
    step_dates = [
        date(1980 + month_offset // 12, month_offset % 12 + 1, 1)
        for month_offset in range(30, 360, 30)
    ]
    temps_by_station = {
        station_id: [rng.gauss(50, 1) for _ in days] for station_id in station_ids
    }
    temps_by_station["d"] = [
        temp + 3.0 * sum(day >= step_date for step_date in step_dates)
        for temp, day in zip(temps_by_station["d"], days)
    ]
    station_months_df = materialize(
        create_station_months_df(
            spark,
            days[0],
            **temps_by_station,
            short=[50] * 400,
            unlocated=temps_by_station["d"],
        )
    )
    stations_df = create_evenly_spaced_stations_df(spark, [*station_ids, "short"])

    grouped_by_segment = homogenization.homogenize(
        station_months_df, stations_df
    ).groupBy("station_id", "tested", "adjustment")
    segments = collect_sorted_rows(
        grouped_by_segment.agg(F.min("obs_date").alias("since")),
        "station_id",
        "since",
        "tested",
        "adjustment",
    )
    assert [station_id for station_id, _, tested, _ in segments if not tested] == [
        "short",
        "unlocated",
    ]
    detected_steps = [
        (current[:2], previous[3] - current[3])
        for previous, current in pairwise(segments)
        if previous[0] == current[0]
    ]
    assert len(step_dates) == 11 and detected_steps == [
        (("d", step_date), pytest.approx(3.0, abs=0.4)) for step_date in step_dates
    ]
