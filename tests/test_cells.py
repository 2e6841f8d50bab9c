"""Tests for reading the cell table. The malformed keys and values are synthetic."""

import random
from collections import Counter

from skyledger import schemas
from skyledger.catalog.lookup import with_place
from skyledger.cells import audit, layout, repair, scans, sizing, versions
from tests.support import create_df, collect_sorted_rows

LOCATION_KEY = "+040.5000|-074.0000"
ROW_KEY = f"{LOCATION_KEY}|2010-01-02"


def make_temp_cell(version: int, value: bytes, row_key: str = ROW_KEY) -> tuple:
    return row_key, *layout.TEMP_CELL, version, value


def name(version: int, value: bytes, row_key: str = ROW_KEY) -> tuple:
    return row_key, *layout.NAME_CELL, version, value


def test_reading_round_trips_through_cells(spark):
    enriched_df = with_place(
        create_df(
            spark,
            schemas.ENRICHED_READING_SCHEMA,
            [("000001", 2010, 1, 2, 20.1, "Zoë", 40.5, -74.0)],
        )
    )
    cells_df = layout.to_cells(layout.with_row_key(enriched_df), 7)
    assert collect_sorted_rows(cells_df) == [
        name(7, "Zoë".encode()),
        make_temp_cell(7, b"20.1"),
    ]
    assert collect_sorted_rows(layout.to_records(cells_df)) == [
        (ROW_KEY, LOCATION_KEY, 40.5, -74.0, 2010, 1, 2, "Zoë", 20.1, 7)
    ]


def test_live_cells_keep_latest_version_and_break_ties_by_greatest_unsigned_bytes(
    spark,
):
    cells = [
        make_temp_cell(1, b"9"),
        make_temp_cell(2, b"50"),
        make_temp_cell(2, b"50.0"),
        make_temp_cell(1, b"9"),
        name(1, b"\x7f"),
        name(1, b"\xff"),
    ]
    live_df = versions.decode_cell_values(
        versions.live_cells(create_df(spark, schemas.CELL_SCHEMA, cells))
    )
    assert collect_sorted_rows(live_df, "ts_ms", "value_text") == [
        (1, None),
        (2, "50.0"),
    ]


def test_value_changes_are_detected_across_large_timestamp_gaps(spark):
    cells = [
        make_temp_cell(1, b"50"),
        make_temp_cell(2, b"50"),
        make_temp_cell(3, b"50.0"),
        make_temp_cell(10**12, b"50"),
    ]
    changes_df = versions.find_value_changes(
        create_df(spark, schemas.CELL_SCHEMA, cells)
    )
    assert collect_sorted_rows(changes_df, "previous_ts_ms", "ts_ms", "new_text") == [
        (2, 3, "50.0"),
        (3, 10**12, "50"),
    ]


def test_scan_matches_literal_prefix_and_ignores_superseded_versions(spark):
    cells = [
        make_temp_cell(1, b"99"),
        make_temp_cell(2, b"NaN"),
        make_temp_cell(1, b"5", f"{LOCATION_KEY}|2010-01-03"),
        make_temp_cell(1, b"7", "+0400" + ROW_KEY[5:]),
    ]
    assert collect_sorted_rows(
        scans.compute_extremes_by_place(
            create_df(spark, schemas.CELL_SCHEMA, cells), "+040."
        )
    ) == [(LOCATION_KEY, 1, 1, 5.0, 5.0)]


def test_audit_reports_all_problems_per_row_key(spark):
    malformed_key = f"{LOCATION_KEY}|2010-2010-02"
    cells = [
        name(1, b""),
        make_temp_cell(1, b"5"),
        make_temp_cell(3, b"41,5", malformed_key),
        (malformed_key, "weather", "remark", 4, b""),
    ]
    expected_problems = ["bad_temp", "missing_name", "unknown_column", "year_as_month"]
    assert collect_sorted_rows(
        audit.key_problems(create_df(spark, schemas.CELL_SCHEMA, cells))
    ) == [(malformed_key, problem, 4) for problem in expected_problems]


def test_unknown_columns_are_not_merged_with_name_or_temp_cells(spark):
    cells = [
        make_temp_cell(1, b"5"),
        (ROW_KEY, "location", "mean_temp", 2, b"6"),
        (ROW_KEY, "", "", 3, b"7"),
        name(4, b"HILL", "lone"),
    ]
    cells_df = create_df(spark, schemas.CELL_SCHEMA, cells * 2)
    assert collect_sorted_rows(versions.live_cells(cells_df)) == sorted(cells)
    assert collect_sorted_rows(versions.count_live_cells(cells_df)) == [(4,)]


def test_only_unambiguous_decimal_commas_are_repaired(spark):
    decimal_comma_key = ROW_KEY.replace(".", ",")
    unrecoverable_key = f"{LOCATION_KEY}|2010-2010-02"
    cases = {
        make_temp_cell(1, b"41,5", decimal_comma_key): (
            *make_temp_cell(1, b"41.5"),
            None,
        ),
        make_temp_cell(2, b"1,234"): (*make_temp_cell(2, b"1,234"), None),
        make_temp_cell(3, b"\xff,5"): (*make_temp_cell(3, b"\xff,5"), None),
        name(4, b"12,5", decimal_comma_key): (*name(4, b"12,5"), None),
        make_temp_cell(5, b"41,5", unrecoverable_key): (
            *make_temp_cell(5, b"41,5", unrecoverable_key),
            "year_as_month",
        ),
        make_temp_cell(6, b"1", "a,b"): (*make_temp_cell(6, b"1", "a,b"), "bad_key"),
    }
    assert collect_sorted_rows(
        repair.repair_and_validate_cells(create_df(spark, schemas.CELL_SCHEMA, cases))
    ) == sorted(cases.values())


def test_load_overwrites_older_versions_and_is_shadowed_by_newer_versions(spark):
    unchanged_key = f"{LOCATION_KEY}|2010-01-03"
    new_key = f"{LOCATION_KEY}|2010-02-01"
    stored_df = create_df(
        spark,
        schemas.CELL_SCHEMA,
        [
            make_temp_cell(1, b"7.0"),
            make_temp_cell(2, b"5.0"),
            name(99, b"AHEAD"),
            make_temp_cell(1, b"1.0", unchanged_key),
        ],
    )
    incoming_df = create_df(
        spark,
        schemas.CELL_SCHEMA,
        [
            make_temp_cell(9, b"7.0"),
            name(9, b"HILL"),
            make_temp_cell(9, b"1.0", unchanged_key),
            make_temp_cell(9, b"2", new_key),
        ],
    )
    assert collect_sorted_rows(
        audit.find_load_conflicts(stored_df, incoming_df),
        "effect",
        "row_key",
        "stored_text",
        "new_text",
    ) == [
        ("hidden", ROW_KEY, "AHEAD", "HILL"),
        ("overwrites", ROW_KEY, "5.0", "7.0"),
    ]


def test_key_collisions_are_detected_for_any_count_or_day_value(spark):
    rng = random.Random(10)
    latitude_by_station = {1: 1.0, 2: 1.0, 3: 2.0}
    days = [*range(1, 32), 0, -1, 63, 65, 2**31 - 1]
    rows = [
        (rng.randint(1, 4), 2010, rng.randint(1, 60), rng.choice(days), 5.0)
        for _ in range(900)
    ]
    rows += [
        (3, 2011, num_copies, 1, 5.0)
        for num_copies in range(1, 7)
        for _ in range(num_copies)
    ]
    stations_df = create_df(
        spark,
        schemas.STATION_SCHEMA,
        [
            (f"{station_number:06d}", "", lat, 0.0)
            for station_number, lat in latitude_by_station.items()
        ],
    )
    key_counts = Counter(
        f"{latitude_by_station[station_number]:+09.4f}|+000.0000|{year}-{month:02d}-{day:02d}"
        for station_number, year, month, day, _ in rows
        if station_number in latitude_by_station
    )
    collisions_df = audit.find_key_collisions(
        create_df(spark, schemas.READING_SCHEMA, rows), with_place(stations_df)
    )
    assert collect_sorted_rows(collisions_df, "row_key", "readings") == sorted(
        item for item in key_counts.items() if item[1] > 1
    )


def test_old_key_stays_in_use_only_on_dates_another_station_reports(spark):
    readings_df = create_df(
        spark,
        schemas.READING_SCHEMA,
        [(1, 2010, 1, 2, 5.0), (1, 2010, 1, 3, 5.0), (2, 2010, 1, 2, 5.0)],
    )
    old_stations_df = create_df(
        spark,
        schemas.STATION_SCHEMA,
        [("000001", "MOVES", 40.5, -74.0), ("000002", "STAYS", 40.5, -74.0)],
    )
    new_stations_df = create_df(
        spark,
        schemas.STATION_SCHEMA,
        [("000001", "MOVES", 41.0, -74.0), ("000002", "RENAMED", 40.5, -74.0)],
    )
    changed_keys_df = audit.find_changed_keys(
        readings_df, old_stations_df, new_stations_df
    )
    assert collect_sorted_rows(changed_keys_df, "old_key", "still_used") == [
        (ROW_KEY, True),
        (f"{LOCATION_KEY}|2010-01-03", False),
    ]


def test_hot_key_is_used_for_multiple_split_points(spark):
    readings_df = create_df(
        spark,
        schemas.READING_SCHEMA,
        [(1, 2010, 1, day, 5.0) for day in (1, 2, 2, 2, 2, 3, 4, 5)],
    )
    stations_df = with_place(
        create_df(spark, schemas.STATION_SCHEMA, [("000001", "HILL", 40.5, -74.0)])
    )
    assert collect_sorted_rows(
        sizing.compute_split_keys(readings_df, stations_df, ranges=4)
    ) == [(1, ROW_KEY), (2, ROW_KEY), (3, f"{LOCATION_KEY}|2010-01-03")]
