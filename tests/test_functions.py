"""Tests for the numeric, date, geospatial and key column functions."""

import calendar
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql.functions import col, struct

from skyledger import schemas
from skyledger.catalog.lookup import with_place
from skyledger.functions import dates, geo, keys, numbers
from tests.support import round_to_float32, create_df, great_circle_distance_m


def evaluate_expression(spark, schema, inputs, expression) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        value
        for (value,) in create_df(spark, schema, rows).select(expression).collect()
    ]


def assert_expression_results(spark, schema, cases: dict, expression) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, schema, cases, expression))) == cases
    )


def test_only_finite_decimal_numbers_are_parsed(spark):
    valid_cases = {"+040.5": 40.5, " -1e1\t": -10.0, "1.": 1.0, ".5": 0.5, "1e-60": 0.0}
    invalid_cases = dict.fromkeys(
        [
            "",
            ".",
            "1e",
            "NaN",
            "inf",
            "Infinity",
            "1e60",
            "1.5f",
            "0x10",
            "1,5",
            "1 2",
            None,
        ]
    )
    assert_expression_results(
        spark,
        "text string",
        valid_cases | invalid_cases,
        numbers.parse_number(col("text")),
    )


def test_format_shortest_float_formats_common_values(spark):
    cases = {
        50.0: "50.0",
        -3.4: "-3.4",
        -0.0: "-0.0",
        0.001: "0.001",
        1e-4: "1.0E-4",
        1e7: "1.0E7",
        1e10: "1.0E10",
    }
    assert_expression_results(
        spark, "value float", cases, numbers.format_shortest_float(col("value"))
    )


def test_format_shortest_float_round_trips_with_minimal_digits_at_any_magnitude(spark):
    values = (
        np.random.default_rng(1)
        .integers(0x00800000, 0x7F800000, 3000, dtype=np.uint32)
        .view(np.float32)
    )
    formatted = evaluate_expression(
        spark,
        "value float",
        values.tolist(),
        numbers.format_shortest_float(col("value")),
    )

    def count_significant_digits(text: str) -> int:
        return len(Decimal(text).normalize().as_tuple().digits)

    assert [np.float32(text) for text in formatted] == list(values)
    assert all(
        count_significant_digits(text) <= count_significant_digits(str(value))
        for text, value in zip(formatted, values)
    )


def test_to_shortest_double_matches_shortest_decimal_representation(spark):
    rng = np.random.default_rng(2)
    decimals = [
        rng.integers(-bound, bound, 500) / scale
        for bound in (10**3, 10**6, 10**8)
        for scale in (10, 100, 1000)
    ]
    values = np.concatenate([*decimals, [0.0, 1e-4, 9999.99, 1e4, 3e38]]).astype(
        np.float32
    )
    doubles = evaluate_expression(
        spark, "value float", values.tolist(), numbers.to_shortest_double(col("value"))
    )
    assert doubles == [float(str(value)) for value in values]


def test_format_two_decimals_rounds_exact_value_half_away_from_zero(spark):
    values = [round_to_float32(step / 200) for step in range(-400, 400)] + [
        -0.0,
        round_to_float32(-0.001),
        9999.875,
        round_to_float32(3e12),
    ]
    expected = [
        str(Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)) for value in values
    ]
    assert (
        evaluate_expression(
            spark, "value float", values, numbers.format_two_decimals(col("value"))
        )
        == expected
    )


def test_exceeds_threshold_ignores_floating_point_error(spark):
    cases = {45.1 - 20.1: False, 25.0000004: False, 25.000001: True, 24.0: False}
    assert_expression_results(
        spark, "value double", cases, numbers.exceeds_threshold(col("value"), 25)
    )


def test_try_make_date_accepts_only_valid_dates_in_range(spark):
    def expected_date(year, month, day):
        is_valid = (
            1900 <= year <= 2099
            and 1 <= month <= 12
            and 1 <= day <= calendar.monthrange(year, month)[1]
        )
        return date(year, month, day) if is_valid else None

    years = (1899, 1900, 2000, 2011, 2012, 2099, 2100, 2**40)
    days = (0, 1, 28, 29, 30, 31, 32)
    cases = {
        (year, month, day): expected_date(year, month, day)
        for year in years
        for month in range(14)
        for day in days
    }
    assert_expression_results(
        spark,
        "year long, month long, day long",
        cases | {(2010, None, 1): None},
        dates.try_make_date(),
    )


def test_utc_date_rounds_down_before_the_epoch(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC): date(1969, 12, 31),
        datetime(2012, 3, 1, tzinfo=UTC): date(2012, 3, 1),
    }
    assert_expression_results(spark, "at timestamp", cases, dates.utc_date(col("at")))


def test_default_bounding_box_excludes_edges_and_includes_points_just_inside(spark):
    edges = [
        (39.753875732421875, -74),
        (41.753875732421875, -74),
        (41, -74.97877502441406),
        (41, -72.97877502441406),
    ]
    inside = [
        (39.75387954711914, -74),
        (41.75387191772461, -74),
        (41, -74.97876739501953),
        (41.7, -72.9787826538086),
    ]
    cases = dict.fromkeys(edges, False) | dict.fromkeys(inside, True)
    assert_expression_results(
        spark, "lat float, lon float", cases, geo.DEFAULT_BOX.contains()
    )


def test_grid_cell_floors_coordinates_clamps_latitude_and_wraps_longitude(spark):
    cases = {
        (-0.5, -0.5): (-1, -1),
        (90, 180): (89, -180),
        (-90, -180): (-90, -180),
        (0, 179.9): (0, 179),
    }
    assert_expression_results(
        spark, "lat float, lon float", cases, struct(*geo.grid_cell().values())
    )


def test_distance_handles_antimeridian_and_poles(spark):
    pairs = [
        (0, 179.5, 0, -179.5),
        (89.5, 0, 89.5, 180),
        (90, 10, 90, -70),
        (0, 0, 0, 180),
        (40.7, -74, 51.5, 0),
    ]
    cases = {pair: great_circle_distance_m(pair[:2], pair[2:]) for pair in pairs}
    assert_expression_results(
        spark,
        "a double, b double, c double, d double",
        cases,
        geo.distance_m("a", "b", "c", "d"),
    )


def test_station_ids_are_zero_padded_but_never_truncated(spark):
    cases = {
        994: "000994",
        0: "000000",
        7654321: "7654321",
        -5: "0000-5",
        -(2**63): str(-(2**63)),
    }
    cases |= {99999: "099999", 100000: "100000", -9999: "0-9999", -10000: "-10000"}
    assert_expression_results(
        spark, "number long", cases, keys.station_id(col("number"))
    )

    unparseable_ids = dict.fromkeys(
        ["994", "0000994", "A00001", "+00994", " 00994", "", "9" * 30]
    )
    numbers_by_id = {text: number for number, text in cases.items()}
    assert_expression_results(
        spark,
        "id string",
        numbers_by_id | unparseable_ids,
        keys.station_number(col("id")),
    )


def test_row_key_format(spark):
    cases = {
        (23.456789, -42.101234, 2015, 9, 28): "+023.4568|-042.1012|2015-09-28",
        (40.03125, -0.00001, 7, 2015, -1): "+040.0313|-000.0000|0007-2015--1",
        (1234.5, 0.0, -45, 32, 100): "+1234.5000|+000.0000|-045-32-100",
        (None, 0.0, 2015, 9, 28): None,
        (0.0, 0.0, 2015, None, 28): None,
    }
    df = with_place(
        create_df(spark, "lat float, lon float, year int, month int, day int", cases)
    )
    assert [key for (key,) in df.select(keys.row_key()).collect()] == list(
        cases.values()
    )


def test_station_and_reading_label_format(spark):
    reading = ("000001", 2015, 9, 28, 23.456, "testStation", 23.456789, -42.101234)
    df = with_place(create_df(spark, schemas.ENRICHED_READING_SCHEMA, [reading]))
    assert df.select(keys.station_label(), keys.reading_label()).first() == (
        "testStation: +023.4568|-042.1012",
        "2015-09-28: 23.46 @ testStation: +023.4568|-042.1012",
    )
