"""Tests for catalog parsing and station change history. The malformed lines are synthetic."""

from datetime import UTC, date, datetime

from pyspark.sql.functions import dayofmonth

from skyledger import schemas
from skyledger.catalog import history, lookup, parsing, quoted
from tests.support import (
    make_catalog_line,
    round_to_float32,
    create_df,
    create_lines_df,
    collect_sorted_rows,
)


def get_rejection_reasons(spark, validator, lines) -> dict[str, str | None]:
    return dict(
        validator(create_lines_df(spark, lines)).select("line", "reason").collect()
    )


def test_parsing_preserves_leading_zeros_and_whitespace(spark):
    lines = [
        make_catalog_line("010010", "JAN MAYEN(NOR-NAVY)", "+70.933", "-008.667"),
        make_catalog_line("999710", "LIBAVA", "+49.670", "+017.480"),
        *[make_catalog_line("A1", " padded ", "1", "2")] * 2,
    ]
    assert collect_sorted_rows(
        parsing.parse_station_records(create_lines_df(spark, lines))
    ) == [
        (
            "010010",
            "JAN MAYEN(NOR-NAVY)",
            round_to_float32(70.933),
            round_to_float32(-8.667),
        ),
        ("999710", "LIBAVA", round_to_float32(49.670), round_to_float32(17.480)),
        *[("A1", " padded ", 1.0, 2.0)] * 2,
    ]


def test_invalid_lines_get_first_matching_rejection_reason(spark):
    valid_line = make_catalog_line("000001")
    expected = {
        valid_line + ",,": None,
        make_catalog_line("", ""): None,
        "": "field_count",
        valid_line[:-2]: "field_count",
        make_catalog_line("000001", "A, B", lat=""): "field_count",
        valid_line.replace('"000001"', ""): "short_field",
        make_catalog_line("000001", lat="").replace('"HILL"', "H"): "short_field",
        make_catalog_line("000001", lat="N/A", lon=""): "missing_coord",
        make_catalog_line("000001", lat="NaN"): "bad_number",
        valid_line.replace('"+10.000"', ""): "bad_number",
        make_catalog_line("usaf", lat="lat"): "bad_number",
    }
    assert (
        get_rejection_reasons(
            spark,
            parsing.screen_lines,
            ['"USAF","WBAN"', *expected, make_catalog_line("USAF")],
        )
        == expected
    )


def test_only_csv_parser_handles_unquoted_fields(spark):
    lines_df = create_lines_df(
        spark, ["000001,7,HILL,XX,,,40.75,-74.25,3,19990101,20000229"]
    )
    assert collect_sorted_rows(parsing.parse_station_records(lines_df)) == [
        ("0000", "IL", round_to_float32(0.7), round_to_float32(74.2))
    ]
    expected_site = (
        "000001",
        7,
        "HILL",
        "XX",
        40.75,
        -74.25,
        3.0,
        date(1999, 1, 1),
        date(2000, 2, 29),
    )
    assert collect_sorted_rows(quoted.parse_site_records(lines_df)) == [expected_site]


def test_csv_parser_preserves_commas_and_quotes_and_nulls_invalid_optional_fields(
    spark,
):
    long_name = '""' * 20_000
    lines = [
        make_catalog_line(
            "1", 'A, ""B""', wban="n/a", opened="20110229", closed="2011"
        ),
        make_catalog_line("2", long_name),
    ]
    sites_df = quoted.parse_site_records(create_lines_df(spark, lines))
    assert collect_sorted_rows(sites_df, "wban_number", "name", "opened", "closed") == [
        (None, 'A, "B"', None, None),
        (99999, '"' * 20_000, None, None),
    ]


def test_csv_parser_rejects_malformed_or_incomplete_lines(spark):
    expected = {
        make_catalog_line("1", 'LONE " QUOTE'): "bad_quoting",
        make_catalog_line("1")[:-1]: "bad_quoting",
        '"1","2"': "field_count",
        make_catalog_line(""): "missing_id",
        make_catalog_line("1", lon=""): "missing_coord",
        make_catalog_line("1", lon="east"): "bad_number",
    }
    assert get_rejection_reasons(spark, quoted.screen_csv_lines, expected) == expected


def test_deduplication_keeps_one_whole_record_regardless_of_row_order(spark):
    records = [
        ("1", "A", 9.0, 9.0),
        ("1", "B", 1.0, 2.0),
        ("1", "B", 1.0, 1.0),
        ("01", "C", 0.0, 0.0),
    ]
    records.append(("01", "C", -0.0, 0.0))
    for ordered_records in (records, records[::-1]):
        deduplicated_df = lookup.with_place(
            lookup.deduplicate_stations(
                create_df(spark, schemas.STATION_SCHEMA, ordered_records)
            )
        )
        assert collect_sorted_rows(deduplicated_df, "name", "place") == [
            ("B", "+001.0000|+002.0000"),
            ("C", "+000.0000|+000.0000"),
        ]


def test_history_skips_noop_updates_and_treats_reverts_as_new_versions(spark):
    def make_timestamp(day):
        return datetime(2012, 1, day, tzinfo=UTC)

    change_log = [
        (1, make_timestamp(9), "A"),
        (2, make_timestamp(2), "A"),
        (4, make_timestamp(5), "B"),
        (3, make_timestamp(5), "LOSES THE TIE"),
        (5, make_timestamp(7), "B"),
    ]
    updates = [
        (update_id, timestamp, make_catalog_line("1", name, "1", "2"))
        for update_id, timestamp, name in change_log
    ]
    initial_df = create_df(spark, schemas.STATION_SCHEMA, [("1", "A", 1.0, 2.0)])
    history_df = history.build_station_history(
        initial_df, create_df(spark, schemas.STATION_UPDATE_SCHEMA, updates)
    )
    periods_df = history_df.select(
        "version", "name", dayofmonth("valid_from"), dayofmonth("valid_to")
    )
    assert collect_sorted_rows(periods_df) == [
        (1, "A", None, 5),
        (2, "B", 5, 9),
        (3, "A", 9, None),
    ]
