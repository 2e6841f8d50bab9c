"""Test validation and location enrichment of readings. The malformed export lines are synthetic."""

import math

from skyledger import schemas
from skyledger.catalog.lookup import with_place
from skyledger.catalog.quoted import parse_site_records
from skyledger.jobs.ingestion import enrich
from skyledger.readings import (
    enrichment,
    export,
    regions,
    tallies,
    validation,
    warehouse,
)
from tests.support import (
    make_catalog_line,
    round_to_float32,
    create_df,
    create_lines_df,
    observation,
    collect_sorted_rows,
)

STATIONS = [
    ("000001", "IN THE BOX", 40.5, -74.0),
    ("000002", "ELSEWHERE", 0.0, 0.0),
    ("3", "UNPADDED", 0.0, 0.0),
]


def test_rows_are_rejected_only_for_errors_that_would_fail_the_job(spark):
    cases = [
        (observation(month=13, mean=9999.9, wban=None, low=math.nan), None),
        (observation(year=2**31 - 1), None),
        (observation(station=None, year=2**31), "null_field"),
        (observation(day=2**31, mean=math.nan), "bad_integer"),
        (observation(mean=1e39), "bad_number"),
    ]
    observations_df = create_df(
        spark, schemas.OBSERVATION_SCHEMA, [row for row, _ in cases]
    )
    assert [
        reason
        for (reason,) in observations_df.select(validation.rejection_reason()).collect()
    ] == [expected for _, expected in cases]
    assert validation.to_typed_readings(observations_df).count() == 2


def test_every_observation_is_matched_unmatched_or_rejected(spark, tmp_path):
    rows = (
        [observation(1)] * 2
        + [observation(3)] * 3
        + [observation(1, mean=None), observation(4, mean=None)]
    )
    observations_df = create_df(spark, schemas.OBSERVATION_SCHEMA, rows)
    stations_df = create_df(spark, schemas.STATION_SCHEMA, STATIONS)
    enriched = enrich(observations_df, stations_df, str(tmp_path))
    assert (
        collect_sorted_rows(enriched.located)
        == [("000001", 2010, 1, 1, 50.0, "IN THE BOX", 40.5, -74.0)] * 2
    )
    assert (enriched.quarantine.read().count(), enriched.unmatched_rows) == (2, 3)


def test_bounding_box_extremes_are_widened_floats_or_null_when_empty(spark):
    rows = [
        observation(1, mean=20.1, low=-80.0),
        observation(1, mean=9999.9),
        observation(2, mean=-40.0),
    ]
    readings_df = validation.to_typed_readings(
        create_df(spark, schemas.OBSERVATION_SCHEMA, rows)
    )
    stations_df = create_df(spark, schemas.STATION_SCHEMA, STATIONS)
    assert collect_sorted_rows(regions.box_extremes(readings_df, stations_df)) == [
        (2, 20.100000381469727, round_to_float32(9999.9))
    ]
    assert collect_sorted_rows(
        regions.box_extremes(readings_df, stations_df.filter("lat = 0"))
    ) == [(0, None, None)]


def test_combined_partial_metrics_match_full_dataset_metrics(spark):
    rows = [
        observation(1, mean=20.5),
        observation(1, year=None, mean=99.0),
        observation(None),
        observation(3),
    ]
    rows += [observation(1, mean=-4.0), observation(2, mean=120.0)]

    def compute_metrics(batch):
        stats_df = tallies.compute_station_stats(
            create_df(spark, schemas.OBSERVATION_SCHEMA, batch), stations_df
        )
        return stats_df.agg(*tallies.run_metric_aggregates())

    stations_df = create_df(spark, schemas.STATION_SCHEMA, STATIONS)
    partial_metrics_df = (
        compute_metrics(rows[:4])
        .union(compute_metrics(rows[4:]))
        .union(compute_metrics([]))
    )
    assert (
        collect_sorted_rows(tallies.combine_metrics(partial_metrics_df))
        == collect_sorted_rows(compute_metrics(rows))
        == [(6, 2, 1, 2, -4.0, 20.5)]
    )


def test_fingerprint_ignores_row_order_but_detects_duplicates_and_renamed_stations(
    spark,
):
    def compute_fingerprint(mean_temps, station_name="HILL"):
        observations_df = create_df(
            spark,
            schemas.OBSERVATION_SCHEMA,
            [observation(mean=mean) for mean in mean_temps],
        )
        stations_df = with_place(
            create_df(
                spark, schemas.STATION_SCHEMA, [("000001", station_name, 1.0, 2.0)]
            )
        )
        return (
            tallies.compute_station_stats(observations_df, stations_df)
            .agg(tallies.fingerprint())
            .first()[0]
        )

    original = compute_fingerprint([1.0, 2.0, 2.0])
    assert compute_fingerprint([2.0, 1.0, 2.0]) == original
    assert original not in (
        compute_fingerprint([1.0]),
        compute_fingerprint([1.0, 3.0, 3.0]),
        compute_fingerprint([1.0, 2.0, 2.0], "DALE"),
    )


def test_warehouse_rows_preserve_decimal_temperature_value(spark):
    enriched_df = create_df(
        spark,
        schemas.ENRICHED_READING_SCHEMA,
        [("000001", 2015, 9, 28, 23.456, "testStation", 1.0, 2.0)],
    )
    row = warehouse.to_warehouse_rows(enriched_df).first().asDict()
    assert row == {
        "stationName": "testStation",
        "year": 2015,
        "month": 9,
        "day": 28,
        "meanTemp": 23.456,
    }


def test_reading_joins_to_catalog_record_active_on_its_date(spark):
    catalog_lines = [
        make_catalog_line("000001", "OLD SITE", closed="20100110"),
        make_catalog_line("000001", "NEW SITE", opened="20100110", closed="20100120"),
        make_catalog_line("000001", "OTHER WBAN", wban="5"),
    ]
    rows = [observation(day=day) for day in (9, 10, 20, 21, 32)] + [
        observation(day=1, wban=None)
    ]
    readings_df = validation.to_typed_readings(
        create_df(spark, schemas.OBSERVATION_SCHEMA, rows), keep=["wban_number"]
    )
    enriched_df = enrichment.locate_by_service_period(
        readings_df, parse_site_records(create_lines_df(spark, catalog_lines))
    )
    assert collect_sorted_rows(enriched_df, "day", "candidates", "name") == [
        (1, 0, None),
        (9, 1, "OLD SITE"),
        (10, 2, "NEW SITE"),
        (20, 1, "NEW SITE"),
        (21, 0, None),
        (32, 0, None),
    ]


def test_preview_returns_unmodified_rows_for_requested_year(spark):
    rows = [observation(year=2010, day=day, mean=None) for day in range(5)] + [
        observation(year=None)
    ]
    observations_df = create_df(spark, schemas.OBSERVATION_SCHEMA, rows)
    assert (
        collect_sorted_rows(validation.preview(observations_df, 2010, 10)) == rows[:5]
    )
    assert (
        len(
            set(collect_sorted_rows(validation.preview(observations_df, 2010, 3)))
            & set(rows[:5])
        )
        == 3
    )


def test_export_line_must_be_exactly_one_json_object(spark):
    line = (
        '{"station_number":"994","year":2012,"month":"4","day":"+7","mean_temp":48.5}'
    )
    malformed_lines = [
        line + " trailing",
        line + "," + line,
        line + '],"seal":0}',
        line + '],"other":[1',
        line.replace('"', "'"),
        line.replace("48.5", "NaN"),
        line.replace("48.5", "048.5"),
        line.replace("48.5", "48.5,"),
        line.replace("+7", "\\u12"),
        line.replace("+7", "\t"),
    ]
    validated_df = export.screen_export_lines(
        create_lines_df(spark, [line, *malformed_lines])
    )
    results = {row.line: tuple(row)[1:] for row in validated_df.collect()}
    assert results.pop(line) == (None, "000994", 2012, 4, 7, 48.5)
    assert results == dict.fromkeys(
        malformed_lines, ("bad_json", None, None, None, None, None)
    )


def test_negative_zero_is_validated_by_its_json_literal(spark):
    template = '{"note":"\\":-0,","station_number":%s,"year":-0 ,"month":4,"day":7,"other":[-0,1e-0],"mean_temp":-0}'
    lines = [template % literal for literal in ("-0", "0", "-00")]
    results = {
        row.line: row
        for row in export.screen_export_lines(create_lines_df(spark, lines)).collect()
    }
    assert [results[line].reason for line in lines] == ["bad_value", None, "bad_json"]
    assert (results[lines[1]].year, str(results[lines[1]].mean_temp)) == (0, "-0.0")


def test_compute_stats_and_rejects_preserves_invalid_rows_including_duplicates(spark):
    invalid_rows = [observation(mean=math.nan, low=-0.0, high=-math.inf)] * 3
    invalid_rows += [(None,) * 8, observation(day=2**62, mean=0.1)]
    observations_df = create_df(
        spark, schemas.OBSERVATION_SCHEMA, [*invalid_rows, observation()]
    ).coalesce(2)
    _, rejected_df = tallies.compute_stats_and_rejects(
        observations_df, create_df(spark, schemas.STATION_SCHEMA, STATIONS)
    )
    assert sorted(map(repr, collect_sorted_rows(rejected_df.drop("reason")))) == sorted(
        map(repr, invalid_rows)
    )
