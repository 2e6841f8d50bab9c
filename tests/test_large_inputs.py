"""Tests for the optimizations that bound task and shuffle sizes on large inputs, using small synthetic datasets."""

import random
import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from skyledger import schemas
from skyledger.cells import audit, layout, versions
from skyledger.climate import maps, series
from skyledger.jobs import archive, fan_out
from skyledger.models import forecast, whereabouts
from skyledger.operators import joins, partitions, sizes
from skyledger.plans import cells, climate, loads, models, readings
from skyledger.plans.dataset import Dataset
from skyledger.readings import enrichment
from tests.support import (
    make_catalog_line,
    create_df,
    create_station_months_df,
    observation,
    get_physical_plan,
    collect_sorted_rows,
    shuffled_rows,
    write_parquet,
)

ROWS_PER_TASK = 100
DAYS = [(month, day) for month in (1, 2) for day in range(1, 26)]
# The last of the 40 stations is missing from the catalog.
OBSERVATIONS = [
    observation(station, 2011, *day, 50.0, 40.0, 60.0)
    for station in range(40)
    for day in DAYS
]
CATALOG = [
    (make_catalog_line(f"{station:06d}", lat=f"+{station}.000"),)
    for station in range(39)
]
LOCATION_KEY = "+010.0000|+020.0000"
CELLS = [
    (
        f"{LOCATION_KEY}|2011-{month:02d}-{day:02d}",
        *column,
        version // 2,
        str(version).encode(),
    )
    for month, day in DAYS
    for column in (layout.NAME_CELL, layout.TEMP_CELL)
    for version in range(1000 if (month, day) == (1, 1) else 1)
]


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(partitions, "SMALL_SOURCE_BYTES", -1)


@pytest.fixture
def folder(tmp_path) -> str:
    write_parquet(
        tmp_path / "observations.parquet", schemas.OBSERVATION_SCHEMA, OBSERVATIONS
    )
    write_parquet(tmp_path / "station_lines.parquet", schemas.LINE_SCHEMA, CATALOG)
    write_parquet(tmp_path / "stored_cells.parquet", schemas.CELL_SCHEMA, CELLS)
    return str(tmp_path)


def has_partitions_sized_for(df, rows: list) -> bool:
    """Return whether the physical plan sets an explicit partition count large enough for ``rows``."""
    partition_counts = re.findall(
        r", (\d+)\), REPARTITION_BY_NUM", get_physical_plan(df)
    )
    return any(int(count) * ROWS_PER_TASK >= len(rows) for count in partition_counts)


def test_stations_are_located_without_shuffling_station_month_pairs(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(whereabouts, "STATIONS_PER_BLOCK", 50)
    rng, num_stations = random.Random(1), 100
    daily_temps = [
        [rng.uniform(40, 60) for _ in range(365)] for _ in range(num_stations)
    ]
    locations = [
        (number // 20 * 10 + 5.0, number % 20 * 10 - 95.0)
        for number in range(num_stations)
    ]
    months_df = create_station_months_df(
        spark,
        date(2010, 1, 1),
        **{f"{n:06d}": daily_temps[n % num_stations] for n in range(2 * num_stations)},
    )
    stations_df = create_df(
        spark,
        schemas.STATION_SCHEMA,
        [
            (f"{number:06d}", "HILL", *location)
            for number, location in enumerate(locations)
        ],
    )
    with shuffled_rows(spark) as shuffle_counts:
        actual = collect_sorted_rows(
            whereabouts.locate_by_weather(months_df, stations_df, lit(False))
        )
    assert [row[3:5] for row in actual] == [
        pytest.approx(location) for location in locations
    ]
    assert sum(shuffle_counts) < num_stations * num_stations * 12 / 4


def test_records_are_decoded_in_bounded_tasks_after_hot_key_is_pre_aggregated(
    spark, folder, as_if_large
):
    records_df = cells.cells_to_records(spark, folder)
    assert has_partitions_sized_for(records_df, CELLS)
    with shuffled_rows(spark) as shuffle_counts:
        actual = collect_sorted_rows(
            records_df, "month", "day", "name", "mean_temp", "ts_ms"
        )
    assert actual == [
        (1, 1, "999", 999.0, 499),
        *[(*day, "0", 0.0, 0) for day in DAYS[1:]],
    ]
    assert max(shuffle_counts) <= 2 * len(DAYS)
    assert layout.to_records(create_df(spark, schemas.CELL_SCHEMA, [])).isEmpty()


@pytest.fixture
def small_broadcasts(spark):
    """Lower the broadcast threshold so that a few station numbers fit but the catalog does not."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_find_unmatched_does_not_shuffle_readings(spark, folder, small_broadcasts):
    dataset = Dataset(spark, folder)
    readings_df = dataset.readings().union(
        create_df(spark, schemas.READING_SCHEMA, [(None, 2011, 1, 1, 50.0)] * 2)
    )
    with shuffled_rows(spark) as shuffle_counts:
        unmatched_rows = collect_sorted_rows(
            enrichment.find_unmatched(readings_df, dataset.stations())
        )
    assert unmatched_rows == [(None, 2011, 1, 1, 50.0)] * 2 + [
        (39, 2011, *day, 50.0) for day in DAYS
    ]
    assert max(shuffle_counts) < len(OBSERVATIONS) / 10


@pytest.mark.parametrize(
    "plan",
    [
        cells.approx_distinct_counts,
        cells.row_key_collisions,
        climate.approx_temp_quantiles,
        readings.enrich_observations,
        cells.geo_date_row_key,
        readings.observation_labels,
        loads.to_warehouse_rows,
        loads.to_wide_column_cells,
        readings.unmatched_observations,
    ],
)
def test_readings_are_joined_to_large_lookup_in_bounded_tasks(
    spark, folder, as_if_large, without_broadcast, plan
):
    assert has_partitions_sized_for(plan(spark, folder), OBSERVATIONS)


def test_skewed_station_in_single_input_partition_is_split_across_tasks(
    spark, folder, as_if_large, without_broadcast
):
    skewed_df = create_df(
        spark,
        schemas.READING_SCHEMA,
        [(1, 2000 + n % 7, 1 + n % 12, 1, 50.0) for n in range(2000)],
    ).coalesce(1)
    enriched_df = enrichment.enrich_readings(
        skewed_df, Dataset(spark, folder).stations()
    )
    partition_sizes = [
        count
        for _, count in enriched_df.select(spark_partition_id().alias("n"))
        .groupBy("n")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 500


def test_live_cells_are_selected_in_bounded_tasks(spark, folder, as_if_large):
    live_df = versions.live_cells(Dataset(spark, folder).table("stored_cells"))
    assert has_partitions_sized_for(live_df, CELLS)
    assert collect_sorted_rows(live_df) == list(
        {cell[:3]: cell for cell in sorted(CELLS)}.values()
    )


def test_only_readings_that_can_conflict_are_shuffled(
    spark, folder, small_broadcasts, tmp_path
):
    stored_cells = [
        (f"{LOCATION_KEY}|2011-01-02", *layout.TEMP_CELL, 1, b"7.0"),
        ("no key", *layout.TEMP_CELL, 1, b"7.0"),
    ]
    write_parquet(tmp_path / "stored_cells.parquet", schemas.CELL_SCHEMA, stored_cells)
    with shuffled_rows(spark) as shuffle_counts:
        conflicts = collect_sorted_rows(loads.cell_load_conflicts(spark, folder))
    assert conflicts == [(*stored_cells[0][:3], "overwrites", 1, "7.0", "50.0")]
    assert max(shuffle_counts) < len(OBSERVATIONS) / 10


def test_key_with_invalid_date_and_out_of_range_coordinates_can_conflict(spark):
    stored_df = create_df(
        spark,
        schemas.CELL_SCHEMA,
        [("+1234.0000|+020.0000|-005-2011-100", *layout.TEMP_CELL, 1, b"7.0")],
    )
    rows = [(1, -5, 2011, 100, 50.0), (1, -5, 2011, 10, 50.0)]
    assert (
        collect_sorted_rows(
            audit.filter_to_stored_dates(
                create_df(spark, schemas.READING_SCHEMA, rows), stored_df
            )
        )
        == rows[:1]
    )


def test_live_cell_count_is_exact_without_shuffling_one_row_per_key(spark):
    malformed_keys = [
        None,
        "",
        "1",
        "01",
        "+1",
        "31",
        "32",
        "é01",
        f"{LOCATION_KEY}|2011-01-",
        f"{LOCATION_KEY}|2011-01-00",
    ]
    columns = [layout.NAME_CELL, layout.TEMP_CELL, ("weather", "remark")]
    rows = CELLS + [
        (key, *column, 1, b"")
        for n, key in enumerate(malformed_keys)
        for column in columns[n % 3 :]
    ]
    with shuffled_rows(spark) as shuffle_counts:
        actual = collect_sorted_rows(
            versions.count_live_cells(
                create_df(spark, schemas.CELL_SCHEMA, rows).repartition(2, "ts_ms")
            )
        )
    assert actual == [(len({row[:3] for row in rows}),)]
    assert sum(shuffle_counts) - len(rows) < len(DAYS)
    assert collect_sorted_rows(
        versions.count_live_cells(create_df(spark, schemas.CELL_SCHEMA, []))
    ) == [(0,)]


def test_fan_out_scales_partitions_of_both_outputs_with_input_size(
    spark, folder, as_if_large, without_broadcast, monkeypatch
):
    monkeypatch.setattr(fan_out, "LEAST_READINGS_PER_RANGE", 10)
    dataset = Dataset(spark, folder)
    outputs = fan_out.fan_out(
        dataset.readings(), dataset.tallies().withColumn("place", col("station_id")), 1
    )
    assert has_partitions_sized_for(outputs.warehouse_rows, OBSERVATIONS)
    assert outputs.cells.rdd.getNumPartitions() * ROWS_PER_TASK >= len(OBSERVATIONS)


def test_daily_deduplication_and_imputation_share_one_shuffle(
    spark, folder, as_if_large, without_broadcast
):
    estimates_df = models.impute_min_max(spark, folder)
    with shuffled_rows(spark) as shuffle_counts:
        assert collect_sorted_rows(estimates_df, "est_min", "est_max") == [
            (40.0, 60.0)
        ] * len(OBSERVATIONS)
    assert sum(shuffle_counts) < 1.5 * len(OBSERVATIONS)


def test_daily_series_deduplicates_and_counts_readings_for_skewed_station(
    spark, as_if_large
):
    rows = [
        observation(1, mean=float(n % 50), low=float(-(n // 50))) for n in range(200)
    ] + [observation(2)] * 2
    day = date(2010, 1, 1)
    actual = collect_sorted_rows(
        series.build_daily_series(create_df(spark, schemas.OBSERVATION_SCHEMA, rows))
    )
    assert actual == [
        ("000001", day, 49.0, 0.0, None, 200),
        ("000002", day, 50.0, None, None, 2),
    ]


def test_gaps_are_filled_in_bounded_tasks(spark, folder, as_if_large):
    filled_df = climate.fill_short_gaps(spark, folder)
    assert has_partitions_sized_for(filled_df, OBSERVATIONS)
    assert filled_df.count() == len(OBSERVATIONS)


def test_forecast_features_are_computed_in_bounded_tasks(
    spark, folder, as_if_large, monkeypatch
):
    monkeypatch.setattr(forecast, "materialize", lambda df: df)
    assert has_partitions_sized_for(
        models.forecast_next_day(spark, folder), OBSERVATIONS
    )


def test_archive_is_written_with_one_shuffle_and_few_files(
    spark, as_if_large, tmp_path
):
    rows = OBSERVATIONS + [
        observation(0, 2011, 1, 1, float(mean)) for mean in range(200)
    ]
    with shuffled_rows(spark) as shuffle_counts:
        stored_df = archive.write_archive(
            create_df(spark, schemas.OBSERVATION_SCHEMA, rows),
            str(tmp_path / "archive"),
        ).read()
    assert collect_sorted_rows(stored_df, "mean_temp") == [(50.0,)] * (
        len(OBSERVATIONS) - 1
    ) + [(199.0,)]
    assert sum(shuffle_counts) < 1.5 * len(OBSERVATIONS)
    assert len(stored_df.inputFiles()) <= partitions.task_count(spark, len(rows)) + 1


def count_sort_fallback_tasks(plan) -> int:
    """Count the tasks in an executed plan that fell back from hash-based to sort-based aggregation."""
    metric = plan.metrics().get("numTasksFallBacked")
    children = plan.children()
    child_fallbacks = sum(
        count_sort_fallback_tasks(children.apply(index))
        for index in range(children.size())
    )
    return child_fallbacks + (metric.get().value() if metric.isDefined() else 0)


def test_approx_quantiles_for_all_bands_and_months_avoid_sort_fallback(
    spark, as_if_large
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    bands = range(-90, 91, 10)
    stations_df = create_df(
        session,
        schemas.STATION_SCHEMA,
        [(f"{band + 90:06d}", "HILL", float(band), 0.0) for band in bands],
    )
    groups = [
        (band, month)
        for band in bands
        for month in range(1, 13)
        if (band, month) != (0, 7)
    ]
    rows = [
        (band + 90, 2011, month, 1, band * 10.0 + month + offset)
        for band, month in groups
        for offset in (-1, 0, 1)
    ]
    quantiles_df = maps.estimate_latitude_quantiles(
        create_df(session, schemas.READING_SCHEMA, rows).coalesce(1), stations_df
    )
    expected = [
        (band, month, 3, *[band * 10.0 + month + offset for offset in (-1, 0, 1)])
        for band, month in groups
    ]
    assert collect_sorted_rows(quantiles_df) == expected
    assert (
        count_sort_fallback_tasks(quantiles_df._jdf.queryExecution().executedPlan())
        == 0
    )


@pytest.fixture
def as_if_huge(monkeypatch):
    """Make the readings need over 200 partitions, the most a shuffle can write to without buffering rows."""
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 8)


def is_pipelined_shuffle_join(df) -> bool:
    """Return whether the plan uses a shuffled hash join with no buffering before the shuffle or sort after it."""
    plan = get_physical_plan(df)
    partition_counts = set(re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan))
    return (
        partition_counts == {"200"}
        and "ShuffledHashJoin" in plan
        and "Sort" not in plan
    )


@pytest.mark.parametrize(
    "plan",
    [
        climate.approx_temp_quantiles,
        readings.enrich_observations,
        cells.geo_date_row_key,
        readings.observation_labels,
        loads.to_warehouse_rows,
        loads.to_wide_column_cells,
        readings.unmatched_observations,
    ],
)
def test_huge_input_with_large_lookup_uses_pipelined_shuffle_join(
    spark, folder, as_if_huge, request, plan
):
    broadcast_join_rows = collect_sorted_rows(plan(spark, folder))
    request.getfixturevalue("without_broadcast")
    result_df = plan(spark, folder)
    assert is_pipelined_shuffle_join(result_df)
    assert broadcast_join_rows and collect_sorted_rows(result_df) == broadcast_join_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_pipelined_shuffle_join_handles_duplicate_and_null_keys(
    spark, as_if_huge, without_broadcast, how
):
    df = create_df(
        spark,
        "key int, n int",
        [(key, n % 3) for n, key in enumerate([1, 1, 1, None, 2, 9] * 300 + [3])],
    )
    lookup_df = create_df(
        spark,
        "key int, label string",
        [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e"), (None, "f")],
    )
    joined_df = joins.lookup_join(df, lookup_df, ["key"], how, bounded=True)
    assert is_pipelined_shuffle_join(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_lookup_too_large_to_hash_uses_sort_merge_join_in_bounded_tasks(
    spark, as_if_huge, without_broadcast, monkeypatch
):
    monkeypatch.setattr(sizes, "HASHED_BYTES_PER_TASK", 8)
    joined_df = joins.lookup_join(
        spark.range(2000), spark.range(1000), ["id"], bounded=True
    )
    assert "SortMergeJoin" in get_physical_plan(
        joined_df
    ) and ", 250), REPARTITION_BY_NUM" in get_physical_plan(joined_df)
