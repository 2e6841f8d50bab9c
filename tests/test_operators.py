"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from skyledger.operators import sequences
from skyledger.operators.components import connected_components
from skyledger.operators.joins import lookup_join
from skyledger.operators.periods import period_join
from skyledger.operators.regression import build_normal_equations
from skyledger.operators.sizes import (
    fits_broadcast,
    materialize_with_size,
    materialize_with_size_if_small,
    source_bytes,
)
from skyledger.sources.scratch import materialize
from tests.support import create_df, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, without_broadcast, how):
    df = create_df(
        spark,
        "key int, n int",
        [(key, n % 3) for n, key in enumerate([1, 1, 1, None, 2, 9] * 20 + [3])],
    )
    lookup_df = create_df(
        spark,
        "key int, label string",
        [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e"), (None, "f")],
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("key", [7, None])
def test_duplicate_rows_of_skewed_key_are_distributed_across_partitions(
    spark, without_broadcast, key
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    duplicates_df = materialize(
        session.range(0, 8000, numPartitions=8).select(
            lit(key).cast("long").alias("id")
        )
    )
    joined_df = lookup_join(duplicates_df, session.range(10), ["id"], "left")
    rows_per_partition = Counter(
        partition_id
        for (partition_id,) in joined_df.select(spark_partition_id()).collect()
    )
    assert rows_per_partition.total() == 8000
    assert max(rows_per_partition.values()) <= 4000


def test_broadcast_requires_known_small_size(spark):
    assert fits_broadcast(materialize_with_size_if_small(spark.range(1000)))
    assert not fits_broadcast(spark.range(1000))
    assert not fits_broadcast(
        materialize_with_size_if_small(spark.range(10**12).select(lit(True)).distinct())
    )
    assert not fits_broadcast(
        materialize_with_size_if_small(
            spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
        )
    )


@pytest.mark.parametrize("shape", ["{}", "array(struct({} AS text))", "map(1, {})"])
def test_lookup_small_on_disk_but_large_in_memory_is_not_broadcast(spark, shape):
    lookup_df = materialize(
        spark.range(20_000).withColumn("name", expr(shape.format("repeat('x', 1000)")))
    )
    assert source_bytes(lookup_df) < 2**20 and not fits_broadcast(
        materialize_with_size(lookup_df)
    )
    joined_df = lookup_join(spark.range(19_999, 20_001), lookup_df, ["id"], "left")
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df.select("id", isnull("name"))) == [
        (19_999, False),
        (20_000, True),
    ]


def test_skewed_key_is_split_into_balanced_range_buckets(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(8000).withColumn("key", when(col("id") > 10, "busy"))
    assert (
        max(
            size
            for _, size in sequences.with_range_bucket(skewed_df, "key", "id")
            .groupBy("piece")
            .count()
            .collect()
        )
        < 2000
    )


def test_bucketed_sequence_operators_match_window_functions(spark):
    rng = random.Random(1)
    rows = [
        (key, at) for key in ("a", "b", None) for at in rng.sample(range(-200, 200), 90)
    ] + [("single", 5)]
    df = create_df(spark, "key string, at int", rows)
    bucket = floor(col("at") / 16)
    bucketed_df = sequences.with_previous(df, ["key"], "at", bucket, col("at"))
    bucketed_df = sequences.with_next(bucketed_df, ["key"], "at", bucket, col("at"))
    bucketed_df = sequences.with_position(bucketed_df, ["key"], "at", bucket)

    window = Window.partitionBy("key").orderBy("at")
    expected_df = df.select(
        "*", lag("at").over(window), lead("at").over(window), row_number().over(window)
    )
    assert collect_sorted_rows(bucketed_df) == collect_sorted_rows(expected_df)


def test_running_total_continues_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    running_total_df, total = sequences.with_running_total(
        session.range(500).repartition(5), ["id"], col("id") % 7
    )
    expected = list(accumulate(i % 7 for i in range(500)))
    assert collect_sorted_rows(running_total_df) == list(enumerate(expected))
    assert total == expected[-1]


def test_as_of_join_selects_effective_version(spark):
    rng = random.Random(2)
    base_time = datetime(1969, 12, 30, tzinfo=UTC)
    versions = [(key, hour) for key in "ab" for hour in rng.sample(range(10, 90), 15)]
    probes = [(row_id, rng.choice("abc"), rng.randrange(100)) for row_id in range(300)]

    def get_effective_version(key, hour):
        return max(
            (
                valid_from
                for version_key, valid_from in versions
                if version_key == key and valid_from <= hour
            ),
            default={"a": -1}.get(key),
        )

    probes_df = create_df(
        spark,
        "n int, key string, at timestamp",
        [(n, k, base_time + timedelta(hours=h)) for n, k, h in probes],
    )
    history_rows = [
        (key, base_time + timedelta(hours=hour), hour) for key, hour in versions
    ] + [("a", None, -1)]
    history_df = create_df(
        spark, "key string, since timestamp, label int", history_rows
    )
    joined_df = sequences.as_of_join(probes_df, history_df, "key", "at", "since")
    assert collect_sorted_rows(joined_df, "n", "label") == [
        (row_id, get_effective_version(key, hour)) for row_id, key, hour in probes
    ]


def test_period_join_counts_and_ranks_overlapping_periods(spark):
    rng, horizon = random.Random(3), 128
    starts = [rng.randrange(horizon) for _ in range(80)]
    periods = [
        ("a", start, min(horizon, start + rng.randrange(-2, 9)), rng.randrange(99))
        for start in starts
    ]
    periods += periods[:5] + [("b", 0, horizon, 1), ("b", 63, 65, 2)]
    probes = [(key, at) for key in "abc" for at in range(-1, horizon + 1)]

    def compute_expected_row(key, at):
        values = [
            value
            for period_key, start, end, value in periods
            if period_key == key and start <= at < end
        ]
        return key, at, len(values), max(values, default=None)

    periods_df = create_df(spark, "key string, start int, end int, value int", periods)
    joined_df = period_join(
        create_df(spark, "key string, at int", probes),
        periods_df,
        ["key"],
        col("at"),
        horizon,
    )
    assert collect_sorted_rows(joined_df) == [
        compute_expected_row(*probe) for probe in probes
    ]


@pytest.mark.parametrize("edges_per_batch", [1, 10_000])
def test_connected_components_of_long_chain_star_and_self_loop(spark, edges_per_batch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, 1001 + leaf) for leaf in range(50)]
        + [(2000, 2000)]
    )
    components_df = connected_components(create_df(session, "a long, b long", edges))
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert collect_sorted_rows(summary_df) == [(0, 300, 301), (1000, 1050, 51)]


def test_connected_components_of_random_graph_across_partitions(spark):
    session = spark.newSession()
    rng = random.Random(9)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    edges = [tuple(map(str, rng.sample(range(1500), 2))) for _ in range(900)]
    expected = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = expected[src] | expected[dst]
        expected.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        create_df(session, "a string, b string", edges)
    )
    groups = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in groups} == set(
        map(frozenset, expected.values())
    )
    assert all(component_id in nodes for component_id, nodes in groups)


def test_summed_partial_normal_equations_give_global_fit(spark):
    x = col("id").cast("double")
    df = spark.range(50).withColumn("part", col("id") % 2)
    partial_equations = build_normal_equations(
        df, [lit(1.0), x, x * x], 3 - 2 * x + 0.5 * x * x, ["part"]
    )
    assert (partial_equations[0,] + partial_equations[1,]).solve(
        ridge=1e-9
    ) == pytest.approx([3, -2, 0.5])
