"""Test spatial queries against brute-force results on highly skewed point distributions."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, collect_list

from skyledger.operators import linkage
from skyledger.operators.nearest import find_nearest_neighbours
from skyledger.operators.spatial import join_points_to_areas, join_points_within_radius
from tests.support import (
    round_to_float32,
    create_df,
    great_circle_distance_m,
    collect_sorted_rows,
)


def generate_random_points(rng, count, lat, lon, spread_deg):
    def sample_point():
        clamped_lat = max(-90.0, min(90.0, lat + rng.uniform(-spread_deg, spread_deg)))
        return round_to_float32(clamped_lat), round_to_float32(
            (lon + rng.uniform(-spread_deg, spread_deg) + 180) % 360 - 180
        )

    return [sample_point() for _ in range(count)]


@pytest.fixture(scope="module")
def positions() -> dict[str, tuple[float, float]]:
    rng = random.Random(4)
    points = (
        [(10.0, 10.0)] * 60
        + [(90.0, float(lon)) for lon in range(-180, 181, 30)]
        + [(-60.0, 100.0)]
    )
    points += (
        generate_random_points(rng, 80, 10, 10, 0.0001)
        + generate_random_points(rng, 60, 10, 10, 0.03)
        + generate_random_points(rng, 40, 0, 180, 0.02)
    )
    points += [
        (round_to_float32(89.996), round_to_float32(rng.uniform(-180, 180)))
        for _ in range(20)
    ] + generate_random_points(rng, 40, 0, 0, 50)
    return {f"{rng.randrange(1000):03d}-{i}": point for i, point in enumerate(points)}


def create_points_df(spark, positions):
    return create_df(
        spark,
        "id string, lat float, lon float",
        [(point_id, *point) for point_id, point in positions.items()],
    )


def brute_force_neighbours(positions, k, max_distance_m=10**8):
    rows = []
    for point_id, point in positions.items():
        candidates = sorted(
            (great_circle_distance_m(point, neighbour), neighbour_id)
            for neighbour_id, neighbour in positions.items()
            if neighbour_id != point_id
        )
        rows += [
            (point_id, rank, neighbour_id, distance_m)
            for rank, (distance_m, neighbour_id) in enumerate(candidates[:k], 1)
            if distance_m <= max_distance_m
        ]
    return sorted(rows)


def brute_force_groups(positions, threshold_m):
    clusters = {point_id: {point_id} for point_id in positions}
    for left_id, right_id in combinations(positions, 2):
        if (
            clusters[left_id] is not clusters[right_id]
            and great_circle_distance_m(positions[left_id], positions[right_id])
            <= threshold_m
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return {frozenset(cluster) for cluster in clusters.values()}


def compute_spark_groups(spark, positions, threshold_m):
    clusters = linkage.cluster_by_distance(
        create_points_df(spark, positions), "id", threshold_m
    ).groupBy("group")
    return {
        frozenset(row.ids)
        for row in clusters.agg(collect_list("id").alias("ids")).collect()
    }


def test_nearest_neighbours_match_brute_force(spark, positions):
    neighbours_df = find_nearest_neighbours(create_points_df(spark, positions), "id", 5)
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(positions, 5)


def test_nearest_neighbours_respect_group_and_max_distance(
    spark, positions, without_broadcast
):
    points_df = create_points_df(spark, positions).withColumn("early", col("id") < "5")
    neighbours_df = find_nearest_neighbours(
        points_df, "id", 3, within=["early"], max_distance_m=700
    ).drop("early")
    groups = [
        {
            point_id: point
            for point_id, point in positions.items()
            if (point_id < "5") == is_low_id
        }
        for is_low_id in (True, False)
    ]
    assert collect_sorted_rows(neighbours_df) == [
        row for group in groups for row in brute_force_neighbours(group, 3, 700)
    ]


def test_fewer_than_k_points_are_all_neighbours_regardless_of_distance(spark):
    distant_points = {"north": (90.0, 0.0), "south": (-90.0, 0.0), "east": (0.0, 90.0)}
    assert collect_sorted_rows(
        find_nearest_neighbours(create_points_df(spark, distant_points), "id", 5)
    ) == brute_force_neighbours(distant_points, 5)


def test_single_linkage_clusters_match_brute_force(spark, positions):
    assert compute_spark_groups(spark, positions, 500) == brute_force_groups(
        positions, 500
    )


def test_clustering_finds_single_link_between_dense_grid_cells(spark):
    rng, deg_per_m = random.Random(5), 1 / 111_195
    points = []
    for lon, gap_m in ((20, 500), (21, 501)):
        points += generate_random_points(
            rng, 150, -30 * deg_per_m, lon, 20 * deg_per_m
        ) + generate_random_points(rng, 150, 531 * deg_per_m, lon, 20 * deg_per_m)
        points += [(0.0, float(lon)), (round_to_float32(gap_m * deg_per_m), float(lon))]
    dense_points = {str(i): point for i, point in enumerate(points)}
    clusters = compute_spark_groups(spark, dense_points, 500)
    assert clusters == brute_force_groups(dense_points, 500)
    assert sorted(map(len, clusters)) == [151, 151, 302]


def test_radius_join_matches_brute_force(spark, positions):
    centers = [(10.0, 10.01), (0.0, -180.0), (90.0, 0.0), (-45.0, 0.0)]
    joined_df = join_points_within_radius(
        create_points_df(spark, positions),
        create_df(spark, "center_lat double, center_lon double", centers),
        1500,
    )
    pairs = [
        (*center, point_id, great_circle_distance_m(center, point))
        for center in centers
        for point_id, point in positions.items()
    ]
    expected = sorted(pair for pair in pairs if pair[-1] <= 1500)
    assert (
        collect_sorted_rows(joined_df, "center_lat", "center_lon", "id", "distance_m")
        == expected
    )


def test_nearest_neighbours_match_brute_force_when_space_filling_curve_is_partitioned(
    spark, positions
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    neighbours_df = find_nearest_neighbours(
        create_points_df(session, positions), "id", 3
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(positions, 3)


def test_area_join_matches_brute_force_across_area_sizes(spark, positions):
    rng = random.Random(5)
    centers = rng.sample(sorted(positions.values()), 60) + [
        (9.0, 10.0),
        (95.0, 0.0),
        (0.0, 181.0),
    ]
    half_widths = [-1.0, 0.0, 1e-4, 0.25, 1.0, 4.0, 30.0, 400.0]
    areas = [(*center, half_width) for center in centers for half_width in half_widths]

    def contains_point(area, point):
        half_width = round_to_float32(area[2])
        return all(
            round_to_float32(midpoint - half_width)
            < coord
            < round_to_float32(midpoint + half_width)
            for midpoint, coord in zip(area, point)
        )

    schema = "area_id long, center_lat double, center_lon double, half_width double"
    areas_df = create_df(
        spark, schema, [(area_id, *area) for area_id, area in enumerate(areas)]
    )
    joined_df = join_points_to_areas(create_points_df(spark, positions), areas_df)
    expected = [
        (area_id, point_id)
        for area_id, area in enumerate(areas)
        for point_id, point in positions.items()
        if contains_point(area, point)
    ]
    assert collect_sorted_rows(joined_df, "area_id", "id") == sorted(expected)
