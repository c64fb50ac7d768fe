"""Test graph, geometry and fitting operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import pairwise, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from athlytics.operators import proximity
from athlytics.operators.components import connected_components
from athlytics.operators.k_means import k_means
from athlytics.operators.moments import fit_least_squares
from athlytics.operators.pair_sums import reciprocal_pair_sums
from athlytics.operators.polyline import douglas_peucker_mask
from athlytics.operators.proximity import find_component_roots, proximity_clusters
from athlytics.operators.skew import Salting
from tests.brute_force import (
    cluster_by_distance,
    distance_to_segment,
    group_by_label,
    linked_sets,
)
from tests.comparing import assert_same_rows
from tests.rows import frame

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
coordinate = st.integers(-40, 40).map(lambda tenths: tenths / 10)


def single_group_start_mask(count):
    return np.arange(count) == 0


@pytest.mark.usefixtures("small_slices")
def test_connected_components_handles_long_chains_and_hubs(spark):
    edges = [
        *pairwise(range(300)),
        *((1_000, spoke) for spoke in range(1_001, 2_200)),
        (7, 7),
        (6, 5),
        (-1, -2),
    ]
    components_df = connected_components(frame(spark, "left int, right int", edges))
    assert group_by_label(components_df.collect()) == linked_sets(
        {node for edge in edges for node in edge}, edges
    )


@deterministic_settings
@given(st.lists(st.tuples(coordinate, coordinate, coordinate), min_size=1, max_size=80))
def test_grid_based_components_match_brute_force(points):
    roots = find_component_roots(
        np.array(points), single_group_start_mask(len(points)), 1.55
    )
    assert group_by_label(enumerate(roots)) == cluster_by_distance(points, 1.55)


@pytest.mark.usefixtures("small_slices")
def test_proximity_clusters_handles_tile_boundaries_and_dense_regions(spark):
    rng = random.Random(3)
    chain = [(0.99 * i, -200.0, 0.0) for i in range(400)]
    square = [(rng.uniform(0, 24), rng.uniform(0, 24), 0.0) for _ in range(700)]
    dense_points = [
        (x_offset + rng.uniform(0, 0.1), rng.uniform(0, 0.1), 40.0)
        for x_offset in (-0.6, 0.6) * 350
    ]
    points = chain + square + dense_points
    rows = [(point_id, 2, *point) for point_id, point in enumerate(points)]
    clustered_df = proximity_clusters(
        frame(spark, "id int, weight int, x double, y double, z double", rows), 1.0
    )
    expected = [
        (member, min(group), 2 * len(group))
        for group in cluster_by_distance(points, 1.0)
        for member in group
    ]
    assert_same_rows(clustered_df.select("id", "cluster", "cluster_weight"), expected)


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize(
    ("gap", "sizes"), [(0.999, [80_000]), (1.001, [40_000, 40_000])]
)
def test_dense_regions_are_downsampled_without_changing_connectivity(
    spark, monkeypatch, gap, sizes
):
    input_counts = []
    original_cluster = proximity._cluster

    def cluster_spy(units, *args):
        input_counts.append(units.rows.count())
        return original_cluster(units, *args)

    monkeypatch.setattr(proximity, "_cluster", cluster_spy)
    x_expr = f"id DIV 2 % 200 / 199 * 0.5 + id % 2 * {0.5 + gap}D AS x"
    points_df = spark.range(80_000).selectExpr(
        "id", "1 AS weight", x_expr, "id DIV 400 / 400 AS y", "0D AS z"
    )
    cluster_sizes_df = (
        proximity_clusters(points_df, 1.0).groupBy("cluster", "cluster_weight").count()
    )
    assert_same_rows(
        cluster_sizes_df, [(min_id, size, size) for min_id, size in enumerate(sizes)]
    )
    assert sum(input_counts) < 50


@deterministic_settings
@given(st.lists(st.builds(complex, coordinate, coordinate), min_size=1, max_size=60))
def test_douglas_peucker_drops_only_points_within_tolerance(line):
    retained_indices = np.flatnonzero(
        douglas_peucker_mask(np.array(line), single_group_start_mask(len(line)), 1.0)
    )
    assert (retained_indices[0], retained_indices[-1]) == (0, len(line) - 1)
    for start, end in pairwise(retained_indices):
        assert all(
            distance_to_segment(point, line[start], line[end]) <= 1
            for point in line[start:end]
        )


@pytest.mark.usefixtures("small_slices")
def test_reciprocal_pair_sums_match_brute_force(spark):
    rng = random.Random(5)
    values = [10 ** rng.uniform(-4, 4) for _ in range(700)]
    groups = [range(700), [3], *(rng.sample(range(700), 5) for _ in range(50))]
    expected = Counter()
    for group in groups:
        for member, other in permutations(group, 2):
            expected[member] += 1 / (values[member] + values[other])
    rows = [
        (group_id, member, values[member])
        for group_id, group in enumerate(groups)
        for member in group
    ]
    members_df = frame(spark, "team int, member int, value double", rows)
    sums_df = reciprocal_pair_sums(
        members_df, "member", "value", Salting.of(members_df, ["team"])
    )
    assert dict(sums_df.select("member", "pair_sum").collect()) == pytest.approx(
        expected, rel=1e-12
    )


def test_k_means_recovers_imbalanced_clusters(spark):
    rng = random.Random(2)
    blobs = [(-2.0, 0.0, 2_000), (0.0, 3.0, 30), (1.0, -3.0, 30), (4.0, 1.0, 10)]
    rows = [
        (blob_id, rng.gauss(x, 0.1), rng.gauss(y, 0.1))
        for blob_id, (x, y, size) in enumerate(blobs, start=1)
        for _ in range(size)
    ]
    points_df = frame(spark, "blob int, x double, y double", rows)
    assert points_df.filter(k_means(points_df, 4) != F.col("blob")).isEmpty()


@pytest.mark.parametrize(
    ("spots", "clusters"),
    [([0.0], 1), ([0.0, 1.0], 2), ([0.0, 1e-6, 2e-6, 3e-6, 5.0], 4)],
)
def test_k_means_cluster_count_is_min_of_k_and_distinct_points(spark, spots, clusters):
    points_df = frame(spark, "x double, y double", [(x, 0.0) for x in spots * 3])
    assert {row[0] for row in points_df.select(k_means(points_df, 4)).collect()} == set(
        range(1, clusters + 1)
    )


def test_least_squares_handles_constant_and_duplicate_features(spark):
    df = spark.range(-50, 50).selectExpr(
        "id / 10 AS a", "id / 10 AS twin", "1D AS fixed", "3 - id / 5 AS label"
    )
    prediction = fit_least_squares(df, ["a", "twin", "fixed"], "label")
    assert df.agg(F.max(F.abs(prediction - F.col("label")))).first()[0] < 1e-4
    assert fit_least_squares(df.limit(0), ["a"], "label") is None
