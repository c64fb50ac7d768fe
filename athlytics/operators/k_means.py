"""Deterministic k-means clustering of 2D points.

A single random initialisation often converges to a poor local optimum, and restarts on the full dataset are expensive.
Instead, a bounded set of candidates is sampled with k-means|| (Bahmani et al., VLDB 2012), which favours points far
from all earlier candidates. Restarts run on the candidates, and only the best result is refined on the full dataset.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

SAMPLING_ROUNDS = 5
CANDIDATES_PER_ROUND = 32
NUM_RESTARTS = 32
CANDIDATE_ITERATIONS = 30
MIN_IMPROVEMENT = 0.001

Centre = tuple[float, float]


def k_means(points_df: DataFrame, k: int) -> Column:
    """Return the cluster label for standardised coordinates `x` and `y`, numbered from 1 by ascending mean `x`.

    Produces `k` non-empty clusters unless there are fewer than `k` distinct points.
    """
    centres = _select_initial_centres(points_df, k)
    if not centres:
        return F.lit(1)
    while True:
        stats = _collect_cluster_stats(points_df, centres)
        splittable = [cluster for cluster in stats if cluster.least != cluster.greatest]
        gain = sum(
            cluster.size * _squared_distance(cluster.mean, centres[cluster.centre])
            for cluster in splittable
        )
        if len(stats) < k and splittable:
            worst_cluster = max(splittable, key=lambda cluster: cluster.error)
            centres = [tuple(cluster.least) for cluster in stats] + [
                tuple(worst_cluster.greatest)
            ]
        elif gain > MIN_IMPROVEMENT * sum(cluster.error for cluster in stats) + 1e-20:
            centres = [tuple(cluster.mean) for cluster in stats]
        else:
            ids_by_mean_x = F.array(*(F.lit(cluster.centre) for cluster in stats))
            return F.array_position(
                ids_by_mean_x, _nearest_centre(centres)["centre"]
            ).cast("int")


def _squared_distance(left: Centre, right: Centre) -> float:
    return (left[0] - right[0]) ** 2 + (left[1] - right[1]) ** 2


def _nearest_centre(centres: list[Centre]) -> Column:
    def score_centre(centre: Column, index: Column) -> Column:
        return F.struct(
            _squared_distance((F.col("x"), F.col("y")), centre).alias("error"),
            index.alias("centre"),
        )

    return F.array_min(
        F.transform(
            F.from_json(F.lit(json.dumps(centres)), "array<array<double>>"),
            score_centre,
        )
    )


def _collect_cluster_stats(points_df: DataFrame, centres: list[Centre]) -> list[Row]:
    stats_df = (
        points_df.withColumn("nearest", _nearest_centre(centres))
        .groupBy("nearest.centre")
        .agg(
            F.count("*").alias("size"),
            F.sum("nearest.error").alias("error"),
            F.array(F.avg("x"), F.avg("y")).alias("mean"),
            F.min(F.array("x", "y")).alias("least"),
            F.max(F.array("x", "y")).alias("greatest"),
        )
    )
    return sorted(stats_df.collect(), key=lambda cluster: cluster.mean)


def _sample_candidates(points_df: DataFrame) -> list[Centre]:
    """Sample distinct points in rounds, weighted by their current error, using hash-seeded exponential sort keys."""
    counts_df = points_df.groupBy("x", "y").count()
    candidates = []
    for round_no in range(SAMPLING_ROUNDS):
        weight = F.col("count") * (
            _nearest_centre(candidates)["error"] if candidates else 1
        )
        # Round the coordinates so that floating-point noise between runs does not change the sample.
        uniform = (
            F.pmod(
                F.xxhash64(F.lit(round_no), F.round("x", 6), F.round("y", 6)),
                F.lit(2**40),
            )
            + 1
        ) / 2**40
        eligible_df = counts_df.withColumn("odds", weight).filter(F.col("odds") > 0)
        sampled = (
            eligible_df.orderBy(-F.log(uniform) / F.col("odds"), "x", "y")
            .limit(CANDIDATES_PER_ROUND)
            .collect()
        )
        candidates += [(point.x, point.y) for point in sampled]
        if len(sampled) < CANDIDATES_PER_ROUND:
            break
    return candidates


def _select_initial_centres(points_df: DataFrame, k: int) -> list[Centre]:
    if not (candidates := _sample_candidates(points_df)):
        return []
    stats = _collect_cluster_stats(points_df, candidates)
    means = np.array([row.mean for row in stats])
    weights = np.array([row.size for row in stats], float)
    rng = np.random.default_rng(0)
    results = (
        _weighted_k_means(means, weights, min(k, len(means)), rng)
        for _ in range(NUM_RESTARTS)
    )
    return [
        tuple(centre)
        for centre in min(results, key=lambda result: round(result[0], 9))[1].tolist()
    ]


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ initialisation followed by Lloyd's algorithm. Return the mean squared error and the centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = np.empty((0, 2)), weights
    for _ in range(k):
        centres = np.vstack(
            [
                centres,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    for _ in range(CANDIDATE_ITERATIONS):
        membership = weights[:, None] * (
            squared_distances(centres).argmin(axis=1)[:, None]
            == np.arange(len(centres))
        )
        membership = membership[:, membership.any(axis=0)]
        centres = membership.T @ points / membership.sum(axis=0)[:, None]
    return (
        float(np.average(squared_distances(centres).min(axis=1), weights=weights)),
        centres,
    )
