"""Cluster athletes by typical effort, for fairer comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from athlytics.operators.k_means import k_means
from athlytics.plans.models.response import speed_correlation
from athlytics.scratch import materialize

PROFILE_FEATURES = ("mean_speed", "mean_heart_rate")
# Means of equal values can differ by floating-point error, so a standard deviation below this is treated as zero.
SPREAD_EPSILON = 1e-10


def cluster_by_effort(
    silver: DataFrame, num_clusters: int = 4, min_points: int = 10
) -> DataFrame:
    """Return each athlete's mean speed, mean heart rate and k-means `cluster_no`, numbered from the slowest cluster."""
    profiles = speed_correlation(silver).select(
        "athlete_id", "points", *PROFILE_FEATURES
    )
    profiles = materialize(profiles.filter(F.col("points") >= min_points), "profiles")
    stats = profiles.agg(
        *(
            F.array(F.avg(name), F.stddev_pop(name)).alias(name)
            for name in PROFILE_FEATURES
        )
    ).first()

    def standardise(name: str) -> Column:
        mean, stddev = stats[name]
        return (
            (F.col(name) - mean) / stddev
            if stddev and stddev > SPREAD_EPSILON
            else F.lit(0.0)
        )

    points = profiles.withColumns(dict(zip("xy", map(standardise, PROFILE_FEATURES))))
    return points.withColumn("cluster_no", k_means(points, num_clusters)).drop("x", "y")
