"""Anomaly detection for readings that pass the validation rules.

Features measure how a reading deviates from the values expected from its speed and the previous reading. The
baseline is the mean and covariance of those features over the fleet's plausible readings. A reading's score is its
Mahalanobis distance from the baseline, in standard deviations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from athlytics.functions.effort import KPH_PER_METRE_PER_SECOND, steady_state_heart_rate
from athlytics.functions.geo import parse_coordinates, great_circle_m, is_valid_position
from athlytics.functions.numbers import clamp
from athlytics.functions.rules import MAX_SPEED, violated_rules, is_plausible
from athlytics.functions.times import MICROS_PER_SECOND, micros_between
from athlytics.operators.moments import Moments, linear_combination, compute_moments
from athlytics.operators.series import BoundedWindow
from athlytics.plans.readings import athlete_series, with_event_time
from athlytics.scratch import materialize

FEATURES = (
    "heart_rate_level",
    "heart_rate_step",
    "heart_rate_jitter",
    "speed_step",
    "position_step",
    "out_of_range",
)
# Infinite values pass validation. Clamped to this magnitude, they still score far above any threshold.
MAX_MAGNITUDE = 1e6
MAX_STEP_SECONDS = 10
JITTER_READINGS = 10
# Outliers inflate the initial covariance, so each refit excludes rows that last scored above MAX_INLIER_SCORE.
FIT_ITERATIONS = 3
MAX_INLIER_SCORE = 4.5
# Prevents rounding noise in a near-constant feature from producing a high score.
MIN_VARIANCE = 0.01


def score_readings(silver: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Compute the `anomaly_score` and top contributing feature (`main_factor`) for each valid reading."""
    readings = materialize(_with_features(silver), "anomaly-features")
    scored = _with_score(
        readings, Moments(0, np.zeros(len(FEATURES)), np.eye(len(FEATURES)))
    )
    inliers = readings.filter(is_plausible())
    for _ in range(FIT_ITERATIONS):
        if moments := compute_moments(inliers, FEATURES):
            scored = _with_score(readings, moments)
            inliers = scored.filter(
                is_plausible() & (F.col("anomaly_score") <= MAX_INLIER_SCORE)
            )
    return scored.withColumn("is_anomaly", F.col("anomaly_score") > threshold).drop(
        *FEATURES
    )


def _with_features(silver: DataFrame) -> DataFrame:
    """Compute the anomaly features. Each defaults to a neutral 0 if its input value or recent readings are missing."""
    latitude, longitude = parse_coordinates(
        F.when(is_valid_position(F.col("location")), F.col("location"))
    )
    measures = {
        name: clamp(F.col(source_col), -MAX_MAGNITUDE, MAX_MAGNITUDE)
        for name, source_col in (("bpm", "heart_rate"), ("kph", "speed"))
    }
    measures |= {"latitude": latitude, "longitude": longitude}
    current = F.struct("event_time", *measures)
    previous = F.col("previous")
    bpm = F.col("bpm")
    kph = F.col("kph")

    def prepare_valid_readings(df: DataFrame) -> DataFrame:
        return with_event_time(df.filter(violated_rules() == "")).withColumns(measures)

    def lookback_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - JITTER_READINGS, 0)
        is_full_frame = F.count("*").over(frame) == JITTER_READINGS
        # A real heart rate varies by about 2 bpm. The log scale makes a stuck sensor a clear outlier.
        jitter = F.log((F.stddev_pop(bpm).over(frame) + 0.02) / 2)
        return {
            "previous": F.lag(current).over(window),
            "heart_rate_jitter": F.when(is_full_frame, jitter).otherwise(0.0),
        }

    seconds = (
        micros_between(previous["event_time"], F.col("event_time")) / MICROS_PER_SECOND
    )
    deltas = {
        "heart_rate_step": bpm - previous["bpm"],
        "speed_step": kph - previous["kph"],
        "position_step": F.log1p(great_circle_m(previous, current))
        - F.log1p(kph / KPH_PER_METRE_PER_SECOND * seconds),
    }
    features = {
        name: F.when(seconds <= MAX_STEP_SECONDS, delta)
        for name, delta in deltas.items()
    } | {
        "heart_rate_level": bpm - steady_state_heart_rate(kph),
        "out_of_range": F.when(
            (bpm <= 0) | (kph > MAX_SPEED),
            1 + F.log1p(F.greatest(-bpm, kph - MAX_SPEED)),
        ),
    }
    readings = athlete_series(
        silver,
        prepare_valid_readings,
        BoundedWindow(lookback_columns, before=JITTER_READINGS - 1),
    ).rows
    readings = readings.withColumns(
        {name: F.zeroifnull(value) for name, value in features.items()}
    )
    return readings.select(
        "event_uuid", "athlete_id", "event_time", "heart_rate", "speed", *FEATURES
    )


def _with_score(readings: DataFrame, baseline: Moments) -> DataFrame:
    # Symmetric (ZCA-cor) whitening keeps each decorrelated component closest to its original feature.
    covariance = baseline.covariance + MIN_VARIANCE * np.eye(len(FEATURES))
    stddevs = np.sqrt(covariance.diagonal())
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    whitening = eigenvectors / np.sqrt(eigenvalues) @ eigenvectors.T / stddevs
    deviations = [
        linear_combination(FEATURES, weights, -weights @ baseline.mean)
        for weights in whitening
    ]
    factors = (
        F.struct(F.abs(z).alias("size"), F.lit(name).alias("name"))
        for z, name in zip(deviations, FEATURES)
    )
    return readings.withColumns(
        {
            "anomaly_score": F.sqrt(sum(z**2 for z in deviations)),
            "main_factor": F.greatest(*factors)["name"],
        }
    )
