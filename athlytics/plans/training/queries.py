"""Training reports that run against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from athlytics.plans.training import efforts, heart_rate, workouts, zones
from athlytics.sources.tables import read_silver


def smooth_heart_rate_10s(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mean heart rate over a trailing ten-second window for each reading."""
    return heart_rate.trailing_mean(read_silver(spark, tables))


def heart_rate_ema(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exponential moving average of each athlete's heart rate."""
    return heart_rate.exponential_moving_average(read_silver(spark, tables))


def expected_heart_rate_check(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each measured heart rate with the value expected from recent speed."""
    return heart_rate.check_against_speed(read_silver(spark, tables))


def zone_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distribution of each athlete's readings across training zones."""
    return zones.zone_shares(read_silver(spark, tables))


def movement_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Return the daily distribution of readings by movement status (accelerating, braking or steady)."""
    return zones.movement_shares(read_silver(spark, tables))


def zone_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each athlete's episodes of consecutive readings in the same training zone."""
    return zones.find_zone_episodes(read_silver(spark, tables))


def workout_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Return each athlete's workout sessions with effort metrics and rest time."""
    return workouts.summarise_workouts(read_silver(spark, tables))


def session_fatigue_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the ratio of speed to heart rate between the first and second half of each workout."""
    return workouts.fatigue_drift(read_silver(spark, tables))


def athlete_daily_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Return each athlete's daily training metrics with a rolling seven-day baseline."""
    return workouts.daily_trend(read_silver(spark, tables))


def hardest_accelerations(spark: SparkSession, tables: str) -> DataFrame:
    """Return each day's top ten athletes by peak acceleration."""
    return efforts.peak_accelerations(read_silver(spark, tables))


def personal_best_efforts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each athlete's best mean speed over 10, 30 and 60 consecutive readings."""
    return efforts.best_efforts(read_silver(spark, tables))
