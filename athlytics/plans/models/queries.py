"""Model training and scoring jobs that run against a directory of tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from athlytics.plans.models.anomalies import score_readings
from athlytics.plans.models.forecast import forecast_heart_rate
from athlytics.plans.models.profiles import cluster_by_effort
from athlytics.plans.models.response import fit_heart_rate_response, speed_correlation
from athlytics.sources.tables import read_silver

END_OF_TRAINING = datetime(2026, 4, 16)


def speed_heart_rate_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation between speed and heart rate for each athlete."""
    return speed_correlation(read_silver(spark, tables))


def heart_rate_response_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate how quickly and how strongly each athlete's heart rate responds to speed."""
    return fit_heart_rate_response(read_silver(spark, tables))


def heart_rate_forecast(
    spark: SparkSession, tables: str, train_before: datetime = END_OF_TRAINING
) -> DataFrame:
    """Predict heart rate ten readings ahead over the holdout period."""
    return forecast_heart_rate(read_silver(spark, tables), train_before)


def athlete_effort_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Group athletes into four clusters by mean speed and heart rate."""
    return cluster_by_effort(read_silver(spark, tables))


def sensor_anomaly_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute an anomaly score for each reading that passes the validation rules."""
    return score_readings(read_silver(spark, tables))
