"""Dashboard queries, run against a directory of tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from athlytics.plans.dashboard import distributions, operations, sketches
from athlytics.scratch import scratch_path
from athlytics.sources.tables import read_bronze, read_silver, read_table

END_OF_HISTORY = datetime(2026, 4, 20)


def ops_dashboard_refresh(
    spark: SparkSession, tables: str, as_of: datetime = END_OF_HISTORY
) -> DataFrame:
    """Return the row count, data lag and active sensor count of the silver table."""
    read_silver(spark, tables).createOrReplaceTempView("dashboard_telemetry")
    return operations.compute_health_metrics(spark, "dashboard_telemetry", as_of)


def latest_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten latest silver rows for the inspector."""
    latest_df = operations.newest(read_silver(spark, tables), 10)
    return latest_df.select(
        "place", "event_uuid", "timestamp", "name", "speed", "heart_rate", "location"
    )


def latest_scatter_points(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 500 latest speed and heart rate points, including anomalies."""
    return operations.newest(read_silver(spark, tables), 500).select(
        "event_uuid", "name", "speed", "heart_rate"
    )


def reading_display_status(spark: SparkSession, tables: str) -> DataFrame:
    """Prepare raw readings for the operator feed."""
    return operations.with_display_status(read_bronze(spark, tables))


def batch_and_live_serving(spark: SparkSession, tables: str) -> DataFrame:
    """Count events per athlete across the stored history and the messages that no batch has loaded yet."""
    messages = read_table(spark, tables, "topic_messages")
    return operations.batch_and_live_totals(read_silver(spark, tables), messages)


def country_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Return totals by country and day, with subtotals and a grand total."""
    return distributions.totals_by_country(read_silver(spark, tables))


def speed_heart_rate_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Build a 2D histogram of speed and heart rate over the full silver table."""
    return distributions.scatter_grid(read_silver(spark, tables))


def scatter_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Return a uniform, deterministic sample of up to 500 points per country."""
    return distributions.sample_by_country(read_silver(spark, tables))


def approx_active_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Store hourly sketches, and use them to estimate distinct sensors and events per hour, per day and overall."""
    summaries = sketches.store_hourly_summaries(
        read_bronze(spark, tables), scratch_path(spark, "summaries")
    )
    return sketches.activity_by_period(summaries)


def approx_reading_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate percentiles of heart rate and speed per country."""
    return sketches.quantiles_by_country(read_silver(spark, tables))


def approx_busiest_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the most frequent ids (heavy hitters) in the feed, with approximate counts."""
    return sketches.busiest_sensors(read_bronze(spark, tables))
