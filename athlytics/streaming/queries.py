"""Queries that run a streaming job to completion over a directory of tables and return its output from scratch space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics.functions.times import DAY, HOUR, parse_event_time, period_index
from athlytics.plans.bronze.messages import to_keyed_messages
from athlytics.scratch import scratch_path
from athlytics.sources.replay import (
    balanced_batch_number,
    assign_broker_time_batches,
    replay,
)
from athlytics.sources.tables import (
    read_athletes,
    read_bronze,
    read_silver,
    read_table,
    stream_table,
)
from athlytics.sources.topic import send_to_folder, subscribe_to_folder
from athlytics.streaming.aggregates import MinuteFigures, NewestReadings, RedZoneAlerts
from athlytics.streaming.all_layers import run_medallion_pipeline
from athlytics.streaming.cleaning import LatenessGate, StreamingSilver, ResendFilter
from athlytics.streaming.gold import LiveMetrics, LivePodium
from athlytics.streaming.health import MonitoredIngestion, build_health_report
from athlytics.streaming.ingest import BronzeMessageIngestion, QuarantineSplit
from athlytics.streaming.job import StreamJob
from athlytics.streaming.silences import SilenceAlerts

PUBLISH_BATCHES = 2
MONITORED_BATCH_SECONDS = 6 * HOUR


def _run_to_completion(job: StreamJob, tables: str, name: str) -> DataFrame:
    job.start(stream_table(job.spark, tables, name)).awaitTermination()
    return job.read()


def _replay_in_batches(
    job: StreamJob, rows: DataFrame, time_column: Column
) -> DataFrame:
    replay(rows, balanced_batch_number(rows, time_column), job.start)
    return job.read()


def topic_to_bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the topic into bronze as JSON lines and return the parsed readings."""
    return _run_to_completion(
        BronzeMessageIngestion(spark, scratch_path(spark, "landing")),
        tables,
        "topic_messages",
    )


def producer_to_bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the readings in batches, ingest the topic after each batch, and return the bronze readings."""
    lake_path = scratch_path(spark, "lake")
    readings = read_bronze(spark, tables)
    consumer = BronzeMessageIngestion(spark, lake_path)
    for batch_no in range(PUBLISH_BATCHES):
        send_to_folder(
            to_keyed_messages(
                readings.filter(
                    F.pmod(F.hash("event_uuid"), PUBLISH_BATCHES) == batch_no
                )
            ),
            f"{lake_path}/topic",
        )
        consumer.start(
            subscribe_to_folder(spark, f"{lake_path}/topic")
        ).awaitTermination()
    return consumer.read()


def topic_to_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Run the topic through bronze and silver, and return the gold leaderboard."""
    messages = stream_table(spark, tables, "topic_messages")
    athletes = read_athletes(spark, tables)
    gold = run_medallion_pipeline(
        messages, athletes, scratch_path(spark, "lake"), "topic_silver", "topic_gold"
    )
    return gold.select(
        "event_uuid",
        "athlete_id",
        "name",
        "event_time",
        "speed_kph",
        "hr_bpm",
        "current_rank",
    )


def stream_quarantine_split(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the topic's messages and return the sinks each was routed to."""
    return _run_to_completion(
        QuarantineSplit(spark, scratch_path(spark, "split")), tables, "topic_messages"
    )


def stream_health_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the topic in six-hour batches of broker time and return each batch's health metrics."""
    topic = read_table(spark, tables, "topic_messages")
    job = MonitoredIngestion(spark, scratch_path(spark, "landing"), lambda since: topic)
    replay(
        assign_broker_time_batches(topic, MONITORED_BATCH_SECONDS),
        F.col("batch"),
        job.start,
    )
    return build_health_report(spark, job.folder)


def stream_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Return the bronze readings with duplicate packets removed."""
    return _run_to_completion(
        ResendFilter(spark, scratch_path(spark, "resends")), tables, "bronze_telemetry"
    )


def stream_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Build and return the silver table by replaying bronze in arrival order."""
    job = StreamingSilver(
        spark, scratch_path(spark, "silver"), read_athletes(spark, tables)
    )
    return _replay_in_batches(job, read_bronze(spark, tables), F.col("landed_at"))


def stream_late_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Replay bronze one arrival date at a time and return each batch's watermark and row counts."""
    job = LatenessGate(spark, scratch_path(spark, "lateness"))
    replay(read_bronze(spark, tables), period_index(F.col("landed_at"), DAY), job.start)
    return job.read()


def stream_sensor_silences(spark: SparkSession, tables: str) -> DataFrame:
    """Return open and closed alerts for sensors that were inactive for more than five minutes."""
    heartbeats = read_bronze(spark, tables).select("athlete_id", "landed_at")
    return _replay_in_batches(
        SilenceAlerts(spark, scratch_path(spark, "silences")),
        heartbeats,
        F.col("landed_at"),
    )


def stream_minute_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Return total and invalid row counts, latest event time and active sensors per event-time minute."""
    return _run_to_completion(
        MinuteFigures(spark, scratch_path(spark, "minutes")), tables, "bronze_telemetry"
    )


def stream_athlete_state(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest accepted reading for each athlete."""
    return _run_to_completion(
        NewestReadings(spark, scratch_path(spark, "newest")), tables, "bronze_telemetry"
    )


def stream_red_zone_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 30-second sliding windows in which an athlete's mean heart rate was in the top zone."""
    return _run_to_completion(
        RedZoneAlerts(spark, scratch_path(spark, "red-zone")),
        tables,
        "warehouse_telemetry",
    )


def stream_gold_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each reading's effort metrics by replaying silver in event-time order."""
    readings = read_silver(spark, tables).drop("location", "name", "country")
    return _replay_in_batches(
        LiveMetrics(spark, scratch_path(spark, "metrics")),
        readings,
        parse_event_time(F.col("timestamp")),
    )


def stream_live_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Return the readings with the top three speeds in each second."""
    return _run_to_completion(
        LivePodium(spark, scratch_path(spark, "podium")), tables, "warehouse_telemetry"
    )
