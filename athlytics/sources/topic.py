"""Kafka source and sink for the telemetry topic, plus a Parquet directory that can stand in for it.
Jobs accept any DataFrame with the message schema.

Reading from or writing to a broker requires Spark's `spark-sql-kafka-0-10` package on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics.functions.json_text import decode_utf8
from athlytics.functions.times import EPOCH, as_utc
from athlytics.schema import MESSAGE_SCHEMA
from athlytics.sources.bronze import parse_readings
from athlytics.sources.tables import read_or_empty, stream_files

TOPIC = "athlete_telemetry"
# `monotonically_increasing_id` stores the row number within each partition in its lower 33 bits.
ROW_ID_STRIDE = 2**33


def kafka_options(
    bootstrap_servers: str, client_settings: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Build Kafka connector options. `client_settings` are native Kafka properties, such as `security.protocol`."""
    settings = {"bootstrap.servers": bootstrap_servers, **(client_settings or {})}
    return {f"kafka.{name}": value for name, value in settings.items()}


def read_client_settings(path: Path) -> dict[str, str]:
    """Parse the `name=value` lines of a Kafka properties file. Using a file keeps credentials off the command line."""
    lines = (line.strip() for line in path.read_text(encoding="utf-8").splitlines())
    settings = (
        line.partition("=") for line in lines if line and not line.startswith("#")
    )
    return {name.strip(): value.strip() for name, _, value in settings}


def subscribe(
    spark: SparkSession,
    options: Mapping[str, str],
    topic: str = TOPIC,
    max_offsets_per_trigger: int = 10_000_000,
) -> DataFrame:
    """Stream messages from the topic, starting at the earliest offsets unless resuming from a checkpoint."""
    reader = spark.readStream.format("kafka").options(
        **options,
        subscribe=topic,
        startingOffsets="earliest",
        maxOffsetsPerTrigger=max_offsets_per_trigger,
    )
    return normalize_kafka_records(reader.load())


def read_retained(
    spark: SparkSession,
    options: Mapping[str, str],
    topic: str = TOPIC,
    since: datetime | None = None,
) -> DataFrame:
    """Batch-read the messages the broker currently retains, starting at broker timestamp `since`."""
    start_ms = ((since or EPOCH) - EPOCH) // timedelta(milliseconds=1)
    reader = spark.read.format("kafka").options(**options, subscribe=topic)
    return normalize_kafka_records(
        reader.options(
            startingTimestamp=start_ms, startingOffsetsByTimestampStrategy="latest"
        ).load()
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read messages from a Parquet-backed topic. Raise if the files lack any message schema column."""
    messages = read_or_empty(spark, folder, MESSAGE_SCHEMA)
    if messages.inputFiles() and (
        missing_columns := set(messages.columns).difference(
            spark.read.parquet(folder).columns
        )
    ):
        raise ValueError(
            f"{folder} holds no messages: it lacks {', '.join(sorted(missing_columns))}"
        )
    return messages


def subscribe_to_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream messages from a Parquet-backed topic, as `subscribe` does from Kafka."""
    return stream_files(spark, folder, read_folder(spark, folder).schema.toDDL())


def normalize_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        as_utc(F.col("timestamp")).alias("broker_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def send(messages: DataFrame, options: Mapping[str, str], topic: str = TOPIC) -> None:
    """Publish each `msg_key` and `msg_value` to Kafka, blocking until all messages are delivered."""
    records = messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )
    records.write.save(format="kafka", mode="append", topic=topic, **options)


def send_to_folder(messages: DataFrame, folder: str) -> None:
    """Publish to a Parquet-backed topic. Each task appends to its own topic partition, starting at the next offset."""
    # Safe to broadcast: one row per topic partition, bounded by the task count of the largest write.
    last_offsets = (
        read_folder(messages.sparkSession, folder)
        .groupBy("partition_id")
        .agg(F.max("msg_offset").alias("end"))
    )
    position_columns = {
        "partition_id": F.spark_partition_id().cast("bigint"),
        "row": F.monotonically_increasing_id() % ROW_ID_STRIDE,
    }
    records = (
        messages.withColumns(position_columns)
        .join(F.broadcast(last_offsets), "partition_id", "left")
        .select(
            "partition_id",
            (F.zeroifnull(F.col("end") + 1) + F.col("row")).alias("msg_offset"),
            as_utc(F.current_timestamp()).alias("broker_time"),
            F.col("msg_key").cast("binary"),
            F.col("msg_value").cast("binary"),
        )
    )
    records.write.parquet(folder, mode="append")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded payload as `line` (null if not valid UTF-8), the parsed reading columns and the parse `status`."""
    return parse_readings(
        messages.withColumn("line", decode_utf8(F.col("msg_value"))), "line"
    )
