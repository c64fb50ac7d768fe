"""Ingestion health monitoring: per-batch throughput, backlog, latency and the status shown on the dashboard."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from athlytics.functions.times import (
    timestamp_literal,
    millis_between,
    parse_event_time,
    seconds_between,
)
from athlytics.sources.batch_log import BATCH_NO, BatchTable
from athlytics.streaming.ingest import BronzeMessageIngestion

LEDGER = (
    "messages bigint, undecodable bigint, newest_broker_time timestamp_ntz, device_delay_p50_ms bigint, "
    "device_delay_p95_ms bigint, processing_ms bigint, messages_per_second double, head_broker_time timestamp_ntz, "
    "backlog bigint, lag_seconds bigint, end_to_end_ms bigint, status string"
)
OFFSETS_SCHEMA = "partition_id bigint, msg_offset bigint, broker_time timestamp_ntz"

# Returns a snapshot of the topic's current messages. It may omit those older than the given broker timestamp.
TopicView = Callable[[datetime | None], DataFrame]


@dataclass(frozen=True)
class HealthThresholds:
    """A batch is LAGGING above `lag_seconds`, DEGRADED above either other threshold, and HEALTHY otherwise."""

    lag_seconds: int = 300
    end_to_end_ms: int = 60_000
    undecodable_share: float = 0.05


class MonitoredIngestion(BronzeMessageIngestion):
    """Ingests to bronze and records each batch's health once in `ledger`, using the topic's state after the write.

    `backlog` counts the messages past the ingested offsets, and `lag_seconds` is how far the latest of them is ahead
    of the latest ingested message. `end_to_end_ms` is the sum of the median device-to-broker delay, that lag and
    the batch processing time.
    """

    decoded_columns = ("timestamp",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: TopicView,
        thresholds: HealthThresholds = HealthThresholds(),
    ) -> None:
        super().__init__(spark, folder)
        self.topic, self.limits = topic, thresholds
        self.ledger = _ledger(spark, folder)
        self.positions = BatchTable(spark, f"{folder}/positions", OFFSETS_SCHEMA)

    def land(self, batch: DataFrame, batch_no: int) -> None:
        start_time = time.monotonic()
        super().land(batch, batch_no)
        processing_ms = max(1, round(1000 * (time.monotonic() - start_time)))
        offsets = self._advance(batch, batch_no)
        ingested_until = timestamp_literal(
            max((row.broker_time for row in offsets), default=None)
        )
        pending_messages = self.topic(
            batch.agg(F.min("broker_time")).first()[0]
        ).filter(_is_after_offsets(offsets))
        backlog, head_time = pending_messages.agg(
            F.count("*"), F.greatest(F.max("broker_time"), ingested_until)
        ).first()

        delay_ms = millis_between(
            parse_event_time(F.col("timestamp")), F.col("broker_time")
        )
        delay_percentiles = F.percentile_approx(
            F.when(delay_ms >= 0, delay_ms), [0.5, 0.95]
        )
        lag_seconds = seconds_between(ingested_until, timestamp_literal(head_time))
        batch_metrics = batch.agg(
            F.count("*").alias("messages"),
            F.count_if(F.isnull("line")).alias("undecodable"),
            F.max("broker_time").alias("newest_broker_time"),
            delay_percentiles[0].alias("device_delay_p50_ms"),
            delay_percentiles[1].alias("device_delay_p95_ms"),
            F.lit(processing_ms).cast("bigint").alias("processing_ms"),
            (1000 * F.count("*") / processing_ms).alias("messages_per_second"),
            timestamp_literal(head_time).alias("head_broker_time"),
            F.lit(backlog).cast("bigint").alias("backlog"),
            lag_seconds.alias("lag_seconds"),
            (
                F.zeroifnull(delay_percentiles[0]) + 1000 * lag_seconds + processing_ms
            ).alias("end_to_end_ms"),
        )
        self.ledger.write_once(
            batch_no, batch_metrics.withColumn("status", self._status())
        )

    def _advance(self, batch: DataFrame, batch_no: int) -> list[Row]:
        """Store and return the maximum ingested offset and broker timestamp for each topic partition."""
        previous_offsets = self.positions.read([batch_no - 1] if batch_no else [])
        by_partition = (
            batch.select(*previous_offsets.columns)
            .union(previous_offsets)
            .groupBy("partition_id")
        )
        self.positions.write_once(
            batch_no,
            by_partition.agg(
                *(F.max(name).alias(name) for name in previous_offsets.columns[1:])
            ),
        )
        return self.positions.read([batch_no]).collect()

    def _status(self) -> Column:
        is_slow = F.col("end_to_end_ms") > self.limits.end_to_end_ms
        has_high_error_rate = F.col(
            "undecodable"
        ) > self.limits.undecodable_share * F.col("messages")
        is_lagging = F.col("lag_seconds") > self.limits.lag_seconds
        return (
            F.when(is_lagging, "LAGGING")
            .when(is_slow | has_high_error_rate, "DEGRADED")
            .otherwise("HEALTHY")
        )


def build_health_report(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    idle_timeout_seconds: int = 300,
) -> DataFrame:
    """Return the per-batch metrics recorded by the `MonitoredIngestion` job in `folder`.

    No messages are read, and a batch's row never changes. If the job is not lagging and the topic's latest known
    message is older than `idle_timeout_seconds` at `as_of`, a final SILENT row with zero messages is appended.
    """
    metrics_table = _ledger(spark, folder)
    batches = metrics_table.batches()
    report = metrics_table.read_numbered(batches)
    is_stale = (
        seconds_between(F.col("head_broker_time"), timestamp_literal(as_of))
        > idle_timeout_seconds
    )
    idle_status = metrics_table.read_numbered(batches[-1:]).filter(
        is_stale & (F.col("status") != "LAGGING")
    )
    idle_status = idle_status.selectExpr(
        f"{BATCH_NO} + 1 AS {BATCH_NO}",
        "0 AS messages",
        "head_broker_time",
        "backlog",
        "'SILENT' AS status",
    )
    return report.unionByName(idle_status, allowMissingColumns=True).select(
        BATCH_NO, *report.columns[:-1]
    )


def _ledger(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, f"{folder}/ledger", LEDGER)


def _is_after_offsets(offsets: list[Row]) -> Column:
    """Match messages past `offsets`. Compares only with literals, so predicate pushdown skips ingested files."""
    if not offsets:
        return F.lit(True)
    offset_predicates = (
        f"(partition_id = {partition} AND msg_offset > {offset})"
        for partition, offset, _ in offsets
    )
    new_partition_predicate = " AND ".join(
        f"partition_id != {partition}" for partition, *_ in offsets
    )
    return F.expr(" OR ".join([*offset_predicates, new_partition_predicate]))
