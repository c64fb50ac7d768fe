"""Streaming ingestion from the telemetry topic into the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics.functions.json_text import to_single_line
from athlytics.functions.rules import exceeds_max_heart_rate
from athlytics.plans.silver.cleaning import accepted
from athlytics.schema import MESSAGE_SCHEMA, READING_SCHEMA, READING_COLUMNS
from athlytics.scratch import cached
from athlytics.sources.batch_log import BatchTable
from athlytics.sources.bronze import STATUS_MALFORMED, parse_readings
from athlytics.sources.topic import decode_messages
from athlytics.streaming.job import StreamJob


class BronzeMessageIngestion(StreamJob):
    """Writes each message that is a JSON object to `bronze` as one line, preserving all keys and values.

    Other messages go to `quarantine` with their raw bytes and do not fail the job.
    """

    # Parsed columns that a subclass needs in each batch.
    decoded_columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.bronze = BatchTable(spark, f"{folder}/bronze", "line string", "text")
        self.quarantine = BatchTable(spark, f"{folder}/undecodable", MESSAGE_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        is_json_object = F.col("status") != STATUS_MALFORMED
        payload_columns = {
            "line": F.when(is_json_object, F.col("line")),
            "msg_value": F.when(~is_json_object, F.col("msg_value")),
        }
        return (
            decode_messages(stream)
            .withColumns(payload_columns)
            .select(*stream.columns, *self.decoded_columns, "line")
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        with cached(batch):
            self.land(batch, batch_no)

    def land(self, batch: DataFrame, batch_no: int) -> None:
        line = F.col("line")
        self.bronze.write_once(
            batch_no,
            batch.filter(line.isNotNull()).select(to_single_line(line).alias("line")),
        )
        self.quarantine.write_once(batch_no, batch.filter(line.isNull()))

    def read(self) -> DataFrame:
        return parse_readings(self.bronze.read(), "line").select(*READING_COLUMNS)


class QuarantineSplit(StreamJob):
    """Routes each message to `accepted` or `quarantine`, or to both if its heart rate only needs capping."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        metadata_schema = "partition_id bigint, msg_offset bigint, reason string"
        self.accepted = BatchTable(
            spark, f"{folder}/accepted", f"{READING_SCHEMA}, {metadata_schema}"
        )
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", f"{MESSAGE_SCHEMA}, reason string"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        reason = (
            F.when(F.col("status") == STATUS_MALFORMED, STATUS_MALFORMED)
            .when(F.isnull("event_uuid"), "missing_uuid")
            .when(F.isnull("heart_rate"), "missing_hr")
            .when(exceeds_max_heart_rate(), "hr_over_limit")
        )
        classified = (
            decode_messages(stream).withColumn("reason", reason).drop("line", "status")
        )
        return classified.withColumn(
            "msg_value", F.when(F.isnotnull("reason"), F.col("msg_value"))
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        with cached(batch):
            self.accepted.write_once(batch_no, accepted(batch))
            self.quarantine.write_once(batch_no, batch.filter(F.isnotnull("reason")))

    def read(self) -> DataFrame:
        """Return one row per message and `sink`, with the quarantine `reason`, if any."""
        accepted_messages, quarantined_messages = (
            table.read().select(
                F.lit(sink).alias("sink"), "partition_id", "msg_offset", "reason"
            )
            for sink, table in (
                ("accepted", self.accepted),
                ("quarantine", self.quarantine),
            )
        )
        return accepted_messages.unionByName(quarantined_messages)
