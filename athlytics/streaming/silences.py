"""Sensor inactivity alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from athlytics.functions.times import MINUTE, interval_literal
from athlytics.operators.sessions import sessionize_buckets
from athlytics.plans.readings import drop_null_athlete_ids
from athlytics.scratch import cached
from athlytics.sources.batch_log import UpsertTable
from athlytics.streaming.job import ArrivalOrderedJob


class SilenceAlerts(ArrivalOrderedJob):
    """Opens an alert when a sensor is inactive for longer than the timeout, and closes it when the sensor resumes.

    Batches must be in arrival order. The latest `landed_at` across all rows serves as the current time, so a replay
    raises the same alerts as the live run. Open alerts have a null `resumed_at`.
    """

    SENSORS = "athlete_id string, last_seen timestamp_ntz, is_silent boolean"
    ALERTS = "athlete_id string, last_seen timestamp_ntz, resumed_at timestamp_ntz"

    def __init__(
        self, spark: SparkSession, folder: str, timeout_seconds: int = 5 * MINUTE
    ) -> None:
        super().__init__(spark, folder)
        self.limit_seconds = timeout_seconds
        self.sensors = UpsertTable(
            spark, f"{folder}/sensors", self.SENSORS, ["athlete_id"]
        )
        self.alerts = UpsertTable(
            spark, f"{folder}/alerts", self.ALERTS, ["athlete_id", "last_seen"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("athlete_id", "landed_at")

    def store_in_order(self, batch: DataFrame, batch_no: int) -> None:
        heartbeats = batch.select(
            "athlete_id",
            F.col("landed_at").alias("last_seen"),
            F.lit(False).alias("is_silent"),
        )
        with cached(
            self._changed_spells(heartbeats, self.sensors.current(batch_no))
        ) as sessions:
            self.alerts.upsert(sessions.filter("is_silent"), batch_no)
            self.sensors.upsert(sessions.filter(F.isnull("resumed_at")), batch_no)

    def read(self) -> DataFrame:
        return self.alerts.current()

    def _changed_spells(self, batch: DataFrame, sensor_state: DataFrame) -> DataFrame:
        """Return each activity session's end, resume time and inactivity flag, excluding unchanged open alerts."""
        heartbeats = drop_null_athlete_ids(batch).unionByName(sensor_state)
        was_silent = F.max("is_silent").alias("was_silent")
        buckets = sessionize_buckets(
            heartbeats, "athlete_id", "last_seen", self.limit_seconds, was_silent
        )
        latest_arrival = batch.agg(F.max("last_seen")).scalar()
        return (
            buckets.groupBy(
                "athlete_id", "start_time", F.col("end_time").alias("last_seen")
            )
            .agg(F.max("was_silent").alias("was_silent"))
            .withColumn(
                "resumed_at",
                F.lead("start_time").over(
                    Window.partitionBy("athlete_id").orderBy("start_time")
                ),
            )
            .withColumn(
                "is_silent",
                latest_arrival - F.col("last_seen")
                > interval_literal(self.limit_seconds),
            )
            .filter(~F.col("was_silent") | F.isnotnull("resumed_at"))
        )
