"""Tables maintained by Spark's built-in stateful aggregation. Results do not depend on arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics.functions.effort import ZONE_LOWER_BOUNDS
from athlytics.functions.numbers import is_finite
from athlytics.functions.rules import is_invalid_reading
from athlytics.functions.times import (
    EPOCH,
    MINUTE,
    floor_time,
    timestamp_literal,
    period_index,
    period_start,
)
from athlytics.operators.dedup import nulls_last_key
from athlytics.plans.dashboard.sketches import distinct_sketch
from athlytics.plans.readings import timed, timed_readings
from athlytics.plans.silver.cleaning import accepted, cap_heart_rate
from athlytics.sources.batch_log import UpsertTable
from athlytics.streaming.job import StreamJob


class StreamingAggregate(StreamJob):
    """Upserts the groups updated by each batch. Rows hold totals rather than deltas, so replays are idempotent."""

    output_mode = "update"
    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/table", self.schema, self.key)

    def store(self, batch: DataFrame, batch_no: int) -> None:
        if self.table.changes.has(batch_no):
            # The upsert will skip this replayed batch, but Spark only commits state once a batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        self.table.upsert(batch, batch_no)

    def read(self) -> DataFrame:
        return self.table.current()


class MinuteFigures(StreamingAggregate):
    """Aggregates total and invalid rows, latest event time and approximate active sensors per event-time minute."""

    schema = (
        "window_start timestamp_ntz, row_count bigint, bad_rows bigint, latest_event_time timestamp_ntz, "
        "active_sensors bigint"
    )
    key = ("window_start",)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            timed(stream)
            .groupBy(floor_time(F.col("event_time"), MINUTE).alias("window_start"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_invalid_reading()).alias("bad_rows"),
                F.max("event_time").alias("latest_event_time"),
                F.hll_sketch_estimate(
                    distinct_sketch("athlete_id", register_bits=12)
                ).alias("active_sensors"),
            )
        )


class NewestReadings(StreamingAggregate):
    """Tracks each athlete's latest accepted reading by event time, with their reading count in `packets`."""

    schema = (
        "athlete_id string, event_uuid string, event_time timestamp_ntz, heart_rate double, speed double, "
        "location string, packets bigint"
    )
    key = ("athlete_id",)

    def transform(self, stream: DataFrame) -> DataFrame:
        value_columns = ("event_uuid", "heart_rate", "speed", "location", "event_time")
        latest_per_athlete = (
            timed_readings(accepted(stream))
            .withColumn("age", timestamp_literal(EPOCH) - F.col("event_time"))
            .groupBy("athlete_id")
            .agg(
                F.min(nulls_last_key(("age", *value_columns))).alias("newest"),
                F.count("*").alias("packets"),
            )
        )
        return cap_heart_rate(
            latest_per_athlete.select(
                "athlete_id", *(f"newest.{name}" for name in value_columns), "packets"
            )
        )


class RedZoneAlerts(StreamingAggregate):
    """Flags 30-second windows, sliding every 10 seconds, in which an athlete's mean heart rate is in the top zone."""

    SLIDE_SECONDS = 10
    SLIDES_PER_WINDOW = 3
    MIN_READINGS = 10

    schema = "athlete_id string, window_start timestamp_ntz, readings bigint, mean_heart_rate double"
    key = ("athlete_id", "window_start")

    def transform(self, stream: DataFrame) -> DataFrame:
        slide_index = period_index(F.col("event_time"), self.SLIDE_SECONDS)
        windows = (
            timed_readings(stream.filter(is_finite(F.col("heart_rate"))))
            .withColumn(
                "slide",
                F.explode(
                    F.sequence(slide_index - self.SLIDES_PER_WINDOW + 1, slide_index)
                ),
            )
            .groupBy(
                "athlete_id",
                period_start(F.col("slide"), self.SLIDE_SECONDS).alias("window_start"),
            )
            .agg(
                F.count("*").alias("readings"),
                F.avg("heart_rate").alias("mean_heart_rate"),
                F.max("heart_rate").alias("peak"),
            )
        )
        # A late reading can lower the mean and retract an alert, so store every window that may have triggered one.
        return windows.filter(
            (F.col("readings") >= self.MIN_READINGS)
            & (F.col("peak") >= ZONE_LOWER_BOUNDS[-1])
        )

    def read(self) -> DataFrame:
        return self.table.current().filter(
            F.col("mean_heart_rate") >= ZONE_LOWER_BOUNDS[-1]
        )
