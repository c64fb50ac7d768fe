"""Operations dashboard data: health metrics, latest readings and live totals."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from athlytics.functions.numbers import clamp
from athlytics.functions.rules import MAX_SPEED
from athlytics.functions.times import timestamp_literal, seconds_between
from athlytics.operators.dedup import deduplicate_by_key
from athlytics.operators.skew import limit_fan_in
from athlytics.plans.readings import with_event_time
from athlytics.plans.silver.cleaning import accepted, filter_new_events
from athlytics.scratch import materialize
from athlytics.sources.topic import decode_messages

# The operator feed flags a heart rate as an outlier only above this threshold, which is well above the silver cap.
DISPLAY_OUTLIER_BPM = 250


def compute_health_metrics(
    spark: SparkSession, silver_table: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute total rows, the latest reading's lag behind `as_of` (default: now) and active sensors in one scan."""
    latest_event_time = F.max("event_time")
    return with_event_time(spark.table(silver_table)).agg(
        F.count("*").alias("total_rows"),
        latest_event_time.alias("latest_event_time"),
        seconds_between(
            latest_event_time, timestamp_literal(as_of or datetime.now(UTC))
        ).alias("lag_seconds"),
        F.count_distinct("athlete_id").alias("active_sensors"),
    )


def newest(silver: DataFrame, n: int) -> DataFrame:
    """Return the latest `n` rows, ranked in `place`. Sorts by parsed time, so malformed timestamps sort last."""
    order_by = [F.desc("event_time"), F.asc("event_uuid")]
    latest_df = with_event_time(limit_fan_in(silver)).orderBy(*order_by).limit(n)
    return latest_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def with_display_status(readings: DataFrame) -> DataFrame:
    """Prepare raw readings for the operator feed: clamp speed to the sensor's range and classify the heart rate."""
    heart_rate = F.col("heart_rate")
    speed = F.col("speed")
    clamped_speed = clamp(speed, 0.0, MAX_SPEED)
    hr_status = (
        F.when(heart_rate.isNull() | F.isnan(heart_rate) | (heart_rate == 0), "missing")
        .when(heart_rate > DISPLAY_OUTLIER_BPM, "outlier")
        .otherwise("normal")
    )
    return readings.select(
        "event_uuid",
        "athlete_id",
        "heart_rate",
        clamped_speed.alias("speed_kph"),
        F.coalesce(clamped_speed != speed, F.lit(False)).alias("speed_clamped"),
        hr_status.alias("hr_status"),
    )


def batch_and_live_totals(silver: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each athlete's silver events and the topic events not yet loaded, without double counting."""
    topic_events = deduplicate_by_key(
        accepted(decode_messages(messages)), "event_uuid", ("timestamp", "athlete_id")
    )
    topic_events = materialize(topic_events, "on-topic")
    new_events = filter_new_events(topic_events, silver, topic_events)
    live_events = new_events.select(
        "athlete_id", "timestamp", F.lit(True).alias("live")
    )
    batch_events = silver.select("athlete_id", "timestamp", F.lit(False).alias("live"))
    return (
        with_event_time(batch_events.unionByName(live_events))
        .groupBy("athlete_id")
        .agg(
            F.count_if(~F.col("live")).alias("batch_events"),
            F.count_if("live").alias("live_events"),
            F.max("event_time").alias("latest_event_time"),
        )
    )
