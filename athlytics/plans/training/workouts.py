"""Workout and daily training metrics: effort, rest, fatigue and the weekly baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from athlytics.functions.times import interval_literal, period_index, seconds_between
from athlytics.operators.sessions import sessionize_buckets
from athlytics.operators.skew import Salting
from athlytics.plans.readings import (
    WORKOUT_GAP_SECONDS,
    event_date,
    finite_readings,
    plausible_readings,
)


def _sum_and_count(col_name: str) -> tuple[Column, Column]:
    return F.sum(col_name).alias(f"{col_name}_sum"), F.count(col_name).alias(
        f"{col_name}_count"
    )


def summarise_workouts(silver: DataFrame) -> DataFrame:
    """Sessionize each athlete's readings into workouts, with effort metrics and rest time since the previous one."""

    def mean_from_partials(col_name: str) -> Column:
        return F.try_divide(F.sum(f"{col_name}_sum"), F.sum(f"{col_name}_count")).alias(
            f"mean_{col_name}"
        )

    buckets = sessionize_buckets(
        finite_readings(silver),
        "athlete_id",
        "event_time",
        WORKOUT_GAP_SECONDS,
        F.count("*").alias("readings"),
        F.max("heart_rate").alias("max_heart_rate"),
        *_sum_and_count("heart_rate"),
        *_sum_and_count("speed"),
    )
    summaries = buckets.groupBy("athlete_id", "start_time", "end_time").agg(
        F.sum("readings").alias("readings"),
        mean_from_partials("heart_rate"),
        F.max("max_heart_rate").alias("max_heart_rate"),
        mean_from_partials("speed"),
    )
    previous_end = F.lag("end_time").over(
        Window.partitionBy("athlete_id").orderBy("start_time")
    )
    return summaries.withColumn(
        "rest_seconds", seconds_between(previous_end, F.col("start_time"))
    )


def fatigue_drift(silver: DataFrame, min_duration_seconds: int = 60) -> DataFrame:
    """Compare efficiency (speed / heart rate) between the halves of each workout. A ratio below 1 indicates fatigue."""

    def assign_buckets(df: DataFrame) -> DataFrame:
        return plausible_readings(df).withColumn(
            "bucket", period_index(F.col("event_time"), WORKOUT_GAP_SECONDS)
        )

    def efficiency(in_half: Column) -> Column:
        return F.sum(F.when(in_half, F.col("speed"))) / F.sum(
            F.when(in_half, F.col("heart_rate"))
        )

    start_time = F.col("start_time")
    event_time = F.col("event_time")
    end_time = F.col("end_time")
    buckets = sessionize_buckets(
        plausible_readings(silver), "athlete_id", "event_time", WORKOUT_GAP_SECONDS
    )
    eligible_buckets = buckets.filter(
        end_time - start_time >= interval_literal(min_duration_seconds)
    )
    in_first_half = event_time - start_time < end_time - event_time
    return (
        Salting.of(silver, ["athlete_id", "bucket"], assign_buckets)
        .join(assign_buckets(silver), eligible_buckets, spread_by="event_uuid")
        .groupBy("athlete_id", "start_time", "end_time")
        .agg(
            efficiency(in_first_half).alias("first_efficiency"),
            efficiency(~in_first_half).alias("second_efficiency"),
        )
        .withColumn(
            "efficiency_ratio", F.try_divide("second_efficiency", "first_efficiency")
        )
    )


def daily_trend(silver: DataFrame) -> DataFrame:
    """Return each athlete's daily metrics, with rolling aggregates over the seven calendar days ending on that date."""
    daily_stats = (
        finite_readings(silver)
        .groupBy("athlete_id", event_date())
        .agg(
            F.count("*").alias("readings"),
            F.max("speed").alias("max_speed"),
            *_sum_and_count("heart_rate"),
        )
    )
    week_window = (
        Window.partitionBy("athlete_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    week_mean = F.try_divide(
        F.sum("heart_rate_sum").over(week_window),
        F.sum("heart_rate_count").over(week_window),
    )
    return daily_stats.select(
        "athlete_id",
        "event_date",
        "readings",
        F.try_divide("heart_rate_sum", "heart_rate_count").alias("mean_heart_rate"),
        "max_speed",
        F.sum("readings").over(week_window).alias("week_readings"),
        week_mean.alias("week_mean_heart_rate"),
        F.count("*").over(week_window).cast("int").alias("week_active_days"),
    )
