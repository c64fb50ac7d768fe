"""Per-second and hourly speed leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from athlytics.functions.effort import ranked_speed
from athlytics.functions.numbers import is_finite
from athlytics.functions.times import HOUR, period_index, period_start
from athlytics.operators.series import Series
from athlytics.operators.sessions import find_consecutive_runs
from athlytics.operators.skew import SizeHints, Transform, unchanged
from athlytics.plans.readings import finite_readings, timed_readings


def with_ranking_columns(readings: DataFrame) -> DataFrame:
    """Add the partition key (`second_no`) and sort key (`speed_kph`) used to rank readings."""
    return readings.withColumns(
        {
            "second_no": period_index(F.col("event_time"), 1),
            "speed_kph": ranked_speed(F.col("speed")),
        }
    )


def per_second_series(
    source: DataFrame, prepare: Transform = unchanged, sizes: SizeHints | None = None
) -> Series:
    """Return the readings as a series partitioned by clock second and ordered by speed."""
    order_by = ("speed_kph", "event_uuid")
    return Series.of(
        source,
        "second_no",
        order_by,
        lambda df: with_ranking_columns(prepare(df)),
        sizes=sizes,
    )


def rank_within_seconds(
    source: DataFrame, prepare: Transform = unchanged, sizes: SizeHints | None = None
) -> DataFrame:
    """Add `current_rank`, the dense rank by speed within the clock second, and `second_start`."""
    ranked = (
        per_second_series(source, prepare, sizes).with_dense_rank("current_rank").rows
    )
    return ranked.withColumn("second_start", period_start(F.col("second_no"), 1))


def hourly_ranks(silver: DataFrame) -> DataFrame:
    """Rank athletes by top speed in each hour, and include their rank in the previous hour."""

    def aggregate_top_speeds(df: DataFrame) -> DataFrame:
        grouped = finite_readings(df).groupBy(
            period_index(F.col("event_time"), HOUR).alias("hour_no"), "athlete_id"
        )
        return grouped.agg(ranked_speed(F.max("speed")).alias("top_speed_kph"))

    hourly_series = Series.of(
        silver, "hour_no", ("top_speed_kph", "athlete_id"), aggregate_top_speeds
    ).computed_once()
    # Each athlete has at most one row per hour, so window partitions stay small regardless of event volume.
    previous_hour_window = (
        Window.partitionBy("athlete_id").orderBy("hour_no").rangeBetween(-1, -1)
    )
    return hourly_series.with_dense_rank("hour_rank").rows.select(
        period_start(F.col("hour_no"), HOUR).alias("hour_start"),
        "athlete_id",
        "top_speed_kph",
        "hour_rank",
        F.max("hour_rank").over(previous_hour_window).alias("previous_rank"),
    )


def find_lead_streaks(silver: DataFrame) -> DataFrame:
    """Return each run of consecutive seconds in which an athlete ranked first, including ties."""

    def filter_eligible_readings(df: DataFrame) -> DataFrame:
        return timed_readings(df.filter(is_finite(F.col("speed"))))

    leaders = rank_within_seconds(silver, filter_eligible_readings).filter(
        F.col("current_rank") == 1
    )
    return find_consecutive_runs(
        leaders, "athlete_id", "second_no", F.col("speed_kph")
    ).select(
        "athlete_id",
        period_start(F.col("first"), 1).alias("start_second"),
        period_start(F.col("last"), 1).alias("end_second"),
        (F.col("last") - F.col("first") + 1).alias("seconds_led"),
        F.col("peak").alias("top_speed_kph"),
    )
