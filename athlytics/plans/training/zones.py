"""Distribution of readings by training zone and movement status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from athlytics.functions.effort import heart_rate_zone
from athlytics.operators.series import BoundedWindow
from athlytics.plans.gold.metrics import LOOKBACK_ROWS, smooth_heart_rate, with_effort
from athlytics.plans.readings import (
    WORKOUT_GAP_SECONDS,
    athlete_series,
    event_date,
    finite_readings,
    has_previous_within,
)


def _share_within(partition_col: str) -> Column:
    return F.col("readings") / F.sum("readings").over(Window.partitionBy(partition_col))


def zone_shares(silver: DataFrame) -> DataFrame:
    """Return the count and share of each athlete's readings by training zone."""
    return (
        with_effort(silver, finite_readings)
        .groupBy("athlete_id", "training_zone")
        .agg(F.count("*").alias("readings"))
        .withColumn("share", _share_within("athlete_id"))
    )


def movement_shares(silver: DataFrame) -> DataFrame:
    """Return the count and share of each day's readings by movement status (accelerating, braking or steady)."""
    return (
        with_effort(silver, finite_readings)
        .groupBy(event_date(), "movement_status")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("athlete_id").alias("athletes"),
        )
        .withColumn("share", _share_within("event_date"))
    )


def find_zone_episodes(silver: DataFrame) -> DataFrame:
    """Return each athlete's numbered zone episodes with the previous zone. A zone change or long gap ends an episode."""

    def build_zone_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "zone_no": heart_rate_zone(smooth_heart_rate(window)),
            "previous_zone_no": F.when(
                has_previous_within(window, WORKOUT_GAP_SECONDS),
                F.lag("zone_no").over(window),
            ),
        }

    is_episode_start = ~F.col("zone_no").eqNullSafe(F.col("previous_zone_no"))
    series = athlete_series(
        silver,
        finite_readings,
        BoundedWindow(build_zone_columns, before=LOOKBACK_ROWS + 1),
    )
    # Treat each reading as a one-row episode, so the partial and final aggregations can use the same expressions.
    initial_episodes = series.with_columns(
        start_time=F.col("event_time"),
        end_time=F.col("event_time"),
        readings=F.lit(1),
        from_zone_no=F.when(is_episode_start, F.col("previous_zone_no")),
    )
    agg_funcs = {
        "zone_no": F.max,
        "start_time": F.min,
        "end_time": F.max,
        "readings": F.sum,
        "from_zone_no": F.max,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    partial_episodes = initial_episodes.summarise_runs(
        "episode_no", is_episode_start, *agg_exprs
    )
    return partial_episodes.groupBy("athlete_id", "episode_no").agg(*agg_exprs)
