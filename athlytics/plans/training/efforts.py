"""Peak performance metrics: highest accelerations and best sustained speeds."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from athlytics.functions.effort import KPH_PER_METRE_PER_SECOND
from athlytics.functions.rules import in_sensor_range
from athlytics.operators.series import BoundedWindow
from athlytics.operators.top import top_n_per_group
from athlytics.plans.gold.metrics import with_effort
from athlytics.plans.readings import (
    athlete_series,
    event_date,
    has_previous_within,
    timed_readings,
)


def peak_accelerations(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` athletes by peak acceleration between two valid readings, with the time of the peak."""
    is_valid = (
        in_sensor_range(F.col("speed"))
        & in_sensor_range(F.col("prev_speed"))
        & (F.col("elapsed_ms") > 0)
    )
    peaks = (
        with_effort(silver, timed_readings)
        .filter(is_valid)
        .groupBy(event_date(), "athlete_id")
        .agg(
            F.min_by(
                "event_time", F.struct(-F.col("acceleration_kph_s"), "event_time")
            ).alias("peak_time"),
            F.max("acceleration_kph_s").alias("peak_kph_s"),
        )
    )
    top_peaks = top_n_per_group(
        peaks, "event_date", [F.desc("peak_kph_s"), "athlete_id"], top_n, place="place"
    )
    peak_m_s2 = (F.col("peak_kph_s") / KPH_PER_METRE_PER_SECOND).alias("peak_m_s2")
    return top_peaks.select(
        "event_date", "place", "athlete_id", "peak_time", "peak_kph_s", peak_m_s2
    )


def best_efforts(
    silver: DataFrame,
    window_sizes: Sequence[int] = (10, 30, 60),
    max_gap_seconds: int = 10,
) -> DataFrame:
    """Return each athlete's best mean speed over `window_sizes` consecutive readings at most `max_gap_seconds` apart."""

    def filter_valid_readings(df: DataFrame) -> DataFrame:
        return timed_readings(df.filter(in_sensor_range(F.col("speed"))))

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        row_number = F.row_number().over(window)
        segment_start = F.max(
            F.when(~has_previous_within(window, max_gap_seconds), row_number)
        ).over(window)
        # Spark recomputes a sliding frame's sum for each row, so build long windows from short block sums.
        block_size = math.gcd(*window_sizes)
        block_sum = F.sum("speed").over(window.rowsBetween(1 - block_size, 0))
        block_sums = [
            F.lag(block_sum, offset).over(window)
            for offset in range(0, max(window_sizes), block_size)
        ]
        means = {
            f"mean_{size}": sum(block_sums[: size // block_size]) / size
            for size in window_sizes
        }
        return {"unbroken": row_number - segment_start + 1, **means}

    series = athlete_series(
        silver,
        filter_valid_readings,
        BoundedWindow(build_rolling_columns, before=max(window_sizes) - 1),
    )
    efforts = (
        F.struct(
            F.lit(size).alias("effort_length"), F.col(f"mean_{size}").alias("mean")
        )
        for size in window_sizes
    )
    return (
        series.rows.select("athlete_id", "unbroken", F.inline(F.array(*efforts)))
        .filter(F.col("unbroken") >= F.col("effort_length"))
        .groupBy("athlete_id", "effort_length")
        .agg(F.count("*").alias("stretches"), F.max("mean").alias("best_mean_speed"))
    )
