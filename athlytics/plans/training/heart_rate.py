"""Smoothed and expected heart rates for every reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from athlytics.functions.effort import (
    HEART_RATE_SMOOTHING_FACTOR,
    steady_state_heart_rate,
)
from athlytics.functions.numbers import is_finite
from athlytics.functions.times import interval_literal, period_index
from athlytics.operators.series import BoundedWindow, Series, running_sum
from athlytics.operators.smoothing import smooth_exponentially
from athlytics.plans.readings import (
    WORKOUT_GAP_SECONDS,
    athlete_series,
    finite_readings,
    has_previous_within,
    timed_readings,
)

ID_COLUMNS = ("event_uuid", "athlete_id", "event_time")


def trailing_mean(silver: DataFrame, seconds: int = 10) -> DataFrame:
    """Each reading's mean heart rate over the athlete's last `seconds`, both ends included.

    A sliding frame is summed anew for every row, which is quadratic for an id that many devices send under.
    Here time is cut into blocks as long as the frame. A frame is then the head of the reading's own block plus
    the tail of the block before, and both are running sums, with no subtraction to lose precision in.
    """

    def in_blocks(rows: DataFrame) -> DataFrame:
        # Each reading comes twice: itself, and an echo at the last moment that it is still in a frame.
        both = finite_readings(rows).withColumn(
            "is_echo", F.explode(F.array(F.lit(False), F.lit(True)))
        )
        moment = F.when(
            F.col("is_echo"), F.col("event_time") + interval_literal(seconds)
        ).otherwise(F.col("event_time"))
        block = F.concat_ws(":", period_index(moment, seconds), "athlete_id")
        identity = (
            F.when(~F.col("is_echo"), F.col(name)).alias(name) for name in ID_COLUMNS
        )
        place = (
            block.alias("block"),
            moment.alias("moment"),
            F.xxhash64("event_uuid").alias("lot"),
        )
        return both.select(*identity, "heart_rate", "is_echo", *place)

    is_echo = F.col("is_echo")
    measures = {
        "rows": F.lit(1),
        "values": F.isnotnull("heart_rate").cast("int"),
        "beats": F.col("heart_rate"),
    }
    heads = {
        f"head_{name}": running_sum(F.when(~is_echo, value), ties=True)
        for name, value in measures.items()
    }
    tails = {
        f"tail_{name}": running_sum(F.when(is_echo, value), backward=True, ties=True)
        for name, value in measures.items()
    }
    rows, values, beats = (
        F.zeroifnull(f"head_{name}") + F.zeroifnull(f"tail_{name}") for name in measures
    )
    return (
        Series.of(silver, "block", ("moment", "lot"), in_blocks)
        .with_running(**heads, **tails)
        .rows.filter(~is_echo)
        .select(
            *ID_COLUMNS,
            rows.alias("frame_rows"),
            F.try_divide(beats, values).alias("smooth_heart_rate"),
        )
    )


def exponential_moving_average(
    silver: DataFrame, rate: float = HEART_RATE_SMOOTHING_FACTOR
) -> DataFrame:
    """The exponential moving average of each athlete's heart rate, which never restarts."""

    def measured(rows: DataFrame) -> DataFrame:
        return timed_readings(rows.filter(is_finite(F.col("heart_rate")))).select(
            *ID_COLUMNS, "heart_rate"
        )

    series = athlete_series(silver, measured)
    return smooth_exponentially(
        series, "ema_heart_rate", F.col("heart_rate"), F.lit(rate)
    ).drop("heart_rate")


def check_against_speed(silver: DataFrame, tolerance_bpm: float = 30) -> DataFrame:
    """The heart rate that the workout's speed so far would explain, and whether the reading is far from it."""

    def measured(rows: DataFrame) -> DataFrame:
        complete = rows.filter(
            is_finite(F.col("heart_rate")) & is_finite(F.col("speed"))
        )
        return timed_readings(complete).select(*ID_COLUMNS, "heart_rate", "speed")

    def response(history: WindowSpec) -> dict[str, Column]:
        return {
            "response": F.when(
                has_previous_within(history, WORKOUT_GAP_SECONDS),
                HEART_RATE_SMOOTHING_FACTOR,
            ).otherwise(1.0)
        }

    series = athlete_series(silver, measured, BoundedWindow(response, before=1))
    target = steady_state_heart_rate(F.col("speed"))
    expected = smooth_exponentially(
        series, "expected_heart_rate", target, F.col("response")
    )
    is_anomaly = (
        F.round(F.abs(F.col("heart_rate") - F.col("expected_heart_rate")), 6)
        > tolerance_bpm
    )
    return expected.select(
        *ID_COLUMNS, "heart_rate", "expected_heart_rate", is_anomaly.alias("is_anomaly")
    )
