"""GPS track analytics per athlete: daily distance, jump detection and polyline simplification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from athlytics.functions.effort import KPH_PER_METRE_PER_SECOND
from athlytics.functions.geo import great_circle_m
from athlytics.functions.times import MICROS_PER_SECOND, micros_between
from athlytics.operators.polyline import simplify_lines
from athlytics.operators.series import BoundedWindow, running_sum
from athlytics.plans.readings import (
    athlete_series,
    event_date,
    fixes,
    has_previous_within,
)

# A longer gap between GPS fixes is treated as a pause, because the route between them is unknown.
MAX_LEG_SECONDS = 30
FIX_COLUMNS = ("event_time", "latitude", "longitude")


def _fix_struct() -> Column:
    return F.struct(*FIX_COLUMNS)


def _fix_at(window: WindowSpec, offset: int) -> Column:
    return F.struct(
        *(F.lead(name, offset).over(window).alias(name) for name in FIX_COLUMNS)
    )


def _seconds_between_fixes(start: Column, end: Column) -> Column:
    return micros_between(start["event_time"], end["event_time"]) / MICROS_PER_SECOND


def daily_distance(silver: DataFrame, max_speed_kph: float = 50) -> DataFrame:
    """Sum distance and moving time per athlete and day, excluding pauses and jumps. Jumps are counted separately."""
    series = athlete_series(
        silver,
        fixes,
        BoundedWindow(lambda window: {"start": _fix_at(window, -1)}, before=1),
    )
    metres = F.col("metres")
    seconds = F.col("seconds")
    is_jump = metres * KPH_PER_METRE_PER_SECOND > max_speed_kph * seconds
    return (
        series.rows.withColumns(
            {
                "metres": great_circle_m(F.col("start"), _fix_struct()),
                "seconds": _seconds_between_fixes(F.col("start"), _fix_struct()),
            }
        )
        .filter((seconds > 0) & (seconds <= MAX_LEG_SECONDS))
        .groupBy("athlete_id", event_date())
        .agg(
            F.count_if(~is_jump).alias("legs"),
            F.count_if(is_jump).alias("jumps"),
            F.sum(F.when(is_jump, 0.0).otherwise(metres)).alias("distance_m"),
            F.sum(F.when(is_jump, 0.0).otherwise(seconds)).alias("moving_seconds"),
        )
    )


def detect_single_fix_jumps(
    silver: DataFrame, threshold_metres: float = 100
) -> DataFrame:
    """Return fixes more than `threshold_metres` from both neighbours, where the neighbours are at most that far apart."""

    def neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        return {"previous": _fix_at(window, -1), "following": _fix_at(window, 1)}

    prev_fix = F.col("previous")
    current_fix = _fix_struct()
    next_fix = F.col("following")
    distances = {
        "from_previous_m": great_circle_m(prev_fix, current_fix),
        "to_next_m": great_circle_m(current_fix, next_fix),
    }
    return (
        athlete_series(
            silver, fixes, BoundedWindow(neighbour_columns, before=1, after=1)
        )
        .rows.withColumns(distances)
        .filter(
            (F.col("from_previous_m") > threshold_metres)
            & (F.col("to_next_m") > threshold_metres)
        )
        .filter(
            (_seconds_between_fixes(prev_fix, current_fix) <= MAX_LEG_SECONDS)
            & (_seconds_between_fixes(current_fix, next_fix) <= MAX_LEG_SECONDS)
        )
        .filter(great_circle_m(prev_fix, next_fix) <= threshold_metres)
        .select(
            "event_uuid",
            "athlete_id",
            "event_time",
            "location",
            "from_previous_m",
            "to_next_m",
        )
    )


def simplify_tracks(
    silver: DataFrame,
    tolerance_degrees: float = 0.00005,
    max_step_degrees: float = 0.001,
) -> DataFrame:
    """Return each fix with its `track_no` and whether it is `kept` when the track is simplified within the tolerance.

    A new track starts after a pause or a step of more than `max_step_degrees`.
    """

    def select_points(df: DataFrame) -> DataFrame:
        return fixes(df).select(
            "event_uuid", "athlete_id", "event_time", "latitude", "longitude"
        )

    def flag_track_starts(window: WindowSpec) -> dict[str, Column]:
        delta_lat, delta_lon = (
            F.col(axis) - F.lag(axis).over(window) for axis in ("latitude", "longitude")
        )
        is_near = (
            F.sqrt(delta_lat * delta_lat + delta_lon * delta_lon) <= max_step_degrees
        )
        return {"opens_line": ~(has_previous_within(window, MAX_LEG_SECONDS) & is_near)}

    series = athlete_series(
        silver, select_points, BoundedWindow(flag_track_starts, before=1)
    )
    series = series.with_running(
        track_no=running_sum(F.col("opens_line").cast("int")),
        place=running_sum(F.lit(1)),
    )
    tracks = series.rows.withColumn("place", F.col("place") - 1).withColumnsRenamed(
        {"longitude": "x", "latitude": "y"}
    )
    max_rows_per_athlete = (
        silver.groupBy("athlete_id")
        .count()
        .agg(F.zeroifnull(F.max("count")))
        .first()[0]
    )
    simplified = simplify_lines(
        tracks, "athlete_id", tolerance_degrees, max_rows_per_athlete
    )
    return simplified.select(
        "event_uuid", "athlete_id", "event_time", "track_no", "kept"
    )
