"""Reading filters and event-time ordering shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from athlytics.functions.geo import parse_coordinates, is_valid_position
from athlytics.functions.numbers import finite_or_null
from athlytics.functions.rules import is_plausible
from athlytics.functions.times import interval_literal, parse_event_time
from athlytics.operators.columns import with_column_no_pushdown
from athlytics.operators.series import BoundedWindow, Series
from athlytics.operators.skew import SizeHints, Transform, unchanged
from athlytics.schema import NUMBER_FIELDS

# The event id breaks ties on event time, so the previous reading is deterministic across runs.
TIME_ORDER = ("event_time", "event_uuid")

# A gap between readings longer than this ends a workout.
WORKOUT_GAP_SECONDS = 300


def with_event_time(rows: DataFrame, strict: bool = False) -> DataFrame:
    return with_column_no_pushdown(
        rows, "event_time", parse_event_time(F.col("timestamp"), strict)
    )


def with_event_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "event_date", parse_event_time(F.col("timestamp")).cast("date")
    )


def with_finite_measures(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: finite_or_null(F.col(name)) for name in NUMBER_FIELDS}
    )


def drop_null_athlete_ids(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("athlete_id").isNotNull())


def timed(rows: DataFrame) -> DataFrame:
    """Parse `event_time` and drop the rows where it is null."""
    return with_event_time(rows).filter(F.col("event_time").isNotNull())


def timed_readings(rows: DataFrame) -> DataFrame:
    """Return the rows with a non-null `athlete_id` and a valid `event_time`."""
    return timed(drop_null_athlete_ids(rows))


def finite_readings(rows: DataFrame) -> DataFrame:
    """Return `timed_readings` with non-finite heart rates and speeds replaced by null."""
    return with_finite_measures(timed_readings(rows))


def plausible_readings(rows: DataFrame) -> DataFrame:
    return timed_readings(rows.filter(is_plausible()))


def filter_valid_locations(rows: DataFrame) -> DataFrame:
    """Keep the rows with a valid location and add `latitude` and `longitude` columns."""
    latitude, longitude = parse_coordinates(F.col("location"))
    return rows.filter(is_valid_position(F.col("location"))).withColumns(
        {"latitude": latitude, "longitude": longitude}
    )


def fixes(rows: DataFrame) -> DataFrame:
    """Return GPS fixes: rows with an athlete id, a valid location and a valid event time."""
    return timed_readings(filter_valid_locations(rows))


def athlete_series(
    source: DataFrame,
    prepare: Transform = unchanged,
    window: BoundedWindow | None = None,
    size_hints: SizeHints | None = None,
) -> Series:
    """Build a series of readings partitioned by athlete and ordered by event time."""
    return Series.of(source, "athlete_id", TIME_ORDER, prepare, window, size_hints)


def event_date() -> Column:
    return F.col("event_time").cast("date").alias("event_date")


def has_previous_within(window: WindowSpec, max_gap_seconds: float) -> Column:
    """Check whether a previous reading exists and is at most `max_gap_seconds` older."""
    gap = F.col("event_time") - F.lag("event_time").over(window)
    return F.coalesce(gap <= interval_literal(max_gap_seconds), F.lit(False))
