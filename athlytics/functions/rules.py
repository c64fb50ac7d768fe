"""Data quality rules for validating and routing raw readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from athlytics.functions.times import parse_event_time

# Upper bounds for a plausible reading, in beats per minute and km/h.
MAX_HEART_RATE = 220.0
MAX_SPEED = 15.0


def is_missing_required_field() -> Column:
    """Check whether the event ID or heart rate is null. Such readings are rejected from silver."""
    return F.col("event_uuid").isNull() | F.col("heart_rate").isNull()


def exceeds_max_heart_rate() -> Column:
    """Check whether the heart rate is over the limit or NaN (null if missing). Silver keeps such readings, capped."""
    # Check NaN explicitly even though it compares as greater: Parquet statistics exclude NaN, so
    # predicate pushdown of the comparison alone could skip those rows.
    return (F.col("heart_rate") > MAX_HEART_RATE) | F.isnan("heart_rate")


def is_invalid_reading() -> Column:
    """Check whether the reading is rejected or capped, and therefore belongs in the dead-letter store."""
    return is_missing_required_field() | exceeds_max_heart_rate()


def capped_heart_rate() -> Column:
    return F.when(exceeds_max_heart_rate(), MAX_HEART_RATE).otherwise(
        F.col("heart_rate")
    )


def in_sensor_range(speed: Column) -> Column:
    return speed.between(0.0, MAX_SPEED)


def is_plausible() -> Column:
    """Check that both values are real measurements: heart rate is positive and below the cap, and speed is in range."""
    heart_rate = F.col("heart_rate")
    return (
        (heart_rate > 0)
        & (heart_rate < MAX_HEART_RATE)
        & in_sensor_range(F.col("speed"))
    )


def violated_rules() -> Column:
    """Return the comma-separated names of all violated rules, or an empty string for a valid reading."""
    rules = {
        "missing_uuid": F.col("event_uuid").isNull(),
        "missing_hr": F.col("heart_rate").isNull(),
        "hr_over_limit": exceeds_max_heart_rate(),
        "hr_nan": F.isnan("heart_rate"),
        "missing_athlete": F.col("athlete_id").isNull(),
        "bad_timestamp": parse_event_time(F.col("timestamp")).isNull(),
        "negative_speed": F.col("speed") < 0,
    }
    return F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
