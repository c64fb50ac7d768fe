"""Parsing and arithmetic for device timestamps.

Timestamps are stored in UTC as TIMESTAMP_NTZ. Spark's `date_trunc` and `timestampdiff` convert such values through
the session time zone and return incorrect results around daylight saving transitions; these functions do not.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1)

# yyyy-MM-ddTHH:mm:ss with optional fractional seconds of one to six digits.
DEVICE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+\z"


def parse_event_time(text: Column, strict: bool = False) -> Column:
    """Parse a device timestamp. Malformed input returns null, or fails the job if `strict` is set."""
    parsed = F.when(text.rlike(DEVICE_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("unparsable timestamp: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Create a TIMESTAMP_NTZ literal in UTC. A naive datetime is assumed to be UTC."""
    if timestamp is None:
        return F.lit(None).cast("timestamp_ntz")
    if timestamp.utcoffset() is not None:
        timestamp = timestamp.replace(tzinfo=None) - timestamp.utcoffset()
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def as_utc(timestamp: Column) -> Column:
    """Convert a TIMESTAMP, such as a file or Kafka record timestamp, to TIMESTAMP_NTZ in UTC."""
    return timestamp_literal(EPOCH) + interval_literal(1e-6) * F.unix_micros(timestamp)


def interval_literal(seconds: float) -> Column:
    """Create an interval literal to add to a timestamp or compare with a timestamp difference."""
    return F.expr(f"INTERVAL '{seconds:f}' SECOND")


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from `start` to `end`, truncated toward zero."""
    return F.call_function("div", end - start, interval_literal(0.001))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("bigint")


def period_index(timestamp: Column, seconds: int) -> Column:
    """Return the index of the period of length `seconds` containing `timestamp`. Period 0 starts at the Unix epoch."""
    # Counting from year 1 keeps the dividend positive, so the division also rounds down for pre-epoch timestamps.
    origin = datetime(1, 1, 1)
    epoch_offset = int((EPOCH - origin).total_seconds()) // seconds
    return (
        F.call_function(
            "div", timestamp - timestamp_literal(origin), interval_literal(seconds)
        )
        - epoch_offset
    )


def period_start(index: Column, seconds: int) -> Column:
    """Return the start timestamp of a period, given its index from `period_index`."""
    return timestamp_literal(EPOCH) + interval_literal(seconds) * index


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Round `timestamp` down to a period that evenly divides a day, such as a second, minute or hour."""
    return period_start(period_index(timestamp, seconds), seconds)
