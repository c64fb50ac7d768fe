"""Tests for detecting device clocks that are set to local time."""

from athlytics.functions.times import HOUR
from athlytics.operators import skew
from athlytics.plans.quality.clocks import normalise_to_utc
from athlytics.schema import BRONZE_SCHEMA
from tests.comparing import assert_same_rows
from tests.rows import at, frame, reading


def make_clock_skewed_readings(case, event_seconds, clock_offset, delay=2, **fields):
    return [
        reading(case, second + clock_offset, landed_at=at(second + delay), **fields)
        for second in event_seconds
    ]


def test_utc_offset_detection_requires_ten_low_latency_arrivals(
    spark, small_slices, monkeypatch
):
    cases = {
        "east": (120, make_clock_skewed_readings("east", range(900), 2 * HOUR)),
        "west": (
            -210,
            make_clock_skewed_readings("west", range(10), -3.5 * HOUR, delay=10),
        ),
        "slow": (
            0,
            make_clock_skewed_readings("slow", range(10), HOUR, delay=10.000001),
        ),
        "nine": (0, make_clock_skewed_readings("nine", range(9), 3 * HOUR) * 2),
        "backlog": (0, make_clock_skewed_readings("backlog", [0] * 30, -4 * HOUR)),
        "too far": (0, make_clock_skewed_readings("too far", range(10), 14.25 * HOUR)),
        "nobody": (
            0,
            make_clock_skewed_readings("nobody", range(10), 2 * HOUR, athlete_id=None),
        ),
        "no time": (
            None,
            make_clock_skewed_readings(
                "no time", range(10), 2 * HOUR, timestamp="soon"
            ),
        ),
    }
    bronze_df = frame(
        spark, BRONZE_SCHEMA, [row for _, rows in cases.values() for row in rows]
    )
    expected = [(case, minutes, len(rows)) for case, (minutes, rows) in cases.items()]
    for broadcast_threshold in (skew.MAX_BROADCAST_BYTES, 0):
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_threshold)
        utc_df = normalise_to_utc(bronze_df)
        assert_same_rows(
            utc_df.groupBy("event_uuid", "offset_minutes").count(), expected
        )
    assert_same_rows(
        utc_df.filter("event_uuid = 'west'").select("utc_time"),
        [(at(second),) for second in range(10)],
    )
