"""Edge case tests for column expressions."""

import json
import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from athlytics.functions import effort, geo, times
from athlytics.functions.json_text import (
    document_objects,
    encode_reading,
    reading_digest,
)
from athlytics.functions.numbers import clamp, ieee_divide
from athlytics.schema import READING_SCHEMA, READING_COLUMNS
from athlytics.sources.bronze import parse_readings
from tests.comparing import assert_same_rows
from tests.rows import evaluate, frame, reading


def assert_maps(spark, column_func, data_type, cases):
    assert (
        dict(zip(cases, evaluate(spark, column_func(F.col("value")), data_type, cases)))
        == cases
    )


def test_parse_event_time_accepts_only_valid_device_timestamps(spark):
    valid = [
        "2024-01-01T00:00:01",
        "2024-02-29T23:59:59.000123",
        "2026-03-08T02:30:00.5",
        "0001-01-01T00:00:00",
    ]
    invalid = [
        None,
        "",
        "garbage",
        "2023-02-29T00:00:00",
        "2024-01-01 00:00:01",
        "2024-01-01T00:00:01Z",
        "1776886003",
    ]
    invalid += [
        "2024-01-01T24:00:00",
        "2024-01-01T23:59:60",
        "2024-01-01T00:00:01.",
        "2024-01-01T00:00:01.1234567",
    ]
    cases = {text: datetime.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, times.parse_event_time, "string", cases)


def test_floor_time_rounds_down_before_epoch_and_in_dst_gap(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 999_999): datetime(1969, 12, 31, 23),
        datetime(2026, 3, 8, 2, 30): datetime(2026, 3, 8, 2),
    }
    assert_maps(
        spark, lambda time: times.floor_time(time, times.HOUR), "timestamp_ntz", cases
    )


def test_elapsed_time_truncates_toward_zero(spark):
    noon = datetime(2026, 3, 8, 12)
    start = times.timestamp_literal(
        datetime(2026, 3, 8, 14, tzinfo=timezone(timedelta(hours=2)))
    )
    ends = [noon + timedelta(seconds=seconds) for seconds in (1.9992, -1.9992)]
    assert evaluate(
        spark, times.millis_between(start, F.col("value")), "timestamp_ntz", ends
    ) == [1999, -1999]
    assert evaluate(
        spark, times.seconds_between(start, F.col("value")), "timestamp_ntz", ends
    ) == [1, -1]


def test_training_zone_lower_bounds_are_inclusive(spark):
    recovery, aerobic, threshold, red = effort.ZONE_LABELS
    cases = {
        None: recovery,
        119.9: recovery,
        120.0: aerobic,
        149.9: aerobic,
        150.0: threshold,
        170.0: red,
    }
    assert_maps(spark, effort.training_zone, "double", cases)


def test_movement_status_is_steady_within_half_kph(spark):
    cases = {
        0.5: "STEADY",
        -0.5: "STEADY",
        None: "STEADY",
        0.51: "🚀 ACCELERATING",
        -0.51: "🛑 BRAKING",
    }
    assert_maps(spark, effort.movement_status, "double", cases)


def test_ranked_speed_rounds_half_away_from_zero(spark):
    assert_maps(
        spark,
        effort.ranked_speed,
        "double",
        {0.145: 0.15, -1.005: -1.01, math.inf: None, 1e300: 1e300},
    )


def test_division_by_zero_follows_ieee(spark):
    quotients = evaluate(
        spark, ieee_divide(F.col("value"), F.lit(0.0)), "double", [2.0, -2.0, 0.0, None]
    )
    assert_same_rows(
        enumerate(quotients), enumerate([math.inf, -math.inf, math.nan, None])
    )


def test_clamp_returns_null_for_nan_and_null(spark):
    cases = {-math.inf: 0.0, 7.5: 7.5, 16.0: 15.0, math.nan: None, None: None}
    assert_maps(spark, lambda value: clamp(value, 0.0, 15.0), "double", cases)


def test_location_status_validates_format_and_exact_range(spark):
    cases = {
        None: "missing",
        "": "missing",
        "1, 2": "malformed",
        "1e1,2": "malformed",
        "1,2\n": "malformed",
    }
    cases |= {
        "-90.0,0180": "ok",
        "90.00000000000000000001,0": "out_of_range",
        "0,-181": "out_of_range",
    }
    assert_maps(spark, geo.location_status, "string", cases)


def test_grid_cells_round_down_exactly(spark):
    cases = {
        "1.001,-1.001": [1001, -1001],
        "-0.0001,-0.000": [-1, 0],
        "7,-1.00100001": [7000, -1002],
    }
    assert_maps(
        spark, lambda position: F.array(*geo.grid_cell(position, 3)), "string", cases
    )


def test_normalized_positions_have_no_negative_zero(spark):
    assert_maps(
        spark,
        geo.six_decimal_text,
        "string",
        {"-0.0000004,-0.0000005": "0.000000,-0.000001"},
    )


# The malformed JSON in the following tests is synthetic test data.
def test_parse_readings_requires_exactly_one_json_object_per_line(spark):
    malformed = [
        "{broken",
        "{broken}",
        "{} {}",
        '{"speed": 1}}',
        '{"speed": 1},{"speed": 2}',
        "[{}]",
        "null",
        "7",
    ]
    malformed += [
        "{'speed': 1}",
        '{"speed": NaN}',
        '{"speed": 01}',
        '{"speed": 1,}',
        '{"heart_rate": "x", "speed": }',
    ]
    malformed += [
        '{"speed": 1, "location": "cut}',
        '{"speed": 1, "extra": [1}',
        '{"speed": 1, "extra": {"a": 1}',
    ]
    cases = dict.fromkeys(malformed, ("malformed_json", None, None)) | {
        "{}": ("ok", None, None),
        ' {"speed": 3, "location": "a}b"} ': ("ok", 3.0, "a}b"),
        '{"speed": 1, "speed": 2e0, "Speed": 9, "end_of_text": "x"}': ("ok", 2.0, None),
        '{"speed": null, "location": {"lat": [1, true]}}': (
            "ok",
            None,
            '{"lat":[1,true]}',
        ),
        '{"location": 1776886003.5}': ("ok", None, "1776886003.5"),
        '{"location": 1776886003.0}': ("ok", None, "1776886003.0"),
        '{"location": "1.5E9"}': ("ok", None, "1.5E9"),
        '{"speed": 1e0, "location": {"t1": 1776886003.5}}': (
            "ok",
            1.0,
            '{"t1":1776886003.5}',
        ),
        r'{"location": ["7\" 8", -0.00001, true, 2E3]}': (
            "ok",
            None,
            r'["7\" 8",-0.00001,true,2E3]',
        ),
        '{"location": "[1.5E9]"}': ("ok", None, "[1.5E9]"),
        '{"speed": "3", "location": "kept"}': ("wrong_type", None, "kept"),
        '{"speed": "NaN"}': ("wrong_type", None, None),
        '{"speed": ""}': ("wrong_type", None, None),
        '{"heart_rate": [1, 2], "speed": 3}': ("wrong_type", 3.0, None),
        '{"heart_rate": {"speed": 9}, "speed": 3}': ("wrong_type", 3.0, None),
    }
    parsed_df = parse_readings(frame(spark, "line string", zip(cases)), "line")
    assert {
        row.line: (row.status, row.speed, row.location) for row in parsed_df.collect()
    } == cases


def test_document_objects_extracts_only_json_objects(spark):
    cases = {
        '\r\n{"a": 1}': ['{"a":1}'],
        '[1, "{}", [{}], {"a": 1}, null]': ['{"a":1}'],
        "[]": [],
    }
    cases |= dict.fromkeys(
        [
            "",
            '"text"',
            "[{}",
            "[{}]]",
            "{}, {}",
            "[], []",
            "null",
            "7",
            '[{}]], "x": [1',
        ]
    )
    cases['["\\u007b}"]'] = []
    assert_maps(spark, document_objects, "string", cases)


def test_encoded_readings_are_standard_json_with_every_key(spark):
    edge_case = reading(
        None, heart_rate=math.nan, speed=-math.inf, location='two\nlines and a "quote"'
    )
    (text,) = frame(spark, READING_SCHEMA, [edge_case]).select(encode_reading()).first()
    decoded = json.loads(text, parse_constant=pytest.fail)
    assert "\n" not in text
    assert tuple(decoded) == READING_COLUMNS
    assert decoded == {name: edge_case[name] for name in READING_COLUMNS} | {
        "heart_rate": None,
        "speed": None,
    }


def test_digests_match_only_for_equal_readings(spark):
    rows = [
        reading("a", speed=speed) for speed in (0.0, -0.0, None, math.nan, math.nan)
    ]
    rows += [reading("a", location=location) for location in (None, "", "null")]
    assert (
        frame(spark, READING_SCHEMA, rows).select(reading_digest()).distinct().count()
        == 6
    )
