"""Small synthetic input tables with the skew and dirty data that the jobs must handle.

One athlete, one timestamp, one location and one event each account for a large share of the rows. Timestamps span a
DST transition and the Unix epoch, tracks cross the antimeridian and a pole, and numbers may be NaN or infinite.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from athlytics.schema import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The last two ids sort differently by code point than by UTF-16 code unit.
ATHLETE_IDS = [
    *(f"athlete_{number}" for number in range(12)),
    "",
    " athlete_1",
    "ATHLETE_1",
    "Ａ",
    "\U0001f3c3",
]
EXTRA_ATHLETE_IDS = [f"runner_{number}" for number in range(400)]
SKEWED_ATHLETE_ID = "loaner"
STUCK_TIMESTAMP = "2026-03-08T02:30:00.250"
SESSION_STARTS = [
    datetime(1969, 12, 31, 23, 59, 20),
    datetime(2026, 3, 7, 23, 59, 30),
    datetime(2026, 3, 8, 1, 59, 30),
    datetime(2026, 3, 8, 2, 29, 40),
    datetime(2026, 3, 8, 2, 36, 10),
    datetime(2026, 3, 14, 8, 0, 0),
    datetime(2026, 4, 17, 18, 0, 0),
]
VENUES = [(48.1, 11.5), (-0.0002, -0.0002), (10.0, 179.9999), (89.9995, 0.0)]
EDGE_CASE_VALUES = {
    "athlete_id": [None],
    "timestamp": [
        *[
            None,
            "",
            "soon",
            "2026-02-30T10:00:00",
            "2026-03-08 02:30:00",
            "2026-03-08T24:00:00",
        ],
        *[
            "2026-03-08T02:30:00Z",
            "2026-03-08T02:30:00\n",
            "2026-03-08T02:30:00.1234567",
        ],
        *["2026-03-10T12:00:00", "2026-03-11T12:00:00.5", "2099-01-01T00:00:00"],
        *["0001-01-01T00:00:30", "1582-10-10T12:00:00", "9999-12-31T23:59:59.999999"],
    ],
    "heart_rate": [
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -1.0,
        220.0,
        250.0,
        251.0,
        399.0,
        119.5,
    ],
    "speed": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -3.0,
        0.0,
        15.0,
        88.0,
        1.005,
        0.145,
        2.675,
        1e9,
    ],
    "location": [
        *[
            None,
            "",
            "no fix",
            "1.5",
            "1.5, 2.5",
            "1e1,2",
            "1.,2",
            "+1,2",
            "1,2\n",
            "x" * 5_000,
        ],
        *[
            "91,0",
            "90.0000001,0",
            "0,-180.0",
            "1.001,-1.001",
            "-0.0000004,0.0000005",
            "007.5,1",
        ],
    ],
}
MALFORMED_LINES = [
    "",
    " \t",
    "{broken",
    '{"heart_rate": 90} and more',
    "[1, 2]",
    '"text"',
    "null",
    "12",
    "{}{}",
    "{}",
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    history = _generate_readings(rng, "old")
    new_readings = _generate_readings(rng, "new")
    feed = _inject_feed_faults(rng, new_readings, history)
    lines = [_as_json(rng, reading) for reading in feed[::2]] + MALFORMED_LINES
    roster = [
        {
            "athlete_id": athlete_id,
            "name": rng.choice(["Ané", "Ané", "", None]),
            "country": _random_country(rng),
        }
        for athlete_id in [
            SKEWED_ATHLETE_ID,
            *rng.choices([None, "idle", *ATHLETE_IDS, *EXTRA_ATHLETE_IDS[:20]], k=45),
        ]
    ]
    tables = {
        "warehouse_telemetry": [
            {**row, "name": rng.choice(["Ané", None]), "country": _random_country(rng)}
            for row in history
        ],
        "bronze_telemetry": [
            {**row, "landed_at": _random_landing_time(rng)} for row in feed
        ],
        "bronze_lines": [
            {
                "file_name": f"{i // 10}.json",
                "line_no": i % 10 + 1,
                "landed_at": _random_landing_time(rng),
                "line": line,
            }
            for i, line in enumerate(lines)
        ],
        "topic_messages": _generate_messages(rng, lines),
        "athletes": roster,
        "roster_files": _generate_uploads(rng, roster),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(output_dir, name, rows, files=3)


def write_table(output_dir: Path, name: str, rows: list[dict], files: int = 1) -> None:
    columns = [column.split() for column in TABLE_SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    table_dir = output_dir / f"{name}.parquet"
    table_dir.mkdir()
    for part in range(files):
        pq.write_table(
            pa.Table.from_pylist(rows[part::files], schema),
            table_dir / f"part-{part}.parquet",
        )


def _generate_readings(rng: random.Random, prefix: str) -> list[dict]:
    readings = []
    for athlete_id in [
        *ATHLETE_IDS,
        *ATHLETE_IDS,
        *[SKEWED_ATHLETE_ID] * 16,
        *[None] * 3,
    ]:
        readings += _generate_session(rng, athlete_id)
    for athlete_id in [*EXTRA_ATHLETE_IDS, *[SKEWED_ATHLETE_ID] * 500]:
        location = (
            f"{48.1 + rng.uniform(0, 0.002):.6f},{11.5 + rng.uniform(0, 0.002):.6f}"
        )
        readings.append(
            {
                "athlete_id": athlete_id,
                "timestamp": STUCK_TIMESTAMP,
                "heart_rate": float(rng.randint(150, 200)),
                "speed": rng.choice([15.0, round(rng.uniform(0, 15), 1)]),
                "location": rng.choice(["0.0,0.0", location, location]),
            }
        )
    for i, reading in enumerate(readings):
        reading["event_uuid"] = f"{rng.getrandbits(24):06x}-{prefix}-{i}"
        for column, values in EDGE_CASE_VALUES.items():
            if rng.random() < 0.04:
                reading[column] = rng.choice(values)
    return readings


def _generate_session(rng: random.Random, athlete_id: str | None) -> list[dict]:
    event_time, (latitude, longitude) = rng.choice(SESSION_STARTS), rng.choice(VENUES)
    speed = rng.uniform(3, 14)
    heart_rate = 120.0
    readings = []
    for _ in range(rng.choice([1, 8, 70, 110, 110])):
        event_time += timedelta(
            seconds=rng.choices(
                [1, 1.000317, 0, 0.0004, 10, 30, 300], [90, 90, 3, 3, 1, 1, 1]
            )[0]
        )
        speed = min(15, max(0, speed + rng.uniform(-0.8, 0.8)))
        heart_rate += (60 + 10 * speed - heart_rate) / 10
        latitude = min(90, latitude + rng.uniform(-1e-5, 3e-5))
        longitude = (longitude + rng.uniform(-1e-5, 3e-5) + 180) % 360 - 180
        readings.append(
            {
                "athlete_id": athlete_id,
                "timestamp": event_time.isoformat(),
                "heart_rate": float(round(heart_rate + rng.uniform(-2, 2))),
                "speed": round(speed, 2),
                "location": f"{latitude:.6f},{longitude:.6f}",
            }
        )
    return readings


def _inject_feed_faults(
    rng: random.Random, readings: list[dict], history: list[dict]
) -> list[dict]:
    id_collisions = [
        {**rng.choice(readings), "event_uuid": row["event_uuid"]}
        for row in rng.sample(readings, 300)
    ]
    over_cap_duplicates = [
        {**readings[5], "heart_rate": 300.0, "speed": 9.0},
        {**readings[5], "heart_rate": 350.0, "speed": 1.0},
    ]
    hot_key_rows = [{**readings[0], "heart_rate": 333.0}] * 1_500
    feed = [
        *readings[:5],
        *readings[6:],
        *over_cap_duplicates,
        *id_collisions,
        *rng.sample(history, 100),
        *hot_key_rows,
    ]
    for column, null_rate in (("heart_rate", 0.1), ("event_uuid", 0.03)):
        feed = [
            {**row, column: None} if rng.random() < null_rate else row for row in feed
        ]
    return feed + rng.sample(feed, 200)


def _as_json(rng: random.Random, reading: dict) -> str:
    fields = {
        name: value
        for name, value in reading.items()
        if not isinstance(value, float) or math.isfinite(value)
    }
    if rng.random() < 0.1:
        fields |= rng.choice(
            [
                {"heart_rate": "120"},
                {"speed": False},
                {"speed": {"kph": 3}},
                {"timestamp": 1772937000},
                {"timestamp": 1772937000.5},
                {"athlete_id": 7},
                {"location": {"lon": 2.5, "lat": [1]}},
                {"Heart_Rate": 99, "note": 'a "quoted" \\ word'},
            ]
        )
    return json.dumps(fields, ensure_ascii=rng.random() < 0.5)


def _random_landing_time(rng: random.Random) -> datetime:
    if rng.random() < 0.4:
        return datetime(2026, 3, 8, 2, 30) + timedelta(
            seconds=rng.choice([1, 1, 301, 602, rng.random()])
        )
    return datetime(2026, 3, 7, 22) + timedelta(seconds=150 * rng.randrange(700))


def _generate_messages(rng: random.Random, lines: list[str]) -> list[dict]:
    multiline_json = json.dumps({"event_uuid": "pretty", "heart_rate": 99}, indent=2)
    values = [
        *(line.encode() for line in [*lines, multiline_json]),
        None,
        b"\xff\xfe",
        b'{"event_uuid": "\xff"}',
    ]
    offsets, messages = {0: 5, 1: 2**40, 2: 4_090}, []
    for value in values:
        partition = rng.choice([0, 1, 2, 2, 2])
        offsets[partition] += rng.choices([1, 2, 50, 9_000], [20, 1, 1, 4])[0]
        message = {
            "partition_id": partition,
            "msg_offset": offsets[partition],
            "broker_time": _random_landing_time(rng),
        }
        messages.append({**message, "msg_key": None, "msg_value": value})
    return messages + rng.sample(messages, 100)


def _generate_uploads(rng: random.Random, roster: list[dict]) -> list[dict]:
    entries = [{**entry, "country": _random_country(rng)} for entry in roster] + [
        {"athlete_id": "new", "name": 7},
        {},
    ]
    documents = [rng.choices(entries, k=8) for _ in range(8)]
    documents += [
        entries[0],
        [],
        [1, None, '{"athlete_id": "in a string"}', [entries[1]], *entries[-2:]],
        "text",
    ]
    bodies = [json.dumps(document, indent=2) for document in documents]
    bodies += [
        "",
        bodies[0][:-5],
        bodies[1] + "]",
        bodies[2].replace("\n", "\r\n"),
        "{}, {}",
    ]
    return [
        {
            "file_id": file_id,
            "uploaded_at": datetime(2026, 3, rng.randint(1, 3)),
            "body": body,
        }
        for file_id, body in enumerate(bodies)
    ]


def _random_country(rng: random.Random) -> str | None:
    return rng.choice(["Norland", "Norland", "Norland", "norland", "Sudland", "", None])
