"""Builders for small per-test inputs. All athletes, readings and messages are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2026, 4, 20, 8)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def reading(event_uuid: str | None, seconds: float = 0, **fields: object) -> dict:
    """Build a valid reading timestamped `seconds` after `START`, with `fields` overriding the defaults."""
    defaults = {
        "athlete_id": "ada",
        "heart_rate": 100.0,
        "speed": 5.0,
        "location": "48.1,11.5",
    }
    timestamps = {"timestamp": at(seconds).isoformat(), "landed_at": at(seconds + 2)}
    return {"event_uuid": event_uuid, **defaults, **timestamps, **fields}


def as_line(row: dict) -> str:
    return json.dumps(
        {name: value for name, value in row.items() if name != "landed_at"}
    )


def make_message(offset: int, value: str | bytes | None, seconds: float = 0) -> dict:
    payload = value.encode() if isinstance(value, str) else value
    return {
        "partition_id": 0,
        "msg_offset": offset,
        "broker_time": at(seconds + 1),
        "msg_value": payload,
    }


def frame(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from tuples in schema order or from dicts, ignoring keys that are not in the schema."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def column(df: DataFrame, name: str, by: str = "event_uuid") -> list:
    return [row[name] for row in df.orderBy(by).collect()]


def evaluate(
    spark: SparkSession, expression: Column, data_type: str, values: Iterable
) -> list:
    """Evaluate `expression` with `values` as the `value` column and return the results in input order."""
    df = frame(spark, f"place int, value {data_type}", enumerate(values))
    return column(df.withColumn("result", expression), "result", by="place")


def data_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("part-*") if "_index" not in path.parts}
