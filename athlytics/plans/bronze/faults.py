"""Deterministic injection of sensor and network faults into real readings, to stress-test cleaning jobs at scale."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from athlytics.functions.json_text import KEEP_NULLS_OPTIONS
from athlytics.schema import READING_COLUMNS

# Electrical interference appears as an integer heart rate in this inclusive range.
MIN_SPIKE_BPM = 300
MAX_SPIKE_BPM = 400


@dataclass(frozen=True)
class FaultRates:
    """Fault probabilities per reading. The spike rate applies only to readings without a dropout."""

    dropout: float = 0.01
    spike: float = 0.005
    duplicate: float = 0.01

    def __post_init__(self) -> None:
        if not all(0 <= rate <= 1 for rate in astuple(self)):
            raise ValueError(f"rates must lie between 0 and 1: {self}")


def inject_faults(
    readings: DataFrame, rates: FaultRates = FaultRates(), seed: int = 42
) -> DataFrame:
    """Return each reading with its `fault`, the resulting heart rate, and the number of `copies` to emit.

    Random values are derived from a hash of the event id, so they do not depend on row order, partitioning or retries.
    """

    def sample_uniform(salt: str) -> Column:
        return (
            F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}/{seed}"), "event_uuid"), 11)
            / 2.0**53
        )

    fault = (
        F.when(sample_uniform("dropout") < rates.dropout, "dropout")
        .when(sample_uniform("spike") < rates.spike, "spike")
        .otherwise("none")
    )
    spike_bpm = MIN_SPIKE_BPM + F.floor(
        sample_uniform("height") * (MAX_SPIKE_BPM - MIN_SPIKE_BPM + 1)
    )
    heart_rate = F.when(F.col("fault") == "none", F.col("heart_rate")).when(
        F.col("fault") == "spike", spike_bpm
    )
    copies = F.when(sample_uniform("duplicate") < rates.duplicate, 2).otherwise(1)
    faulty_readings = readings.select(
        *READING_COLUMNS, fault.alias("fault"), copies.alias("copies")
    )
    return faulty_readings.withColumn("heart_rate", heart_rate)


def write_faulty_bronze(faulty_readings: DataFrame, path: str) -> None:
    """Write the output of `inject_faults` to a new bronze directory, emitting duplicates as exact copies."""
    exploded = faulty_readings.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    exploded.select(*READING_COLUMNS).write.options(**KEEP_NULLS_OPTIONS).json(path)
