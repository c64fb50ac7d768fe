"""Correct device timestamps sent in local time, which would otherwise fall into the wrong hourly leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from athlytics.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    interval_literal,
    micros_between,
)
from athlytics.operators.skew import Salting, fits_broadcast
from athlytics.plans.readings import with_event_time
from athlytics.scratch import materialize

# Minimum, maximum and step size of valid UTC offsets, in minutes.
WESTMOST, EASTMOST, ZONE_STEP = -720, 840, 15
OFFSET_CANDIDATE_KEY = ["athlete_id", "landed_date", "suggested"]


def normalise_to_utc(
    bronze: DataFrame, max_delay_seconds: int = 10, min_landing_times: int = 10
) -> DataFrame:
    """Return each row's `offset_minutes` from UTC and its `utc_time`; both are null if `event_time` is null.

    A row's candidate offset is the one that puts its ingestion delay within `max_delay_seconds`. It is confirmed if
    the athlete has that candidate at `min_landing_times` or more distinct landing times in one day, so a backlog
    that lands all at once cannot confirm it. Otherwise the offset is 0. Several devices may share an athlete id, so
    one id may have several offsets.
    """

    def with_candidate_offset(df: DataFrame) -> DataFrame:
        lead_micros = micros_between(F.col("landed_at"), F.col("event_time"))
        micros_per_minute = MINUTE * MICROS_PER_SECOND
        delay_micros = F.pmod(-lead_micros, F.lit(ZONE_STEP * micros_per_minute))
        offset = (lead_micros + delay_micros) / micros_per_minute
        is_candidate = (
            delay_micros <= max_delay_seconds * MICROS_PER_SECOND
        ) & offset.between(WESTMOST, EASTMOST)
        new_columns = {
            "landed_date": F.col("landed_at").cast("date"),
            "suggested": F.when(is_candidate, offset).cast("int"),
        }
        return with_event_time(df).withColumns(new_columns)

    candidates = with_candidate_offset(bronze)
    candidate_counts = (
        candidates.filter(F.col("suggested") != 0)
        .groupBy(*OFFSET_CANDIDATE_KEY)
        .agg(F.count_distinct("landed_at").alias("seen"))
    )
    confirmed_offsets = materialize(
        candidate_counts.filter(F.col("seen") >= min_landing_times), "offsets"
    )
    if fits_broadcast(confirmed_offsets):
        joined = candidates.join(
            F.broadcast(confirmed_offsets), OFFSET_CANDIDATE_KEY, "left"
        )
    else:
        joined = Salting.of(bronze, OFFSET_CANDIDATE_KEY, with_candidate_offset).join(
            candidates, confirmed_offsets, "event_uuid", "left"
        )
    offset = F.when(F.isnotnull("seen"), F.col("suggested")).when(
        F.isnotnull("event_time"), 0
    )
    utc_columns = offset.alias("offset_minutes"), (
        F.col("event_time") - interval_literal(MINUTE) * offset
    ).alias("utc_time")
    return joined.select(
        "event_uuid", "athlete_id", "landed_at", "event_time", *utc_columns
    )
