"""Bronze-to-silver transformations shared by the batch, incremental and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from athlytics.functions.rules import capped_heart_rate, is_missing_required_field
from athlytics.operators.bloom import bloom_prefilter
from athlytics.operators.dedup import filter_new_keys, deduplicate_by_key
from athlytics.operators.skew import Salting, fits_broadcast

# Duplicates of an event may conflict. Keep the row that sorts first by these columns, using the uncapped heart rate.
DEDUP_ORDER = ("timestamp", "athlete_id", "heart_rate", "speed", "location")
LANDING_ORDER = ("landed_at", *DEDUP_ORDER)


def accepted(readings: DataFrame) -> DataFrame:
    return readings.filter(~is_missing_required_field())


def deduplicate_by_content(readings: DataFrame) -> DataFrame:
    """Keep one accepted row per event, chosen by content alone so the result is independent of arrival order."""
    return deduplicate_by_key(accepted(readings), "event_uuid", DEDUP_ORDER)


def deduplicate_by_arrival(readings: DataFrame) -> DataFrame:
    """Keep the first accepted row to land for each event, so a later duplicate never replaces a stored row."""
    return deduplicate_by_key(accepted(readings), "event_uuid", LANDING_ORDER)


def filter_new_events(
    events: DataFrame, silver: DataFrame, source: DataFrame
) -> DataFrame:
    """Return the events not yet in `silver`. `source` is the cheap-to-scan input they were derived from."""
    return filter_new_keys(
        events, bloom_prefilter(silver, source, "event_uuid"), "event_uuid"
    )


def cap_heart_rate(events: DataFrame) -> DataFrame:
    return events.withColumn("heart_rate", capped_heart_rate())


def enrich_with_roster(
    events: DataFrame, roster: DataFrame, source: DataFrame
) -> DataFrame:
    """Left join the roster to add `name` and `country`, which are null for unmatched athletes.

    A roster too large to broadcast requires a shuffle join, in which skewed athlete ids are salted across several
    tasks. Skew is detected on `source`, the cheap-to-scan input the events were derived from.
    """
    if fits_broadcast(roster):
        return events.join(F.broadcast(roster), "athlete_id", "left")
    return Salting.of(source, ["athlete_id"]).join(
        events, roster, spread_by="event_uuid", how="left"
    )
