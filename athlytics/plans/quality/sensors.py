"""Sensor-level data quality checks: unmatched ids, fault rates, late arrivals and heart rate gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from athlytics.functions.rules import MAX_HEART_RATE, exceeds_max_heart_rate
from athlytics.functions.times import interval_literal, micros_between, millis_between
from athlytics.operators.series import Series, running_max, running_min
from athlytics.plans.quality.feed import landing_time_bounds
from athlytics.plans.readings import drop_null_athlete_ids, timed_readings


def find_unmatched_ids(bronze: DataFrame, athletes: DataFrame) -> DataFrame:
    """Return the athlete ids found only in bronze (`unknown`) or only in the roster (`silent`)."""
    reading_counts = (
        drop_null_athlete_ids(bronze)
        .groupBy("athlete_id")
        .agg(F.count("*").alias("row_count"), *landing_time_bounds())
    )
    roster_ids = (
        drop_null_athlete_ids(athletes)
        .select("athlete_id")
        .distinct()
        .withColumn("rostered", F.lit(True))
    )
    status = F.when(F.isnull("rostered"), "unknown").when(
        F.isnull("row_count"), "silent"
    )
    return (
        reading_counts.join(roster_ids, "athlete_id", "full")
        .filter(status.isNotNull())
        .select(
            "athlete_id",
            status.alias("status"),
            F.zeroifnull("row_count").alias("row_count"),
            "first_landed_at",
            "last_landed_at",
        )
    )


def find_failing_sensors(
    bronze: DataFrame, min_rows: int = 30, rate_multiplier: int = 2
) -> DataFrame:
    """Return sensors whose rate of null or above-maximum heart rates exceeds `rate_multiplier` times the fleet's."""
    sensor_counts = (
        drop_null_athlete_ids(bronze)
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("heart_rate") | exceeds_max_heart_rate()).alias(
                "faults"
            ),
        )
    )
    fleet_totals = sensor_counts.agg(
        F.struct(F.sum("row_count").alias("row_count"), F.sum("faults").alias("faults"))
    )

    def as_decimal(col_name: str) -> Column:
        # Rates are compared by cross-multiplication, which overflows 64-bit integers on a large fleet.
        return F.col(col_name).cast("decimal(18,0)")

    exceeds_threshold = (
        as_decimal("faults") * as_decimal("fleet.row_count")
        > as_decimal("fleet.faults") * as_decimal("row_count") * rate_multiplier
    )
    return (
        sensor_counts.withColumn("fleet", fleet_totals.scalar())
        .filter((F.col("row_count") >= min_rows) & exceeds_threshold)
        .withColumn("fault_rate", F.col("faults") / F.col("row_count"))
        .withColumn("fleet_rate", F.col("fleet.faults") / F.col("fleet.row_count"))
        .drop("fleet")
    )


def summarise_late_arrivals(bronze: DataFrame) -> DataFrame:
    """Count each athlete's readings that landed after a newer one, and report their maximum lateness."""

    def count_arrivals(df: DataFrame) -> DataFrame:
        return (
            timed_readings(df).groupBy("athlete_id", "landed_at", "event_time").count()
        )

    # Ties on landing time are ordered by event time, so readings that land together cannot make each other late.
    series = Series.of(
        bronze, "athlete_id", ("landed_at", "event_time"), count_arrivals
    ).computed_once()
    is_late = F.col("event_time") < F.col("newest")
    return (
        series.with_running(newest=running_max(F.col("event_time")))
        .rows.groupBy("athlete_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_late, F.col("count")).otherwise(0)).alias("behind"),
            F.max(
                F.when(is_late, millis_between(F.col("event_time"), F.col("newest")))
            ).alias("max_behind_ms"),
        )
    )


def find_dropouts(bronze: DataFrame) -> DataFrame:
    """Return each athlete's runs of consecutive event times with no heart rate, and when the sensor resumed."""
    gaps = _find_missing_instants(bronze, F.col("heart_rate"))
    dropouts = gaps.groupBy(
        "athlete_id", F.col("after.event_time").alias("resumed_at")
    ).agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.count("*").alias("instants"),
    )
    return dropouts.select(
        "athlete_id", "start_time", "end_time", "instants", "resumed_at"
    )


def fill_heart_rate_gaps(bronze: DataFrame, tolerance_seconds: int = 30) -> DataFrame:
    """Linearly interpolate missing or invalid heart rates from the nearest valid ones within `tolerance_seconds`."""
    heart_rate, event_time, before, after = map(
        F.col, ("heart_rate", "event_time", "before", "after")
    )
    valid_heart_rate = F.when(
        (heart_rate > 0) & (heart_rate <= MAX_HEART_RATE), heart_rate
    )
    gaps = _find_missing_instants(bronze, valid_heart_rate).withColumns(
        {
            "before": F.when(
                event_time - before["event_time"]
                <= interval_literal(tolerance_seconds),
                before,
            ),
            "after": F.when(
                after["event_time"] - event_time <= interval_literal(tolerance_seconds),
                after,
            ),
        }
    )
    weight = micros_between(before["event_time"], event_time) / micros_between(
        before["event_time"], after["event_time"]
    )
    return gaps.select(
        "athlete_id",
        "event_time",
        before["event_time"].alias("before_time"),
        after["event_time"].alias("after_time"),
        (before["value"] + weight * (after["value"] - before["value"])).alias(
            "filled_heart_rate"
        ),
    )


def _find_missing_instants(bronze: DataFrame, value: Column) -> DataFrame:
    """Return each athlete's event times with no non-null `value`, plus the nearest values `before` and `after`."""

    def aggregate_by_event_time(df: DataFrame) -> DataFrame:
        return (
            timed_readings(df)
            .groupBy("athlete_id", "event_time")
            .agg(F.min(value).alias("value"))
        )

    non_null_point = F.when(F.isnotnull("value"), F.struct("event_time", "value"))
    series = Series.of(
        bronze, "athlete_id", ["event_time"], aggregate_by_event_time
    ).computed_once()
    with_neighbours = series.with_running(
        before=running_max(non_null_point),
        after=running_min(non_null_point, backward=True),
    )
    return with_neighbours.rows.filter(F.isnull("value"))
