"""Feed-level data quality metrics: faults, duplicates, latency and row count reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from athlytics.functions.rules import is_missing_required_field, exceeds_max_heart_rate
from athlytics.functions.times import (
    HOUR,
    floor_time,
    millis_between,
    period_index,
    period_start,
)
from athlytics.operators.bloom import bloom_prefilter
from athlytics.operators.series import Series, running_sum
from athlytics.plans.readings import with_event_time
from athlytics.plans.silver.cleaning import DEDUP_ORDER
from athlytics.scratch import materialize


def landing_time_bounds() -> list[Column]:
    return [
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    ]


def hourly_fault_counts(bronze: DataFrame) -> DataFrame:
    """Report nulls, outliers, negative speeds and duplicates per landing hour, as counts and rates."""
    counts = bronze.groupBy(
        floor_time(F.col("landed_at"), HOUR).alias("landed_hour")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("heart_rate")).alias("null_hr"),
        F.count_if(F.isnull("event_uuid")).alias("null_uuid"),
        F.count_if(exceeds_max_heart_rate()).alias("outliers"),
        F.count_if(F.col("speed") < 0).alias("negative_speed"),
        (F.count("event_uuid") - F.count_distinct("event_uuid")).alias("duplicates"),
    )
    rates = {
        "null_rate": "null_hr",
        "outlier_rate": "outliers",
        "duplicate_rate": "duplicates",
    }
    return counts.withColumns(
        {
            rate_col: F.col(count_col) / F.col("row_count")
            for rate_col, count_col in rates.items()
        }
    )


def find_duplicate_events(bronze: DataFrame) -> DataFrame:
    """Return events received more than once. A `payloads` count above 1 means the duplicates conflict."""
    # Duplicates are rare, so scanning only the ids first avoids shuffling nearly all of the payloads.
    duplicate_ids = materialize(
        bronze.groupBy("event_uuid").count().filter(F.col("count") > 1), "repeated"
    )
    return (
        bloom_prefilter(bronze, duplicate_ids, "event_uuid")
        .filter(F.col("event_uuid").isNotNull())
        .groupBy("event_uuid")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.struct(*DEDUP_ORDER)).alias("payloads"),
            *landing_time_bounds(),
        )
        .filter(F.col("copies") > 1)
    )


def reconcile_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count bronze rows per landing date as rejected, already in silver, new events or duplicates of new events."""
    accepted_id = F.when(~is_missing_required_field(), F.col("event_uuid")).alias(
        "event_uuid"
    )
    event_counts = bronze.groupBy(
        accepted_id, F.col("landed_at").cast("date").alias("landed_date")
    ).count()
    is_rejected = F.isnull("event_uuid")
    is_stored = F.isnotnull("stored")
    is_first_date = F.col("landed_date") == F.min("landed_date").over(
        Window.partitionBy("event_uuid")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    stored_ids = bloom_prefilter(silver, bronze, "event_uuid").select(
        "event_uuid", F.lit(True).alias("stored")
    )
    return (
        event_counts.join(stored_ids, "event_uuid", "left")
        .withColumn("is_new", ~is_rejected & ~is_stored & is_first_date)
        .groupBy("landed_date")
        .agg(
            F.sum("count").alias("ingested"),
            count_rows_where(is_rejected).alias("rejected"),
            count_rows_where(is_stored).alias("already_stored"),
            F.count_if("is_new").alias("new_events"),
        )
        .withColumn(
            "duplicates", F.expr("ingested - rejected - already_stored - new_events")
        )
    )


def hourly_latency(bronze: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum device-to-bronze latency per landing hour.

    Percentiles come from a cumulative count over distinct latencies, so a full hour is never held in memory.
    """
    histogram = Series.of(
        bronze, "hour_no", ["delay_ms"], _delay_histogram
    ).computed_once()
    cumulative = histogram.with_running(
        at_most=running_sum(F.col("measured")),
        at_least=running_sum(F.col("measured"), backward=True),
    )
    total = F.col("at_most") + F.col("at_least") - F.col("measured")

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * F.col("at_most") >= percent * total
        return F.min(F.when(reaches_percentile, F.col("delay_ms"))).alias(
            f"p{percent}_ms"
        )

    hourly_stats = cumulative.rows.groupBy("hour_no").agg(
        period_start(F.col("hour_no"), HOUR).alias("landed_hour"),
        *(F.sum(name).alias(name) for name in ("untimed", "clock_ahead", "measured")),
        percentile(50),
        percentile(95),
        F.max("delay_ms").alias("max_ms"),
    )
    return hourly_stats.drop("hour_no")


def _delay_histogram(bronze: DataFrame) -> DataFrame:
    event_time = F.col("event_time")
    landed_at = F.col("landed_at")
    delay_ms = F.when(event_time <= landed_at, millis_between(event_time, landed_at))
    return (
        with_event_time(bronze)
        .groupBy(
            period_index(landed_at, HOUR).alias("hour_no"), delay_ms.alias("delay_ms")
        )
        .agg(
            F.count_if(event_time.isNull()).alias("untimed"),
            F.count_if(event_time > landed_at).alias("clock_ahead"),
            F.count_if(event_time <= landed_at).alias("measured"),
        )
    )
