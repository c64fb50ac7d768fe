"""Data quality reports that run against a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from athlytics.plans.quality import clocks, feed, sensors
from athlytics.sources.tables import read_athletes, read_bronze, read_silver


def quality_metrics_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Report nulls, outliers, negative speeds and duplicates per landing hour."""
    return feed.hourly_fault_counts(read_bronze(spark, tables))


def duplicate_event_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report duplicate events and whether their payloads conflict."""
    return feed.find_duplicate_events(read_bronze(spark, tables))


def layer_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile bronze row counts against silver by landing date."""
    return feed.reconcile_layers(read_bronze(spark, tables), read_silver(spark, tables))


def ingest_latency_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact device-to-bronze latency percentiles per landing hour."""
    return feed.hourly_latency(read_bronze(spark, tables))


def roster_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report athlete ids missing from the roster, and rostered athletes with no readings."""
    return sensors.find_unmatched_ids(
        read_bronze(spark, tables), read_athletes(spark, tables)
    )


def faulty_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Report sensors whose fault rate is more than twice the fleet-wide rate."""
    return sensors.find_failing_sensors(read_bronze(spark, tables))


def out_of_order_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Report the count and maximum lateness of out-of-order readings per athlete."""
    return sensors.summarise_late_arrivals(read_bronze(spark, tables))


def sensor_dropouts(spark: SparkSession, tables: str) -> DataFrame:
    """Report the intervals in which a sensor sent readings without a heart rate."""
    return sensors.find_dropouts(read_bronze(spark, tables))


def heart_rate_gap_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Interpolate missing and out-of-range heart rates from the nearest valid readings."""
    return sensors.fill_heart_rate_gaps(read_bronze(spark, tables))


def device_clock_correction(spark: SparkSession, tables: str) -> DataFrame:
    """Return each bronze row's event time in UTC, correcting for devices found to report local time."""
    return clocks.normalise_to_utc(read_bronze(spark, tables))
