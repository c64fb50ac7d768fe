"""Gold layer jobs that run against a directory of tables and write to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics.plans.gold.leaderboards import hourly_ranks, find_lead_streaks
from athlytics.plans.gold.metrics import create_gold_view, sort_newest_first
from athlytics.plans.gold.published import daily_zone_report, publish_gold_view
from athlytics.plans.gold.ratings import rate_athletes
from athlytics.plans.gold.refresh import LeaderboardTable, MetricsTable
from athlytics.plans.silver.warehouse import append_to_table, replace_table
from athlytics.scratch import scratch_path
from athlytics.sources.tables import read_bronze, read_silver


def gold_fatigue_view(spark: SparkSession, tables: str) -> DataFrame:
    """Return acceleration, smoothed heart rate, zone, movement status and per-second rank for every silver row."""
    read_silver(spark, tables).createOrReplaceTempView("warehouse_telemetry")
    return create_gold_view(spark, "warehouse_telemetry")


def gold_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Return the gold view in display order: newest first, then by rank."""
    return sort_newest_first(gold_fatigue_view(spark, tables))


def gold_catalog_serving(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the gold view between two silver loads, and return the daily zone report from a separate session."""
    silver = read_silver(spark, tables)
    in_first_load = F.hash("event_uuid") < 0
    replace_table(
        silver.filter(in_first_load), "served_silver", scratch_path(spark, "warehouse")
    )
    publish_gold_view(spark, "served_silver", "served_gold")
    append_to_table(silver.filter(~in_first_load), "served_silver")
    report_session = spark.newSession()
    report_path = scratch_path(spark, "report")
    report_session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    daily_zone_report(report_session, "served_gold").write.parquet(report_path)
    return spark.read.parquet(report_path)


def gold_incremental_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Build the metrics table from silver, refresh it with bronze, and return the upserted rows."""
    silver = read_silver(spark, tables)
    metrics = MetricsTable(spark, scratch_path(spark, "metrics"))
    metrics.build(silver)
    return metrics.refresh(read_bronze(spark, tables), silver).drop(
        "heart_rate", "speed", "event_date"
    )


def leaderboard_incremental_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Build the leaderboard table from silver, refresh it with bronze, and return the re-ranked rows."""
    silver = read_silver(spark, tables)
    leaderboard = LeaderboardTable(spark, scratch_path(spark, "leaderboard"))
    leaderboard.build(silver)
    ranked = leaderboard.refresh(read_bronze(spark, tables), silver)
    return ranked.select(
        "event_uuid",
        "athlete_id",
        "second_start",
        "speed_kph",
        "old_rank",
        "current_rank",
    )


def leaderboard_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Rank athletes by top speed in each hour, and include their rank in the previous hour."""
    return hourly_ranks(read_silver(spark, tables))


def leader_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Return the athlete, start time and duration of each lead streak on the per-second leaderboard."""
    return find_lead_streaks(read_silver(spark, tables))


def head_to_head_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Rate athletes by pairwise speed comparisons at the same time and location."""
    return rate_athletes(read_silver(spark, tables))
