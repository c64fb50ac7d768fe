"""Map layer and GPS track queries, run against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from athlytics.plans.geo import places, tracks
from athlytics.sources.tables import read_silver


def geo_points(spark: SparkSession, tables: str) -> DataFrame:
    """Parse location strings into validated coordinates."""
    return places.validate_locations(read_silver(spark, tables))


def geo_heatmap(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate training activity, speed and heart rate on a grid of about 100 metres."""
    return places.build_heatmap(read_silver(spark, tables))


def training_areas(spark: SparkSession, tables: str) -> DataFrame:
    """Find courses and venues as connected components of visited grid cells."""
    return places.find_training_areas(read_silver(spark, tables))


def running_packs(spark: SparkSession, tables: str) -> DataFrame:
    """Detect packs of athletes moving together, for each second."""
    return places.detect_packs(read_silver(spark, tables))


def track_distance_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the distance covered per athlete and day."""
    return tracks.daily_distance(read_silver(spark, tables))


def gps_jumps(spark: SparkSession, tables: str) -> DataFrame:
    """Detect single-fix GPS outliers, where the track jumps away and immediately returns."""
    return tracks.detect_single_fix_jumps(read_silver(spark, tables))


def track_simplification(spark: SparkSession, tables: str) -> DataFrame:
    """Simplify each track to the GPS fixes needed to draw it within a tolerance of about five metres."""
    return tracks.simplify_tracks(read_silver(spark, tables))
