"""Map layers: validated coordinates, a heat map, and spatial clustering of positions into venues and packs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from athlytics.functions.geo import (
    chord_m,
    parse_coordinates,
    to_ecef,
    grid_cell,
    location_status,
    six_decimal_text,
)
from athlytics.functions.times import period_index, period_start
from athlytics.operators.proximity import proximity_clusters
from athlytics.operators.skew import Salting
from athlytics.plans.readings import (
    TIME_ORDER,
    fixes,
    filter_valid_locations,
    with_finite_measures,
)
from athlytics.scratch import materialize

# A thousandth of a degree is about 100 metres.
CELL_DECIMALS = 3
CELL = ("cell_lat", "cell_lon")
# Adjacent cells, including diagonals, are at most 1.42 grid units apart; all others are at least 2.
ADJACENT_CELL_DISTANCE = 1.5


def validate_locations(silver: DataFrame) -> DataFrame:
    """Return each location's `status` and, if valid, its coordinates and a normalised six-decimal string."""
    valid_location = F.when(F.col("status") == "ok", F.col("location"))
    latitude, longitude = parse_coordinates(valid_location)
    return silver.withColumn("status", location_status(F.col("location"))).select(
        "event_uuid",
        "status",
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        six_decimal_text(valid_location).alias("location_text"),
    )


def _with_grid_cell(silver: DataFrame) -> DataFrame:
    return filter_valid_locations(silver).withColumns(
        dict(zip(CELL, grid_cell(F.col("location"), CELL_DECIMALS)))
    )


def build_heatmap(silver: DataFrame) -> DataFrame:
    """Compute the row count, distinct athletes, mean speed and mean heart rate per grid cell."""
    return (
        with_finite_measures(_with_grid_cell(silver))
        .groupBy(*CELL)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("athlete_id").alias("athletes"),
            F.avg("speed").alias("mean_speed"),
            F.avg("heart_rate").alias("mean_heart_rate"),
        )
    )


def find_training_areas(silver: DataFrame) -> DataFrame:
    """Find courses and venues as connected components of visited cells, each identified by its minimum cell."""
    visits = materialize(
        _with_grid_cell(silver).groupBy(*CELL, "athlete_id").count(), "visits"
    )
    cells = visits.select(*CELL).distinct()
    points = cells.selectExpr(
        "struct(cell_lat, cell_lon) AS id",
        "1 AS weight",
        "double(cell_lat) AS x",
        "double(cell_lon) AS y",
        "0D AS z",
    )
    cell_to_area = proximity_clusters(points, ADJACENT_CELL_DISTANCE).select(
        "id.*",
        F.col("cluster.cell_lat").alias("area_lat"),
        F.col("cluster.cell_lon").alias("area_lon"),
        F.col("cluster_weight").alias("cells"),
    )
    return (
        Salting.of(visits, CELL)
        .join(visits, cell_to_area, spread_by="athlete_id")
        .groupBy("area_lat", "area_lon", "cells")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("athlete_id").alias("athletes"),
        )
    )


def detect_packs(silver: DataFrame, link_metres: float = 15) -> DataFrame:
    """Find packs of two or more athletes in each second, by single-linkage clustering within `link_metres`.

    An athlete's position is their last GPS fix in that second. A pack is identified by its minimum athlete id.
    """
    point_key = ("second_no", "latitude", "longitude")
    positions = (
        fixes(silver)
        .groupBy(period_index(F.col("event_time"), 1).alias("second_no"), "athlete_id")
        .agg(F.max(F.struct(*TIME_ORDER, "latitude", "longitude")).alias("last"))
        .select("second_no", "athlete_id", "last.latitude", "last.longitude")
    )
    positions = materialize(positions, "standing")
    # Athletes with identical coordinates, such as all those reporting 0,0 without a fix, are clustered as one point.
    points = (
        positions.groupBy(*point_key)
        .agg(
            F.struct("second_no", F.min("athlete_id").alias("athlete_id")).alias("id"),
            F.count("*").alias("weight"),
        )
        .withColumns(dict(zip("xyz", to_ecef(F.col("latitude"), F.col("longitude")))))
    )
    pack_points = proximity_clusters(
        points, chord_m(link_metres), within=["second_no"]
    ).filter("cluster_weight > 1")
    single_athlete_points = pack_points.filter("weight = 1").withColumn(
        "athlete_id", F.col("id.athlete_id")
    )
    colocated_athletes = Salting.of(positions, point_key).join(
        positions, pack_points.filter("weight > 1"), spread_by="athlete_id"
    )
    return single_athlete_points.unionByName(colocated_athletes).select(
        period_start(F.col("second_no"), 1).alias("second_start"),
        "athlete_id",
        F.col("cluster.athlete_id").alias("pack_id"),
        F.col("cluster_weight").alias("pack_size"),
    )
