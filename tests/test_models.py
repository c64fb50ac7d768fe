"""Test models and track simplification with quality metrics, since they have no single correct output."""

import math
import random
from itertools import groupby, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from athlytics.operators import polyline
from athlytics.operators.skew import MIN_SLICE_ROWS_SETTING
from athlytics.plans.geo.queries import track_simplification
from athlytics.plans.geo.tracks import simplify_tracks
from athlytics.plans.models import queries
from athlytics.plans.models.anomalies import score_readings
from athlytics.plans.models.forecast import forecast_heart_rate
from athlytics.plans.models.profiles import cluster_by_effort
from athlytics.schema import SILVER_SCHEMA
from athlytics.sources.tables import read_silver
from tests.brute_force import distance_to_segment, douglas_peucker_count
from tests.comparing import assert_same_rows, run_reference_sql
from tests.rows import at, frame, reading

HELD_OUT_EXAMPLES_SQL = """
    SELECT event_uuid, athlete_id, event_time, heart_rate, lead(heart_rate, 10) OVER history
    FROM defined WHERE is_plausible
    WINDOW history AS (PARTITION BY athlete_id ORDER BY event_time, event_uuid)
    QUALIFY event_time >= '2026-04-16' AND lead(event_time, 10) OVER history <= event_time + INTERVAL 30 SECOND"""


def run(duration_seconds):
    """Generate synthetic readings for a northbound run where heart rate tracks speed."""
    rng = random.Random(4)
    speed = 8.0
    heart_rate = 140.0
    latitude = 48.0
    rows = []
    for second in range(duration_seconds):
        speed = min(13.0, max(4.0, speed + rng.uniform(-0.5, 0.5)))
        heart_rate += (60 + 10 * speed - heart_rate) / 10
        latitude += speed / 400_000
        measurements = {
            "heart_rate": float(round(heart_rate + rng.uniform(-2, 2))),
            "speed": round(speed, 2),
        }
        rows.append(
            reading(
                f"{second:04}", second, location=f"{latitude:.6f},11.5", **measurements
            )
        )
    return rows


def test_forecast_covers_every_held_out_example(spark, tables):
    forecasts = queries.heart_rate_forecast(spark, tables).collect()
    assert_same_rows(
        [row[:5] for row in forecasts],
        run_reference_sql(tables, "timed_readings", HELD_OUT_EXAMPLES_SQL),
    )
    assert all(0 <= row.predicted_heart_rate <= 220 for row in forecasts)


def test_forecast_beats_persistence_baseline_on_held_out_days(spark, sample_tables):
    def rmse(prediction_col):
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("future_heart_rate")) ** 2))

    forecasts_df = queries.heart_rate_forecast(spark, sample_tables)
    assert (
        forecasts_df.agg(rmse("predicted_heart_rate") / rmse("heart_rate")).first()[0]
        <= 0.85
    )


def test_forecast_does_not_leak_future_readings(spark):
    def forecast_first_400(rows):
        forecasts_df = forecast_heart_rate(
            frame(spark, SILVER_SCHEMA, rows), train_before=at(300)
        )
        return forecasts_df.filter("event_uuid < '0400'").select(
            "event_uuid", "predicted_heart_rate"
        )

    rows = run(500)
    assert_same_rows(
        forecast_first_400(rows),
        forecast_first_400(
            rows[:400] + [row | {"heart_rate": 60.0} for row in rows[400:]]
        ),
    )


def test_forecast_falls_back_to_persistence_baseline_without_training_data(spark):
    forecasts = forecast_heart_rate(
        frame(spark, SILVER_SCHEMA, run(30)), train_before=at(0)
    ).collect()
    assert [row.predicted_heart_rate - row.heart_rate for row in forecasts] == [0] * 20


def test_clusters_cover_eligible_athletes_and_are_numbered_by_speed(spark, tables):
    clustered_df = queries.athlete_effort_clusters(spark, tables)
    profiles_sql = """SELECT athlete_id, count(*), avg(speed), avg(heart_rate) FROM defined
                  WHERE is_plausible AND athlete_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 10"""
    assert_same_rows(
        clustered_df.drop("cluster_no"),
        run_reference_sql(tables, "parsed_silver", profiles_sql),
    )
    by_speed_df = (
        clustered_df.groupBy("cluster_no")
        .agg(F.avg("mean_speed").alias("speed"))
        .orderBy("speed")
    )
    assert [row.cluster_no for row in by_speed_df.collect()] == [1, 2, 3, 4]
    assert_same_rows(
        cluster_by_effort(read_silver(spark, tables).repartition(5)), clustered_df
    )


def test_cluster_inertia_matches_brute_force_optimum(spark):
    rng = random.Random(6)
    profiles = [
        {"speed": rng.uniform(2, 14), "heart_rate": rng.uniform(80, 190)}
        for _ in range(7)
    ]
    rows = [
        reading("any", athlete_id=str(i), **profile)
        for i, profile in enumerate(profiles)
    ] * 10
    clustered_rows = cluster_by_effort(frame(spark, SILVER_SCHEMA, rows)).collect()
    points = np.array([(row.mean_speed, row.mean_heart_rate) for row in clustered_rows])
    points /= points.std(axis=0)

    def inertia(labels):
        groups = (points[np.array(labels) == label] for label in set(labels))
        return sum(len(group) * group.var(axis=0).sum() for group in groups)

    assert inertia([row.cluster_no for row in clustered_rows]) == pytest.approx(
        min(map(inertia, product(range(4), repeat=7)))
    )


def test_outlier_profiles_form_separate_clusters(spark):
    rng = random.Random(8)
    profiles = [(rng.gauss(5, 0.02), rng.gauss(110, 0.2)) for _ in range(3000)] + [
        (9, 140),
        (15, 210),
    ] * 3
    rows = [
        reading("any", athlete_id=str(i), speed=kph, heart_rate=bpm)
        for i, (kph, bpm) in enumerate(profiles)
    ]
    outliers_df = cluster_by_effort(
        frame(spark, SILVER_SCHEMA, rows), min_points=1
    ).filter("cluster_no > 2")
    assert_same_rows(
        outliers_df.select("mean_speed", "cluster_no"), [(9.0, 3), (15.0, 4)] * 3
    )


def test_injected_faults_are_flagged_with_correct_main_factor(spark):
    rows = run(2_000)
    # Inject synthetic faults that pass rule-based validation.
    rows[500]["heart_rate"] -= 40
    rows[1_000]["location"] = "48.5,11.5"
    for row in rows[1_500:1_510]:
        row["heart_rate"] = rows[1_499]["heart_rate"]
    anomalies = (
        score_readings(frame(spark, SILVER_SCHEMA, rows)).filter("is_anomaly").collect()
    )
    factor_by_second = {int(row.event_uuid): row.main_factor for row in anomalies}
    assert (
        factor_by_second.items()
        >= {
            500: "heart_rate_step",
            1_000: "position_step",
            1_509: "heart_rate_jitter",
        }.items()
    )
    assert all(second >= 500 and second % 500 <= 11 for second in factor_by_second)


def test_impossible_values_are_flagged_without_history_or_location(spark):
    # Inject synthetic faults that pass rule-based validation.
    faults = {
        "no pulse": {"heart_rate": 0.0, "speed": 0.0},
        "flying": {"speed": 88.0, "heart_rate": 210.0},
    }
    isolated_rows = [
        reading(name, athlete_id=name, location=None, **fault)
        for name, fault in faults.items()
    ]
    isolated_rows.append(
        reading("indoors", athlete_id="indoors", location="no fix", heart_rate=110.0)
    )
    anomalies_df = score_readings(
        frame(spark, SILVER_SCHEMA, run(500) + isolated_rows)
    ).filter("is_anomaly")
    assert {row.event_uuid for row in anomalies_df.collect()} == set(faults)


def test_every_valid_reading_has_finite_anomaly_score(spark, tables):
    scores = queries.sensor_anomaly_scores(spark, tables).collect()
    valid_sql = """SELECT event_uuid FROM defined JOIN warehouse_telemetry AS sent USING (event_uuid, athlete_id)
                 WHERE event_time IS NOT NULL AND sent.heart_rate <= 220 AND coalesce(sent.speed >= 0, true)"""
    assert_same_rows(
        [row[:1] for row in scores],
        run_reference_sql(tables, "parsed_silver", valid_sql),
    )
    assert all(0 <= row.anomaly_score < math.inf for row in scores)


def test_long_straight_track_simplifies_to_endpoints(spark):
    fixes_df = spark.range(400_000).selectExpr(
        "string(id) AS event_uuid",
        "'ada' AS athlete_id",
        "replace(string(TIMESTAMP_NTZ '2026-04-20' + INTERVAL 1 SECOND * id), ' ', 'T') AS timestamp",
        "format_string('%.6f,11.5', id / 1e5) AS location",
    )
    assert_same_rows(
        simplify_tracks(fixes_df).filter("kept").select("event_uuid"),
        [("0",), ("399999",)],
    )


def test_track_simplification_is_independent_of_partitioning(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(polyline, "STRETCH_POINTS", 100)
    sliced_rows = track_simplification(spark, awkward_tables).collect()
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)
    assert_same_rows(
        simplify_tracks(read_silver(spark, awkward_tables).repartition(7)), sliced_rows
    )


@pytest.mark.parametrize("stretch_points", [polyline.STRETCH_POINTS, 128])
def test_simplified_tracks_meet_tolerance_and_point_count_bounds(
    spark, tables, monkeypatch, stretch_points
):
    monkeypatch.setattr(polyline, "STRETCH_POINTS", stretch_points)
    tolerance = 0.00005
    fixes_sql = """SELECT event_uuid, athlete_id, event_time, longitude, latitude FROM defined
               WHERE athlete_id IS NOT NULL AND event_time IS NOT NULL ORDER BY athlete_id, event_time, event_uuid"""
    expected, point_by_event = [], {}
    for _, history in groupby(
        run_reference_sql(tables, "located_readings", fixes_sql), key=lambda fix: fix[1]
    ):
        track_no, last_time, last_point = 0, None, None
        for event_id, athlete_id, time, *position in history:
            point = point_by_event[event_id] = complex(*position)
            track_no += (
                not last_time
                or (time - last_time).total_seconds() > 30
                or abs(point - last_point) > 0.001
            )
            expected.append((event_id, athlete_id, time, track_no))
            last_time, last_point = time, point
    simplified_rows = track_simplification(spark, tables).collect()
    assert_same_rows([row[:4] for row in simplified_rows], expected)

    retained_ids = {row.event_uuid for row in simplified_rows if row.kept}
    reference_count = 0
    for _, track in groupby(expected, key=lambda fix: (fix[1], fix[3])):
        event_ids = [fix[0] for fix in track]
        line = [point_by_event[event_id] for event_id in event_ids]
        assert {event_ids[0], event_ids[-1]} <= retained_ids
        for start, end in pairwise(
            i for i, event_id in enumerate(event_ids) if event_id in retained_ids
        ):
            assert all(
                distance_to_segment(point, line[start], line[end]) <= tolerance
                for point in line[start:end]
            )
        reference_count += douglas_peucker_count(line, tolerance)
    assert len(retained_ids) <= 1.1 * reference_count
