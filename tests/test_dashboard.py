"""Tests for error bounds on dashboard estimates and samples, and for health metric edge cases."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import UTC, datetime

import pytest

from athlytics.plans.dashboard import queries
from athlytics.plans.dashboard.distributions import sample_by_country
from athlytics.plans.dashboard.operations import compute_health_metrics
from athlytics.plans.dashboard.sketches import (
    PERCENTILES,
    activity_by_period,
    busiest_sensors,
    store_hourly_summaries,
)
from athlytics.schema import BRONZE_SCHEMA, SILVER_SCHEMA
from athlytics.sources.tables import read_silver
from tests.comparing import assert_same_rows, connect
from tests.rows import at, frame, reading


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(spark, tables):
    exact = connect(tables).sql(
        """SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, landed_at) END,
               count(*), count(DISTINCT athlete_id), count(DISTINCT event_uuid)
           FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM bronze_telemetry) GROUP BY ALL"""
    )
    exact = {row[:3]: row[3:] for row in exact.fetchall()}
    estimates = queries.approx_active_sensors(spark, tables).collect()
    assert_same_rows([row[:3] for row in estimates], exact)
    for row in estimates:
        assert row[3:] == pytest.approx(exact[row[:3]], rel=0.05, abs=2)


def test_hourly_summaries_merge_across_days(spark, tmp_path):
    for rows in ([reading("a")], [reading("b", 86_400)], [reading("b", 86_400)]):
        summaries = store_hourly_summaries(
            frame(spark, BRONZE_SCHEMA, rows), str(tmp_path)
        )
    assert_same_rows(
        activity_by_period(summaries).filter("grain = 'all'"), [("all", None, 2, 1, 2)]
    )


def test_quantile_rank_error_is_within_one_percent(spark, tables):
    groups = connect(tables).sql("""SELECT country, measure, list(value ORDER BY value)
           FROM warehouse_telemetry UNPIVOT (value FOR measure IN (heart_rate, speed))
           WHERE isfinite(value) GROUP BY ALL""")
    values_by_group = {row[:2]: row[2] for row in groups.fetchall()}
    estimates = queries.approx_reading_quantiles(spark, tables).collect()
    expected = [
        (*group, pct, len(values))
        for group, values in values_by_group.items()
        for pct in PERCENTILES
    ]
    assert_same_rows([row[:4] for row in estimates], expected)
    for row in estimates:
        lower_rank, upper_rank = (
            bisect(values_by_group[row[:2]], row.estimate)
            for bisect in (bisect_left, bisect_right)
        )
        assert lower_rank < upper_rank
        assert lower_rank <= (row.percentile + 1) / 100 * row.value_count + 1
        assert upper_rank >= (row.percentile - 1) / 100 * row.value_count - 1


def assert_heavy_hitters_match(reported, exact_counts):
    total = sum(exact_counts.values())
    assert {
        athlete for athlete, count in exact_counts.items() if count >= 0.01 * total
    } <= {row[0] for row in reported}
    for athlete, estimate, reported_total in reported:
        assert reported_total == total
        assert exact_counts[athlete] >= 0.005 * total
        assert abs(estimate - exact_counts[athlete]) <= 0.0025 * total + 1


def test_busiest_sensors_finds_heavy_hitters(spark, tables):
    count_sql = "SELECT athlete_id, count(*) FROM bronze_telemetry WHERE athlete_id IS NOT NULL GROUP BY 1"
    exact_counts = dict(connect(tables).sql(count_sql).fetchall())
    assert_heavy_hitters_match(
        queries.approx_busiest_sensors(spark, tables).collect(), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = "CASE WHEN id % 100 = 0 THEN 'busy' WHEN id % 250 = 1 THEN 'less busy' ELSE string(id) END"
    df = spark.range(100_000, numPartitions=2).selectExpr(f"{id_expr} AS athlete_id")
    assert_heavy_hitters_match(
        busiest_sensors(df).collect(), Counter(row.athlete_id for row in df.collect())
    )


def test_stratified_sample_is_unbiased_complete_and_deterministic(spark, tables):
    finite_filter = "isfinite(speed) AND isfinite(heart_rate)"
    columns = "event_uuid, name, speed, heart_rate, country, athlete_id"
    points = (
        connect(tables)
        .sql(f"SELECT {columns} FROM warehouse_telemetry WHERE {finite_filter}")
        .fetchall()
    )
    points_by_id = {point[0]: point for point in points}
    population = Counter(point[4] for point in points)
    sample = queries.scatter_sample(spark, tables).collect()

    expected_ranks = [
        (country, i + 1, size)
        for country, size in population.items()
        for i in range(min(500, size))
    ]
    assert_same_rows([row[:3] for row in sample], expected_ranks)
    assert_same_rows(
        {(*row[3:], row.country) for row in sample},
        [points_by_id[row.event_uuid][:5] for row in sample],
    )
    sample_counts = Counter(points_by_id[row.event_uuid][4:] for row in sample)
    for (country, athlete), count in Counter(point[4:] for point in points).items():
        draws = min(500, population[country])
        share = count / population[country]
        assert (
            abs(sample_counts[country, athlete] - draws * share)
            <= 5 * math.sqrt(draws * share * (1 - share)) + 3
        )
    assert_same_rows(
        sample_by_country(read_silver(spark, tables).repartition(5)), sample
    )


def test_health_metrics_without_valid_timestamps(spark):
    frame(
        spark, SILVER_SCHEMA, [reading("a", timestamp="soon", athlete_id=None)]
    ).createOrReplaceTempView("timeless")
    assert_same_rows(compute_health_metrics(spark, "timeless"), [(1, None, None, 0)])


def test_lag_is_measured_from_now_by_default(spark):
    frame(spark, SILVER_SCHEMA, [reading("a")]).createOrReplaceTempView("one_reading")
    lag = datetime.now(UTC) - at(0).replace(tzinfo=UTC)
    assert compute_health_metrics(
        spark, "one_reading"
    ).first().lag_seconds == pytest.approx(lag.total_seconds(), abs=60)
    assert (
        compute_health_metrics(spark, "one_reading", as_of=at(-1.9)).first().lag_seconds
        == -1
    )
