"""Test the gold view against hand-computed results, and incremental refreshes against a full recompute."""

import math

import pytest
from pyspark.errors import SparkRuntimeException

from athlytics.functions.effort import ACCELERATING, BRAKING, STEADY, ZONE_LABELS
from athlytics.functions.times import DAY
from athlytics.plans.gold.metrics import (
    create_gold_view,
    fatigue_analysis,
    sort_newest_first,
)
from athlytics.plans.gold.published import daily_zone_report, publish_gold_view
from athlytics.plans.gold.refresh import LeaderboardTable, MetricsTable
from athlytics.plans.silver.cleaning import cap_heart_rate, deduplicate_by_content
from athlytics.plans.silver.warehouse import append_to_table, replace_table
from athlytics.schema import BRONZE_SCHEMA, SILVER_SCHEMA
from athlytics.sources.tables import read_bronze, read_silver
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.rows import column, frame, reading


def run_fatigue_analysis(spark, rows, strict=False):
    return fatigue_analysis(frame(spark, SILVER_SCHEMA, rows), strict)


def test_computes_acceleration_and_movement_status(spark):
    samples = [(0, 5.0), (1, 5.6), (3, 4.0), (3, 4.0), (3, 4.4)]
    gold_df = run_fatigue_analysis(
        spark,
        [
            reading(event_id, second, speed=speed)
            for event_id, (second, speed) in zip("abcde", samples)
        ],
    )
    expected = zip(
        "abcde",
        [None, 0.6, -0.8, math.nan, math.inf],
        [STEADY, ACCELERATING, BRAKING, STEADY, STEADY],
    )
    assert_same_rows(
        gold_df.select("event_uuid", "acceleration_kph_s", "movement_status"), expected
    )


def test_heart_rate_is_smoothed_over_ten_readings(spark):
    gold_df = run_fatigue_analysis(
        spark, [reading(f"{i:02}", i, heart_rate=100.0 + 10 * i) for i in range(12)]
    )
    assert column(gold_df, "hr_bpm") == [*range(100, 150, 5), 155, 165]


def test_training_zone_uses_unrounded_heart_rate(spark):
    gold_df = run_fatigue_analysis(
        spark, [reading("a", heart_rate=119.0), reading("b", 1, heart_rate=120.0)]
    )
    assert_same_rows(
        gold_df.select("hr_bpm", "training_zone"),
        [(119.0, ZONE_LABELS[0]), (120.0, ZONE_LABELS[0])],
    )


def test_dense_ranks_by_rounded_speed_and_sorts_newest_first(spark):
    speeds = {"a": None, "b": 9.0, "c": 10.001, "d": 10.004}
    gold_df = run_fatigue_analysis(
        spark,
        [
            reading("later", 1),
            *(reading(event_id, speed=speed) for event_id, speed in speeds.items()),
        ],
    )
    actual = [
        tuple(row)
        for row in sort_newest_first(gold_df)
        .select("event_uuid", "current_rank")
        .collect()
    ]
    assert actual == [("later", 1), ("c", 1), ("d", 1), ("b", 2), ("a", 3)]


def test_unparsable_timestamp_raises_only_in_strict_mode(spark):
    rows = [reading("a", timestamp="soon")]
    assert column(run_fatigue_analysis(spark, rows), "event_time") == [None]
    with pytest.raises(SparkRuntimeException, match="unparsable timestamp: soon"):
        run_fatigue_analysis(spark, rows, strict=True).collect()


def test_gold_view_can_be_replaced_and_queried_by_name(spark):
    for event_ids in ("a", "ab"):
        frame(spark, SILVER_SCHEMA, map(reading, event_ids)).createOrReplaceTempView(
            "small_silver"
        )
        create_gold_view(spark, "small_silver", "small_gold")
        assert spark.sql(
            "SELECT count(*) FROM small_gold WHERE current_rank = 1"
        ).first()[0] == len(event_ids)


def test_published_view_reflects_appends_in_another_session(
    spark, tmp_path, awkward_folder
):
    silver_df = read_silver(spark, awkward_folder)
    reader_session = spark.newSession()
    replace_table(silver_df.filter("event_uuid < '4'"), "growing_silver", str(tmp_path))
    publish_gold_view(spark, "growing_silver", "growing_gold")
    assert (
        reader_session.table("growing_gold").count()
        == spark.table("growing_silver").count()
    )
    append_to_table(silver_df.filter("event_uuid >= '4'"), "growing_silver")
    assert (
        daily_zone_report(reader_session, "growing_gold")
        .groupBy()
        .sum("row_count")
        .first()[0]
        == silver_df.count()
    )
    assert_matches_reference_sql(
        reader_session.table("growing_gold"), awkward_folder, "gold_fatigue_view"
    )


@pytest.mark.parametrize("stored_gold", [MetricsTable, LeaderboardTable])
def test_refresh_matches_full_recompute_and_is_idempotent(
    spark, tmp_path, awkward_folder, stored_gold
):
    silver_df = read_silver(spark, awkward_folder)
    bronze_df = read_bronze(spark, awkward_folder)
    refreshed = stored_gold(spark, f"{tmp_path}/refreshed")
    recomputed = stored_gold(spark, f"{tmp_path}/recomputed")
    refreshed.build(silver_df)
    refreshed.refresh(bronze_df.filter("event_uuid < '4'"), silver_df)
    refreshed.refresh(bronze_df, silver_df)
    assert refreshed.refresh(bronze_df, silver_df).isEmpty()
    new_events_df = cap_heart_rate(deduplicate_by_content(bronze_df)).join(
        silver_df, "event_uuid", "left_anti"
    )
    recomputed.build(silver_df.unionByName(new_events_df, allowMissingColumns=True))
    assert_same_rows(
        *(
            gold.table.current().drop("is_new", "old_rank")
            for gold in (refreshed, recomputed)
        )
    )


def test_late_reading_recomputes_next_nine_rows_regardless_of_time_gap(spark, tmp_path):
    metrics = MetricsTable(spark, str(tmp_path))
    silver_df = frame(
        spark, SILVER_SCHEMA, [reading(f"{day:02}", day * DAY) for day in range(25)]
    )
    metrics.build(silver_df)
    updated_df = metrics.refresh(
        frame(
            spark, BRONZE_SCHEMA, [reading("12 late", 12 * DAY + 1, heart_rate=200.0)]
        ),
        silver_df,
    )
    expected = [(event_id, 110.0) for event_id in ["12 late", *map(str, range(13, 22))]]
    assert_same_rows(updated_df.select("event_uuid", "smooth_heart_rate"), expected)


def test_invalid_rows_are_used_for_deduplication_but_not_window_context(
    spark, tmp_path
):
    invalid_rows = [
        reading("nameless", athlete_id=None),
        *(reading(f"untimed {n}", timestamp=None) for n in range(12)),
    ]
    silver_df = frame(
        spark,
        SILVER_SCHEMA,
        [reading("first"), reading("last", 2 * DAY), *invalid_rows],
    )
    metrics = MetricsTable(spark, str(tmp_path))
    late_row = reading("", DAY, heart_rate=math.nan)
    metrics.build(silver_df)
    batch = [
        late_row,
        late_row,
        reading("nameless"),
        reading("untimed 0"),
        reading(None),
        reading("a", timestamp=""),
    ]
    updated_df = metrics.refresh(frame(spark, BRONZE_SCHEMA, batch), silver_df)
    assert_same_rows(
        updated_df.select("event_uuid", "smooth_heart_rate"),
        [("", 160.0), ("last", 140.0)],
    )


@pytest.mark.parametrize("stored_gold", [MetricsTable, LeaderboardTable])
def test_refresh_handles_empty_history_and_empty_batch(spark, tmp_path, stored_gold):
    gold = stored_gold(spark, str(tmp_path))
    silver_df = frame(spark, SILVER_SCHEMA, [])
    gold.build(silver_df)
    assert gold.refresh(frame(spark, BRONZE_SCHEMA, []), silver_df).isEmpty()


def test_refresh_reranks_affected_second_with_nulls_and_duplicates(spark, tmp_path):
    existing_rows = [
        reading("a"),
        reading("b", athlete_id=None, speed=None),
        reading("c", 1),
        reading("d", timestamp=None),
    ]
    leaderboard = LeaderboardTable(spark, str(tmp_path))
    silver_df = frame(spark, SILVER_SCHEMA, existing_rows)
    leaderboard.build(silver_df)
    late_row = reading("", 0.5, athlete_id=None, speed=9.0)
    batch = [
        late_row,
        late_row,
        reading("d", 1),
        reading(None, 1),
        reading("e", 1, heart_rate=None),
        reading("f", timestamp=""),
    ]
    ranked_df = leaderboard.refresh(frame(spark, BRONZE_SCHEMA, batch), silver_df)
    assert_same_rows(
        ranked_df.select("event_uuid", "old_rank", "current_rank"),
        [("", None, 1), ("a", 1, 2), ("b", 2, 3)],
    )
