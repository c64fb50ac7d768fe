"""Test physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from athlytics.catalog import QUERIES
from athlytics.functions.times import DAY
from athlytics.plans.gold.refresh import LeaderboardTable, MetricsTable
from athlytics.plans.silver.cleaning import deduplicate_by_content, filter_new_events
from athlytics.plans.silver.incremental import upsert_load
from athlytics.plans.silver.table import SilverTable
from athlytics.schema import BRONZE_SCHEMA, ROSTER_SCHEMA, SILVER_SCHEMA
from athlytics.scratch import materialize
from athlytics.sources.dated_table import OPEN_FILES_SETTING
from athlytics.sources.tables import read_bronze, read_silver
from athlytics.streaming import gold as live_gold
from tests.rows import frame, reading


def operators(plan):
    """Return the plan's operator names in bottom-up order, starting with the first scan."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture
def sizing_passes(spark, monkeypatch):
    """Record DataFrame `count` and `sample` calls by name. Each call costs a pass over the data."""
    calls, dataframe_cls = [], type(spark.range(0))

    def make_spy(name):
        method = getattr(dataframe_cls, name)
        return lambda *args, **kwargs: calls.append(name) or method(*args, **kwargs)

    for name in ("count", "sample"):
        monkeypatch.setattr(dataframe_cls, name, make_spy(name))
    return calls


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("bronze_line_validation", 0),
        ("geo_points", 0),
        ("reading_display_status", 0),
        ("latest_readings", 0),
        ("latest_scatter_points", 0),
        ("zone_distribution", 1),
        ("zone_episodes", 1),
        ("heart_rate_ema", 1),
        ("track_simplification", 1),
        ("smooth_heart_rate_10s", 1),
        ("gold_fatigue_view", 2),
    ],
)
def test_query_without_skew_has_one_scan_and_expected_shuffles(
    spark, sample_tables, plan_of, name, shuffles
):
    plan_nodes = operators(plan_of(QUERIES[name](spark, sample_tables)))
    assert (plan_nodes.count("Scan"), plan_nodes.count("Exchange")) == (1, shuffles)


def test_window_over_skewed_athlete_key_scans_once(spark, awkward_tables, plan_of):
    plan = plan_of(QUERIES["gps_jumps"](spark, awkward_tables))
    assert re.search(r"hashpartitioning\(athlete_id#\d+, _slice#", plan)
    assert (operators(plan).count("Scan"), operators(plan).count("Exchange")) == (1, 1)


def test_dashboard_scan_is_pruned_to_two_columns(spark, sample_tables, plan_of):
    plan = plan_of(QUERIES["ops_dashboard_refresh"](spark, sample_tables))
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<athlete_id:string,timestamp:string>"
    ]


def test_pushes_down_null_filters_and_deduplicates_before_shuffle(
    spark, sample_tables, plan_of
):
    bronze_df = read_bronze(spark, sample_tables)
    silver_df = read_silver(spark, sample_tables)
    plan = plan_of(
        filter_new_events(
            deduplicate_by_content(bronze_df), silver_df.hint("merge"), bronze_df
        )
    )
    plan_nodes = operators(plan)
    assert "PushedFilters: [IsNotNull(event_uuid), IsNotNull(heart_rate)]" in plan
    assert plan_nodes[plan_nodes.index("Exchange") - 1] == "WindowGroupLimit"
    assert plan_nodes.count("Exchange") == 2


@pytest.mark.usefixtures("small_slices")
def test_existing_event_lookup_shuffles_only_incoming_batch(
    spark, sample_tables, tmp_path, plan_of
):
    history_df = read_silver(spark, sample_tables)
    batch_df = read_bronze(spark, sample_tables)
    silver = SilverTable(spark, f"{tmp_path}/silver")
    gold = MetricsTable(spark, f"{tmp_path}/gold")
    silver.append(history_df)
    gold.build(history_df)
    repartitioned_df = (
        batch_df.repartition(9, "event_uuid").select("event_uuid").distinct()
    )
    for existing_df in (
        silver.known(batch_df),
        gold.known(batch_df, history_df),
        gold.known(repartitioned_df, history_df),
    ):
        plan_nodes = operators(plan := plan_of(existing_df))
        table_side_nodes = plan_nodes[: plan_nodes.index("Scan", 1)]
        assert "Bucketed: true" in plan and "ShuffledHashJoin" in plan_nodes
        assert set(table_side_nodes) <= {"Scan", "Filter", "Project"}
        assert (
            existing_df.count()
            == history_df.join(batch_df, "event_uuid", "left_semi").count()
            > 0
        )


def test_upsert_replacing_one_row_does_not_materialize_batch_twice(
    spark, tmp_path, monkeypatch
):
    silver = SilverTable(spark, f"{tmp_path}/silver")
    materialized_dfs = []
    open_files = spark.conf.get(OPEN_FILES_SETTING)
    silver.append(frame(spark, SILVER_SCHEMA, [reading("0", DAY)]))
    monkeypatch.setattr(
        "athlytics.plans.silver.table.materialize",
        lambda *args: materialized_dfs.append(materialize(*args))
        or materialized_dfs[-1],
    )
    upsert_load(
        silver,
        frame(spark, BRONZE_SCHEMA, [reading(str(i)) for i in range(20)]),
        frame(spark, ROSTER_SCHEMA, []),
    )
    assert sum(df.count() for df in materialized_dfs) < 2 * 20
    assert silver.read().count() == 20
    assert spark.conf.get(OPEN_FILES_SETTING) == open_files


def test_gold_refresh_finds_context_days_without_scanning_metrics(
    spark, sample_tables, tmp_path
):
    gold = MetricsTable(spark, str(tmp_path))
    gold.build(read_silver(spark, sample_tables))
    days_df = gold._context_days(
        gold._as_new(frame(spark, SILVER_SCHEMA, [reading("late")]))
    )
    assert days_df.inputFiles() and all(
        "/day_counts/" in file for file in days_df.inputFiles()
    )


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize(("athletes", "passes"), [(50, []), (1, ["sample"] * 3)])
def test_metrics_are_sampled_only_when_skewed_by_athlete(
    spark, tmp_path, sizing_passes, athletes, passes
):
    rows = [reading(str(i), i, athlete_id=str(i % athletes)) for i in range(1200)]
    gold = MetricsTable(spark, str(tmp_path))
    history_df = frame(spark, SILVER_SCHEMA, rows[:600])
    gold.build(history_df)
    assert (
        len(gold.refresh(frame(spark, BRONZE_SCHEMA, rows), history_df).collect())
        == 600
    )
    assert sizing_passes == passes


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize(("seconds", "passes"), [(600, []), (1, ["sample"])])
def test_ranking_input_is_sampled_only_when_skewed_by_second(
    spark, tmp_path, sizing_passes, seconds, passes
):
    rows = [reading(str(i), i % seconds, speed=float(i)) for i in range(1200)]
    leaderboard = LeaderboardTable(spark, str(tmp_path))
    history_df = frame(spark, SILVER_SCHEMA, rows[:600])
    leaderboard.build(history_df)
    ranks = {
        row.event_uuid: row.current_rank
        for row in leaderboard.refresh(
            frame(spark, BRONZE_SCHEMA, rows), history_df
        ).collect()
    }
    assert ranks == {str(i): (1199 - i) // seconds + 1 for i in range(1200)}
    affected_date_passes = ["count", "sample"]
    assert sizing_passes == [*passes, *affected_date_passes, *passes]


def test_streaming_top_speeds_prunes_partitions_to_batch_dates(
    spark, tmp_path, plan_of, monkeypatch
):
    top_speeds = live_gold.LivePodium(spark, str(tmp_path))
    plans = []
    original_cached = live_gold.cached
    monkeypatch.setattr(
        live_gold, "cached", lambda df: plans.append(plan_of(df)) or original_cached(df)
    )
    for batch_id, rows in enumerate(
        [[reading("a"), reading("b", DAY)], [reading("c", DAY)]]
    ):
        top_speeds.store(
            top_speeds.transform(frame(spark, SILVER_SCHEMA, rows)), batch_id
        )
    assert re.search(r"PartitionFilters: .*event_date.*2026-04-21", plans[-1])
