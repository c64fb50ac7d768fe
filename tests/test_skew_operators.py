"""Tests that skew-aware operators split hot keys and match their standard Spark equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from athlytics.operators.bloom import bloom_prefilter
from athlytics.operators.dedup import (
    filter_new_keys,
    deduplicate_by_key,
    subtract_all,
    subtract_distinct,
)
from athlytics.operators.series import (
    BoundedWindow,
    Series,
    running_max,
    running_min,
    running_sum,
)
from athlytics.operators.sessions import (
    RUN_BLOCK_SIZE,
    find_consecutive_runs,
    sessionize_buckets,
)
from athlytics.operators.skew import SAMPLE_ROWS_PER_SLICE, Salting
from athlytics.operators.smoothing import smooth_exponentially
from athlytics.operators.top import top_n_per_group
from tests.comparing import assert_same_rows
from tests.rows import at, frame

pytestmark = pytest.mark.usefixtures("small_slices")

ORDER_COLUMNS = ("time", "id")


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data: one hot key and the null key each have over a third of the rows, and half share one time value."""
    rng = random.Random(1)
    data = [
        (
            row_id,
            rng.choice(["hot", "hot", None, None, f"key {rng.randrange(40)}"]),
            rng.choice([50, 50, None, rng.randrange(100)]),
            float(rng.randrange(200)),
        )
        for row_id in range(5_000)
    ]
    return frame(spark, "id int, key string, time int, value double", data)


def reference_window(backward=False):
    return Window.partitionBy("key").orderBy(
        *(map(F.desc, ORDER_COLUMNS) if backward else ORDER_COLUMNS)
    )


def test_slices_stay_under_twice_the_target_size(rows):
    series = Series.of(rows, "key", ORDER_COLUMNS)
    assert (
        series.frame.groupBy(*series.slice_key).count().agg(F.max("count")).first()[0]
        < 2 * SAMPLE_ROWS_PER_SLICE
    )


def test_sparse_sample_produces_balanced_slices_and_exact_results(spark):
    large_df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 997) AS key", "id * 7919 % 1000 AS time"
    )
    series = Series.of(
        large_df,
        "key",
        ORDER_COLUMNS,
        neighbours=BoundedWindow(lambda w: {"back": F.lag("id", 9).over(w)}, before=9),
    )
    assert (
        series.frame.groupBy(*series.slice_key).count().agg(F.max("count")).first()[0]
        < 5_000
    )
    assert_same_rows(
        series.rows,
        large_df.withColumn("back", F.lag("id", 9).over(reference_window())),
    )


def test_bounded_window_spans_slice_boundaries(rows):
    def build_window_columns(window):
        return {
            "mean": F.avg("value").over(window.rowsBetween(-9, 0)),
            "ahead": F.lead("id", 3).over(window),
        }

    series = Series.of(
        rows,
        "key",
        ORDER_COLUMNS,
        neighbours=BoundedWindow(build_window_columns, before=9, after=3),
    )
    assert_same_rows(
        series.rows, rows.withColumns(build_window_columns(reference_window()))
    )


def test_bounded_window_can_exceed_slice_size(rows):
    lag_offset = 2 * SAMPLE_ROWS_PER_SLICE + 7
    bounded_window = BoundedWindow(
        lambda window: {"back": F.lag("id", lag_offset).over(window)}, before=lag_offset
    )
    series = Series.of(rows, "key", ORDER_COLUMNS, neighbours=bounded_window)
    assert series.cuts
    assert_same_rows(
        series.rows, rows.withColumns(bounded_window.columns(reference_window()))
    )


def test_running_aggregates_span_all_slices_of_a_key(rows):
    value = F.col("value")
    key_window = Window.partitionBy("key")
    series = Series.of(rows, "key", ORDER_COLUMNS).with_running(
        total=running_sum(value),
        high=running_max(value),
        low_ahead=running_min(value, backward=True),
        with_ties=running_sum(value, ties=True),
        ahead_with_ties=running_sum(value, backward=True, ties=True),
    )
    expected_df = rows.select(
        "*",
        F.sum(value).over(reference_window()),
        F.max(value).over(reference_window()),
        F.min(value).over(reference_window(backward=True)),
        F.sum(value).over(key_window.orderBy("time")),
        F.sum(value).over(key_window.orderBy(F.desc("time"))),
    )
    assert_same_rows(series.rows, expected_df)


def test_ties_across_slices_share_dense_rank(rows):
    expected_df = rows.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("key").orderBy(F.desc("time")))
    )
    assert_same_rows(
        Series.of(rows, "key", ORDER_COLUMNS).with_dense_rank("rank").rows, expected_df
    )


@pytest.mark.parametrize("rate", [0.1, 0.001])
def test_exponential_smoothing_matches_recurrence(rows, rate):
    alpha = F.when(F.col("id") % 1_000 == 0, 1.0).otherwise(rate)
    levels, expected = {}, []
    for row in rows.withColumn("rate", alpha).orderBy(*ORDER_COLUMNS).collect():
        level = levels.get(row.key, row.value)
        levels[row.key] = level + row.rate * (row.value - level)
        expected.append((row.id, levels[row.key]))
    smoothed_df = smooth_exponentially(
        Series.of(rows, "key", ORDER_COLUMNS), "level", F.col("value"), alpha
    )
    assert_same_rows(smoothed_df.select("id", "level"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = frame(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("key 3", 3), (None, 4), ("absent", 5)],
    )
    salting = Salting.of(rows, ["key"])
    assert len(salting.ways_by_key_hash) == 2
    assert_same_rows(
        salting.join(rows, lookup_df, "id", how), rows.join(lookup_df, "key", how)
    )


def test_top_n_per_group_is_independent_of_partitioning(rows):
    expected_df = rows.withColumn(
        "place", F.row_number().over(reference_window())
    ).filter("place <= 3")
    assert_same_rows(
        top_n_per_group(rows.repartition(7), "key", ORDER_COLUMNS, 3, "place"),
        expected_df,
    )


def test_deduplicate_orders_nan_after_numbers_and_nulls_last(spark):
    nan = float("nan")
    duplicates_df = frame(
        spark,
        "key int, value double",
        [(1, None), (1, nan), (1, 9.0), (2, None), (2, nan), (3, None)],
    )
    assert_same_rows(
        deduplicate_by_key(duplicates_df, "key", ["value"]),
        [(1, 9.0), (2, nan), (3, None)],
    )


def test_set_and_multiset_differences(rows):
    left_df = rows.select("key", "time")
    right_df = rows.filter("id < 900").select("key", "time")
    assert_same_rows(subtract_all(left_df, right_df), left_df.exceptAll(right_df))
    assert_same_rows(subtract_distinct(left_df, right_df), left_df.subtract(right_df))


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    existing_df = spark.range(200_000)
    incoming_df = spark.range(0, 400_000, 20).union(
        frame(spark, "id bigint", [(None,)])
    )
    candidates_df = bloom_prefilter(existing_df, incoming_df, "id")
    assert_same_rows(
        filter_new_keys(incoming_df, candidates_df, "id"),
        incoming_df.subtract(existing_df),
    )
    assert candidates_df.filter("id % 20 > 0").count() < 0.01 * existing_df.count()


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("athlytics.operators.bloom.MAX_BLOCKS", 2)
    assert (
        bloom_prefilter(spark.range(10_000), spark.range(5_000), "id")
        .filter("id < 5000")
        .count()
        == 5_000
    )


def test_runs_merge_across_blocks_only_when_contiguous(spark):
    boundary = RUN_BLOCK_SIZE
    runs = [
        (-3, 2 * boundary + 1),
        (2 * boundary + 3, 2 * boundary + 3),
        (3 * boundary - 2, 3 * boundary - 1),
        (4 * boundary, 4 * boundary + 1),
    ]
    data = [
        ("a", number) for first, last in runs for number in range(first, last + 1)
    ] * 2
    runs_df = find_consecutive_runs(
        frame(spark, "key string, number int", data), "key", "number", -F.col("number")
    )
    assert_same_rows(runs_df, [("a", first, last, -first) for first, last in runs])


def test_gap_equal_to_timeout_does_not_split_session(spark):
    events_df = frame(
        spark,
        "key string, time timestamp_ntz",
        [("a", at(second)) for second in (0, 300, 599, 899.000001)],
    )
    sessions_df = (
        sessionize_buckets(events_df, "key", "time", 300)
        .select("start_time", "end_time")
        .distinct()
    )
    assert_same_rows(sessions_df, [(at(0), at(599)), (at(899.000001), at(899.000001))])
