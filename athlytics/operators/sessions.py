"""Sessionization and gaps-and-islands detection, in two stages so that no task has to sort all of a key's rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from athlytics.functions.times import interval_literal, period_index

RUN_BLOCK_SIZE = 4_096


def sessionize_buckets(
    df: DataFrame, key: str, time_col: str, gap_seconds: int, *agg_exprs: Column
) -> DataFrame:
    """Return one row per key and `bucket`, with `agg_exprs` and its session's `start_time` and `end_time`.

    A gap of more than `gap_seconds` starts a new session. No such gap fits inside a bucket of that width, so each
    bucket's min and max time are enough to find session boundaries. Rows are pre-aggregated per bucket before the
    shuffle, so the window processes a few hundred rows per key and day, however many readings the key has.
    """
    buckets = df.groupBy(
        key, period_index(F.col(time_col), gap_seconds).alias("bucket")
    ).agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"), *agg_exprs)
    window = Window.partitionBy(key).orderBy("bucket")
    is_same_session = F.col("_first") - F.lag("_last").over(window) <= interval_literal(
        gap_seconds
    )
    return (
        buckets.withColumn(
            "_opens_at", F.when(is_same_session, None).otherwise(F.col("_first"))
        )
        .withColumn("start_time", F.max("_opens_at").over(window))
        .withColumn(
            "end_time", F.max("_last").over(Window.partitionBy(key, "start_time"))
        )
        .drop("_first", "_last", "_opens_at")
    )


def find_consecutive_runs(
    df: DataFrame, key: str, sequence_col: str, value: Column
) -> DataFrame:
    """Return each key's runs of consecutive integers, with bounds `first` and `last` and the max `value` as `peak`.

    Runs are first found within fixed-size blocks. Only those that touch a block boundary are merged across blocks.
    """
    first, last = F.col("first"), F.col("last")

    def merge_adjacent_runs(runs: DataFrame, group: Column) -> DataFrame:
        # The last sequence number minus the running count of numbers is constant within a run.
        run_id = last - F.sum(last - first + 1).over(
            Window.partitionBy(key, "_among").orderBy(first)
        )
        return (
            runs.withColumn("_among", group)
            .withColumn("_skipped", run_id)
            .groupBy(key, "_among", "_skipped")
            .agg(
                F.min(first).alias("first"),
                F.max(last).alias("last"),
                F.max("peak").alias("peak"),
            )
            .drop("_among", "_skipped")
        )

    def block_offset(position: Column) -> Column:
        return F.pmod(position, F.lit(RUN_BLOCK_SIZE))

    unit_runs = (
        df.groupBy(key, F.col(sequence_col).alias("first"))
        .agg(F.max(value).alias("peak"))
        .withColumn("last", first)
    )
    is_interior = (block_offset(first) > 0) & (block_offset(last + 1) > 0)
    return merge_adjacent_runs(
        merge_adjacent_runs(unit_runs, group=first - block_offset(first)),
        group=F.when(is_interior, first),
    )
