"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from athlytics.operators.skew import Salting, fits_broadcast
from athlytics.scratch import materialize

STAGE_SETTINGS = {
    # Without this, a completed stage's shuffle files stay on the executors until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Kernels process a few megabytes at a time. Larger batches only use more off-heap memory in the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
    # Small row groups allow small input splits. Check their size early, since a single row can be several megabytes.
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "4",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def smaller_input_splits(spark: SparkSession, factor: int) -> AbstractContextManager:
    """Return a context manager that divides the maximum input split size by `factor`."""
    split_bytes = str(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() // factor
    )
    return session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes})


def materialize_stage(df: DataFrame, label: str) -> DataFrame:
    """Call `materialize` with `STAGE_SETTINGS` applied."""
    with session_settings(df.sparkSession, STAGE_SETTINGS):
        return materialize(df, label)


def temp_column_name(label: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{label}_{uuid.uuid4().hex[:12]}"


def quoted_columns(df: DataFrame, but: Sequence[str] = ()) -> list[Column]:
    """Return the columns of `df` except those in `but`, backtick-quoted so that names containing dots resolve."""
    return [
        F.col(f"`{name.replace('`', '``')}`") for name in df.columns if name not in but
    ]


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1), so that task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def bounded_sample(df: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Sample at most `limit` rows by the hash of `key_col`. The scan is prefiltered to about twice that many rows."""
    fraction = 2 * limit / max(df.count(), 1)
    return (
        df.filter(deterministic_uniform(key_col) < fraction)
        .orderBy(deterministic_uniform(key_col), *df.columns)
        .limit(limit)
    )


def join_with_auto_broadcast(
    df: DataFrame, lookup: DataFrame, on: dict[str, Column], how: str = "inner"
) -> DataFrame:
    """Join a wide DataFrame to a narrow, materialized lookup table using null-safe equality.

    `on` maps lookup column names to expressions over `df`. If its measured size allows, the lookup table is broadcast
    to avoid shuffling the text. Otherwise both sides are shuffled.
    """
    key_col = temp_column_name("key")
    keyed_lookup = lookup.withColumn(key_col, F.struct(*on)).drop(*on)
    join_key = F.struct(*(value.alias(name) for name, value in on.items()))
    return df.join(
        F.broadcast(keyed_lookup) if fits_broadcast(lookup) else keyed_lookup,
        join_key == F.col(key_col),
        how,
    ).drop(key_col)


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized DataFrame to `lookup`, salting the join key to handle skew."""
    return Salting.of(df, [join_key]).join(df, lookup, spread_by, how)


def first_per_group(docs: DataFrame, group_col: str) -> DataFrame:
    """Return the row with the smallest `doc_id` (nulls last) in each group, breaking ties by the other columns."""
    tiebreaker = F.struct(*quoted_columns(docs, but=["text"])).cast("string")
    window = Window.partitionBy(group_col).orderBy(
        F.asc_nulls_last("doc_id"), "text", tiebreaker
    )
    rank_col = temp_column_name("place")
    return (
        docs.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
