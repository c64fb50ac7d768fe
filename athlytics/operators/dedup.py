"""Skew-resistant deduplication. Duplicates are combined map-side, before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from athlytics.operators.skew import min_slice_rows, shuffle_partitions


def nulls_last_key(columns: Sequence[str]) -> Column:
    """Build a struct sort key that compares `columns` in order, with nulls last."""
    fields = []
    for name in columns:
        fields += [F.isnull(name).alias(f"_no_{name}"), F.col(name)]
    return F.struct(*fields)


def deduplicate_by_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return each key with its smallest `order` values, nulls last. Unlike `dropDuplicates`, this is deterministic.

    Spark applies the window group limit within each input partition first, so a heavily duplicated key shuffles
    only one row per partition.
    """
    window = Window.partitionBy(key).orderBy(*map(F.asc_nulls_last, order))
    ranked_df = df.select(key, *order, F.row_number().over(window).alias("_place"))
    return ranked_df.filter(F.col("_place") == 1).drop("_place")


def filter_new_keys(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in `existing_df`."""
    # Spark would push an anti join below `deduplicate_by_key`, shuffling all the duplicates that it removes.
    existing_keys_df = existing_df.select(key, F.lit(True).alias("_stored"))
    return (
        df.join(existing_keys_df, key, "left")
        .filter(F.isnull("_stored"))
        .drop("_stored")
    )


def subtract_distinct(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute `df.subtract(existing_df)` as one aggregation that combines duplicates before its only shuffle."""
    combined_df = df.withColumn("_stored", F.lit(False)).unionByName(
        existing_df.withColumn("_stored", F.lit(True))
    )
    distinct_df = combined_df.groupBy(*df.columns).agg(
        F.max("_stored").alias("_stored")
    )
    return distinct_df.filter(~F.col("_stored")).drop("_stored")


def subtract_all(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute `df.exceptAll(existing_df)` without a single task emitting every copy of a heavily duplicated row."""
    columns = df.columns
    signed_df = df.withColumn("_copies", F.lit(1)).unionByName(
        existing_df.withColumn("_copies", F.lit(-1))
    )
    surplus_df = (
        signed_df.groupBy(*columns)
        .agg(F.sum("_copies").alias("_copies"))
        .filter(F.col("_copies") > 0)
    )
    return repeat_rows(surplus_df, "_copies")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, distributing large counts across tasks. Counts must be positive."""
    spark, count = df.sparkSession, F.col(count_col)
    chunk_size = F.lit(min_slice_rows(spark))
    small_df = df.filter(count <= chunk_size)
    chunked_df = (
        df.filter(count > chunk_size)
        .withColumn("_done", F.explode(F.sequence(F.lit(0), count - 1, chunk_size)))
        .repartition(shuffle_partitions(spark), "_done", *df.columns)
        .withColumn(count_col, F.least(chunk_size, count - F.col("_done")))
        .drop("_done")
    )
    return (
        small_df.unionByName(chunked_df)
        .withColumn(count_col, F.explode(F.sequence(F.lit(1), count)))
        .drop(count_col)
    )
