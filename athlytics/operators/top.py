"""Top-N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRESELECTION_BUCKETS = 256


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int, place: str
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1 in the column `place`. `order_by` must be a total order.

    Spark limits each input partition to `n` rows per group before shuffling. With very many partitions even
    those would overload the group's task, so partitions are bucketed and only each bucket's top rows reach the
    final ranking. The bucket assignment does not affect the result.
    """

    def keep_top_n(candidates: DataFrame, *partition_by: str) -> DataFrame:
        ranked = candidates.withColumn(
            place,
            F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
        )
        return ranked.filter(F.col(place) <= n)

    bucketed = df.withColumn("_heat", F.spark_partition_id() % PRESELECTION_BUCKETS)
    return keep_top_n(keep_top_n(bucketed, group_col, "_heat").drop("_heat"), group_col)
