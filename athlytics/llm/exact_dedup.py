"""Skew-aware exact deduplication using only built-in Spark functions.

A Misra-Gries sketch of each input partition identifies candidate heavy-hitter digests. These are counted exactly,
and their canonical rows are broadcast so that their duplicates are resolved without a shuffle. All other digests
are too rare to overload a task and go through a regular shuffle.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null is treated as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from athlytics.llm.frames import (
    first_per_group,
    quoted_columns,
    materialize_stage,
    temp_column_name,
)

MAX_HEAVY_HITTERS = 4096
# `approx_top_k` is Misra-Gries with batched decrements (Anderson et al., IMC 2017). With m counters it reports every
# item that occurs in more than 7/m of the rows.
COUNTERS_PER_HITTER = 8
MERGE_BUCKETS = 256


def text_digest(text_col: str = "text") -> Column:
    """Return the lowercase hex SHA-256 digest of the whitespace-normalised text."""
    return F.sha2(
        F.regexp_replace(
            F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"\s+", " "
        ),
        256,
    )


def label_exact_duplicates(
    docs: DataFrame, heavy_hitters: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Return each row's `doc_id`, its duplicate group's `keep_id` and `group_size`, a `kept` flag, and `text_sha256`.

    Exactly one row per distinct text is kept: the one with the smallest id, nulls last. Identical rows all count
    towards the group size, and at most one of them is kept. Empty input produces no rows.
    """
    digests = _compute_digests(docs)
    heavy_groups = F.broadcast(aggregate_heavy_hitters(digests, heavy_hitters))
    frequent_rows = digests.join(heavy_groups, "digest")
    infrequent_rows = digests.join(heavy_groups, "digest", "left_anti").withColumns(
        {
            name: agg_expr.over(Window.partitionBy("digest"))
            for name, agg_expr in _group_aggregations().items()
        }
    )
    return frequent_rows.unionByName(infrequent_rows).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("winner.row_no")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, heavy_hitters: int = MAX_HEAVY_HITTERS) -> DataFrame:
    """Return the rows that `label_exact_duplicates` marks as kept, with all their columns.

    Duplicates of heavy-hitter texts are filtered out before the shuffle.
    """
    digest_col = temp_column_name("digest")
    canonical_col = temp_column_name("winner")
    heavy_groups = (
        aggregate_heavy_hitters(_compute_digests(docs), heavy_hitters)
        .select("digest", "winner")
        .toDF(digest_col, canonical_col)
    )
    joined = docs.withColumn(digest_col, text_digest()).join(
        F.broadcast(heavy_groups), digest_col, "left"
    )
    candidates = joined.filter(
        F.isnull(canonical_col)
        | F.col("doc_id").eqNullSafe(F.col(canonical_col)["doc_id"])
    )
    return first_per_group(candidates.drop(canonical_col), digest_col).select(
        *quoted_columns(docs)
    )


def aggregate_heavy_hitters(digests: DataFrame, heavy_hitters: int) -> DataFrame:
    """Compute the exact canonical row (`winner`) and `group_size` for up to `heavy_hitters` frequent digests.

    Digests are selected by estimated frequency. The selection affects only how their rows are processed, never the
    deduplication result.
    """
    candidates = F.broadcast(_find_frequent_fingerprints(digests, heavy_hitters))
    candidate_rows = digests.join(
        candidates, F.xxhash64("digest") == F.col("item"), "left_semi"
    )
    group_stats = candidate_rows.groupBy("digest").agg(
        *(agg_expr.alias(name) for name, agg_expr in _group_aggregations().items())
    )
    return materialize_stage(group_stats.filter(F.col("group_size") > 1), "winners")


def _find_frequent_fingerprints(digests: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` digest hashes with the highest estimated counts.

    Sketches are merged per bucket and then summed, so that no task receives a sketch from every partition.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.xxhash64("digest"),
        F.lit(limit),
        F.lit(COUNTERS_PER_HITTER * limit),
    )
    bucketed = digests.withColumn("lane", F.spark_partition_id() % MERGE_BUCKETS)
    counters = (
        bucketed.groupBy("lane").agg(top_k.alias("summary")).select(F.inline("summary"))
    )
    merged = (
        counters.groupBy("item")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > 1)
    )
    return merged.orderBy(F.desc("count"), "item").limit(limit).select("item")


def _compute_digests(docs: DataFrame) -> DataFrame:
    row_no = F.monotonically_increasing_id().alias("row_no")
    return materialize_stage(
        docs.select("doc_id", text_digest().alias("digest"), row_no), "digests"
    )


def _group_aggregations() -> dict[str, Column]:
    sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "row_no")
    return {"winner": F.min(sort_key), "group_size": F.count("*")}
