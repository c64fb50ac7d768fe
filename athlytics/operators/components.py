"""Connected components of a graph using randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from athlytics.operators.skew import Salting, min_slice_rows
from athlytics.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for each node connected to another by an edge (`left`, `right`).

    Each component is labelled with one of its node ids. Every step merges each node into the neighbour with
    the lowest hash, removing a constant fraction of the nodes on average. The number of steps is therefore
    logarithmic in the size of the largest component, regardless of its diameter, and the graph shrinks each step.
    """
    steps, edges = [], _materialize_edges(edges)
    while n_edges := edges.count():
        merge_targets = materialize(
            _select_merge_targets(edges, step=len(steps)), "leaders"
        )
        steps.append((merge_targets, n_edges))
        edges = _materialize_edges(
            _relabel_nodes(edges, n_edges, ["left", "right"], merge_targets)
        )
    if not steps:
        return edges.toDF("node", "component").limit(0)
    components, _ = steps.pop()
    for merge_targets, n_edges in reversed(steps):
        components = _relabel_nodes(merge_targets, n_edges, ["component"], components)
    return components


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter(F.col("left") != F.col("right")).select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return materialize(canonical_edges.distinct(), "edges")


def _select_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Select each node's merge target. Ranking by hash alone would only halve a star graph per step.

    Two rules contract stars in one or two steps: the first step ranks by node id, and odd steps forbid self-merges.
    """

    def build_sort_key(node_col: str) -> Column:
        return F.struct(
            (F.xxhash64(F.lit(step), node_col) if step else F.lit(0)).alias("lot"),
            F.col(node_col).alias("node"),
        )

    def build_candidate(src: str, dst: str) -> Column:
        best = (
            build_sort_key(dst)
            if step % 2
            else F.least(build_sort_key(src), build_sort_key(dst))
        )
        return F.struct(F.col(src).alias("node"), best.alias("best"))

    candidates = edges.select(
        F.inline(
            F.array(build_candidate("left", "right"), build_candidate("right", "left"))
        )
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _relabel_nodes(
    pairs: DataFrame, n_edges: int, node_cols: list[str], merge_targets: DataFrame
) -> DataFrame:
    """Replace `node_cols` in materialized pairs with their merge targets, salting high-degree nodes to avoid skew."""
    relabelled = pairs.withColumn("_pair", F.xxhash64(*pairs.columns))
    for node_col in node_cols:
        salting = (
            Salting.of(pairs, [node_col])
            if n_edges > min_slice_rows(pairs.sparkSession)
            else Salting((node_col,), {})
        )
        mapping = merge_targets.select(
            F.col("node").alias(node_col), F.col("component").alias("_into")
        )
        relabelled = salting.join(relabelled, mapping, spread_by="_pair", how="left")
        relabelled = relabelled.withColumn(
            node_col, F.coalesce("_into", node_col)
        ).drop("_into")
    return relabelled.select(*pairs.columns)
