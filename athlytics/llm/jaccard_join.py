"""Near-duplicate clustering with an exact Jaccard similarity join on the pigeonhole signatures from `shingles`.

Clusters are the connected components of the similarity graph of the documents' shingle sets.

1. Prune sets with enough unique segments to rule out any match. This removes most sets. The remaining candidates
   are deduplicated, so each distinct set is processed once.
2. Index each candidate's segments and their single-shingle deletion neighbourhoods. Each set then selects its
   required number of probes, preferring those with the fewest candidates, which avoids boilerplate.
3. Instead of generating candidate pairs, group the sets matched by all probes that share a leader into a *canopy*.
   Canopies with high overlap are merged, then verified in bounded-size tiles that return only a spanning forest.
4. In canopies with several tiles, compare the sets outside the largest component against the whole canopy.

The cost of a large near-duplicate cluster is therefore linear in its size, and no edge between clusters is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from athlytics.llm.arrays import sanitize_text
from athlytics.llm.frames import (
    smaller_input_splits,
    first_per_group,
    join_with_auto_broadcast,
    salted_join,
    materialize_stage,
    temp_column_name,
)
from athlytics.llm.shingles import (
    SimilarityConfig,
    find_local_components,
    deletion_neighbourhoods,
    shingle_sketch,
)
from athlytics.operators.components import connected_components
from athlytics.scratch import drop_materialized

# Each shared shingle that a probe matches reduces the odds of a false positive by roughly this factor.
ODDS_PER_SHINGLE = 8
# A signature takes ten times its stored size in the aggregation hash table, so use smaller input splits than for text.
SIGNATURE_SPLITS = 4


@dataclass(frozen=True)
class TilingConfig:
    """Approximate limits on the number of sets and total shingles compared in one tile."""

    sets: int = 512
    shingles: int = 2**19


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its cluster's smallest id, or its own if unmatched).

    A text that is null or has no words has no shingles and matches nothing. Rows are matched on text alone, so
    identical rows share a cluster. A null id never labels a cluster with a non-null id. Empty input produces no rows.
    """
    component_id = F.coalesce("least_id", "doc_id").alias("component_id")
    return _assign_components(docs, similarity, tiling).select(
        "doc_id", F.col("size").alias("n_shingles"), component_id
    )


def drop_similar(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from `cluster_near_duplicates`, with all its columns.

    Rows without words are always kept.
    """
    group_col = temp_column_name("group")
    is_canonical_col = temp_column_name("leads")
    clustered = _assign_components(docs, similarity, tiling).filter(
        F.isnotnull("component")
    )
    has_min_id = F.col("doc_id").eqNullSafe(F.col("least_id")).alias(is_canonical_col)
    key_counts = clustered.groupBy(
        *_row_key_columns(), F.col("component").alias(group_col), has_min_id
    ).count()
    # A canonical row needs a tie-break only if other rows in its cluster share its id.
    same_id_count = F.sum("count").over(Window.partitionBy(group_col, "doc_id"))
    drop_candidates = (
        key_counts.withColumn("count", same_id_count)
        .filter(~F.col(is_canonical_col) | (F.col("count") > 1))
        .drop("count")
    )
    drop_candidates = materialize_stage(drop_candidates, "doubtful")
    retained_docs = join_with_auto_broadcast(
        docs,
        drop_candidates.select(*_row_key_columns()),
        _row_key_columns(),
        "left_anti",
    )
    tied_keys = drop_candidates.filter(is_canonical_col).drop(is_canonical_col)
    if tied_keys.isEmpty():
        return retained_docs
    return retained_docs.union(
        first_per_group(
            join_with_auto_broadcast(docs, tied_keys, _row_key_columns()), group_col
        ).drop(group_col)
    )


def _row_key_columns() -> dict[str, Column]:
    """Return the composite key that distinguishes rows even when `doc_id` is not unique."""
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, tiling: TilingConfig
) -> DataFrame:
    """Return each row's key and `size`, plus its `component` and that component's `least_id` (null for pruned sets)."""
    sketches = _sketch_rows(docs, similarity)
    row_metadata = materialize_stage(sketches.drop("entries"), "rows")
    with smaller_input_splits(docs.sparkSession, SIGNATURE_SPLITS):
        candidates = materialize_stage(_find_candidates(sketches), "suspects")
    drop_materialized(sketches)
    sets = _attach_texts(docs, candidates)
    components = _link_similar_sets(
        _merge_overlapping_canopies(_build_canopies(sets, similarity)),
        sets,
        similarity,
        tiling,
    )
    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("least_id"))
    labels = salted_join(components, min_ids, "component", spread_by="node").select(
        "digest", "component", "least_id"
    )
    return salted_join(row_metadata, labels, "digest", spread_by="node", how="left")


def _sketch_rows(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's key and `shingle_sketch`, and assign it a unique `node` id."""
    key_cols = (value.alias(name) for name, value in _row_key_columns().items())
    sketches = docs.select(*key_cols, shingle_sketch(similarity).alias("set"))
    return materialize_stage(
        sketches.select(
            *_row_key_columns(), "set.*", F.monotonically_increasing_id().alias("node")
        ),
        "outlines",
    )


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return the row with the smallest id for each distinct shingle set that may match another row's set."""
    entries = _entries(sketches)
    signatures = entries.select("entry", F.explode("signatures").alias("signature"))
    signature_counts = signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("entry").alias("entry")
    )
    unique_counts = (
        signature_counts.filter(F.col("holders") == 1).groupBy("entry").count()
    )
    candidates = entries.join(unique_counts, "entry", "left").filter(
        F.zeroifnull("count") < F.col("need")
    )
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("has_no_id"), *_row_key_columns(), "node")
    ).alias("row")
    return (
        candidates.groupBy("digest")
        .agg(first_row)
        .select("digest", "row.*")
        .drop("has_no_id")
    )


def _entries(sets: DataFrame) -> DataFrame:
    """Explode each set into one row per band, with a unique `entry` id."""
    exploded = sets.select("*", F.posexplode("entries").alias("place", "fields")).drop(
        "entries"
    )
    return exploded.select(
        "*", (2 * F.col("node") + F.col("place")).alias("entry"), "fields.*"
    ).drop("place", "fields")


def _attach_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    texts = join_with_auto_broadcast(
        docs.select("doc_id", "text"), candidates, _row_key_columns()
    )
    return materialize_stage(
        first_per_group(texts, "node").withColumn("text", sanitize_text()), "sets"
    )


def _build_canopies(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (`canopy`, `node`, `size`) rows such that any two similar sets share a canopy."""
    entries = _entries(
        sets.select("node", deletion_neighbourhoods(similarity).alias("set")).select(
            "node", "set.*"
        )
    )
    postings = materialize_stage(
        entries.select("node", "size", "entry", "need", F.inline("segments")),
        "postings",
    )
    agg_exprs = (
        F.count("*").alias("holders"),
        F.min("node").alias("leader"),
        F.first("deletions").alias("deletions"),
    )
    segments = materialize_stage(
        postings.groupBy("signature").agg(*agg_exprs), "segments"
    )
    neighbours = materialize_stage(_find_neighbour_segments(segments), "neighbours")
    probes = materialize_stage(
        _select_cheapest_probes(postings, segments, neighbours), "probes"
    )

    exact_matches = segments.join(
        probes.filter(~F.col("is_wide")), "signature", "left_semi"
    )
    neighbour_matches = neighbours.join(
        probes.filter("is_wide"), "signature", "left_semi"
    )
    signature_canopies = exact_matches.select("signature", "leader").union(
        neighbour_matches.select(F.explode(F.array("signature", "other")), "host")
    )
    matched_postings = salted_join(
        postings,
        signature_canopies.toDF("signature", "canopy").distinct(),
        "signature",
        spread_by="node",
    )
    members = materialize_stage(
        matched_postings.select("canopy", "node", "size").distinct(), "canopies"
    )
    drop_materialized(postings, segments, neighbours, probes)
    return members


def _find_neighbour_segments(segments: DataFrame) -> DataFrame:
    """Return segment pairs that differ by one shingle, in both orders. `host` is the more frequent segment's leader."""
    segment = F.struct("holders", "leader", "signature")
    deletions = segments.select(
        segment.alias("longer"), F.explode("deletions").alias("signature")
    )
    pairs = deletions.join(
        segments.select(segment.alias("shorter"), "signature"), "signature"
    )
    directed_pairs = (
        F.struct(
            F.col(f"{src}.signature"),
            F.col(f"{dst}.signature").alias("other"),
            F.col(f"{dst}.holders"),
        )
        for src, dst in (("longer", "shorter"), ("shorter", "longer"))
    )
    return pairs.select(
        F.inline(F.array(*directed_pairs)),
        F.greatest("longer", "shorter")["leader"].alias("host"),
    )


def _select_cheapest_probes(
    postings: DataFrame, segments: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Select each set's cheapest probes, and return those with matches as distinct (`signature`, `is_wide`) rows.

    An exact probe matches the other sets that contain a segment. A wide probe extends it to sets that contain a
    neighbouring segment. A probe's cost is its expected number of false positives.
    """
    neighbour_counts = neighbours.groupBy("signature").agg(
        F.sum("holders").alias("nearby")
    )
    false_positive_rate = F.pow(
        ODDS_PER_SHINGLE, -F.least(F.size("deletions"), F.lit(8))
    )
    costs = (
        segments.join(neighbour_counts, "signature", "left")
        .filter((F.col("holders") > 1) | F.isnotnull("nearby"))
        .select(
            "signature",
            ((F.col("holders") - 1) * false_positive_rate).alias("equal"),
            (F.col("nearby") * false_positive_rate * ODDS_PER_SHINGLE).alias("nearby"),
        )
    )
    with_costs = salted_join(
        postings.select("entry", "need", "signature"),
        costs,
        "signature",
        "entry",
        "left",
    ).fillna(0)
    probes = with_costs.withColumn("is_wide", F.explode(F.lit([False, True])))
    marginal_cost = F.when(F.col("is_wide"), F.col("nearby")).otherwise(F.col("equal"))
    total_cost = F.col("equal") + F.when(F.col("is_wide"), F.col("nearby")).otherwise(0)
    rank = F.row_number().over(
        Window.partitionBy("entry").orderBy(total_cost, "is_wide", "signature")
    )
    selected = probes.withColumn("place", rank).filter(
        (F.col("place") <= F.col("need")) & (marginal_cost > 0)
    )
    return selected.select("signature", "is_wide").distinct()


def _merge_overlapping_canopies(members: DataFrame) -> DataFrame:
    """Merge each canopy into the largest canopy that contains most of its sets.

    A large cluster produces many nearly identical canopies. A canopy is merged only if comparing its remaining sets
    against the whole target costs no more than verifying it separately.
    """
    with_sizes = salted_join(
        members,
        materialize_stage(members.groupBy("canopy").count(), "sizes"),
        "canopy",
        spread_by="node",
    )
    largest_canopy = F.max(F.struct("count", "canopy")).over(Window.partitionBy("node"))
    votes = (
        with_sizes.withColumn("home", largest_canopy)
        .groupBy("canopy", "count", "home")
        .agg(F.count("*").alias("votes"))
    )
    is_merge_cheaper = (1 - F.col("votes") / F.col("count")) * F.col(
        "home.count"
    ) < F.col("count") / 2
    merge_targets = (
        votes.filter(is_merge_cheaper)
        .groupBy("canopy")
        .agg(F.max(F.struct("votes", "home.canopy"))["canopy"].alias("into"))
    )
    with_targets = salted_join(
        members,
        materialize_stage(merge_targets, "moves"),
        "canopy",
        spread_by="node",
        how="left",
    )
    return materialize_stage(
        with_targets.select(
            F.coalesce("into", "canopy").alias("canopy"), "node", "size"
        ).distinct(),
        "canopies",
    )


def _link_similar_sets(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    tiling: TilingConfig,
) -> DataFrame:
    """Label each set with its connected `component` and drop the text column."""
    tiles_needed = F.greatest(
        F.count("*") / tiling.sets, F.sum("size") / tiling.shingles
    )
    tile_counts = members.groupBy("canopy").agg(
        F.ceil(F.least(tiles_needed, F.count("*") / 2)).alias("tiles")
    )
    members = materialize_stage(
        salted_join(members, tile_counts, "canopy", spread_by="node"), "members"
    )

    # Partition multi-tile canopies twice with different salts, so edges from the second pass connect the first's tiles.
    tiles = members.withColumn(
        "row", F.explode(F.sequence(F.lit(1), F.least("tiles", F.lit(2))))
    )
    tiles = tiles.withColumns(
        {"column": _lane("tiles", "row"), "component": F.col("node")}
    )
    components = _merge_components(
        sets.drop("text").withColumn("component", F.col("node")),
        _verify(tiles, sets, similarity),
    )
    multi_tile_members = members.filter(F.col("tiles") > 1)
    if multi_tile_members.isEmpty():
        return components
    labelled_members = materialize_stage(
        multi_tile_members.join(components.select("node", "component"), "node"),
        "crowds",
    )
    return _merge_components(
        components, _verify(_build_remaining_tiles(labelled_members), sets, similarity)
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel components connected by `edges` with a single component id."""
    merge_targets = connected_components(edges).toDF("component", "into")
    with_targets = salted_join(
        components, merge_targets, "component", spread_by="node", how="left"
    )
    return materialize_stage(
        with_targets.withColumn("component", F.coalesce("into", "component")).drop(
            "into"
        ),
        "components",
    )


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of sets in a canopy, unless both are already in its largest component."""
    component_sizes = members.groupBy("canopy", "tiles", "component").count()
    unmerged_fraction = 1 - F.max("count") / F.sum("count")
    largest_component = F.max(F.struct("count", "component"))["component"].alias(
        "largest"
    )
    canopy_grids = component_sizes.groupBy("canopy").agg(
        largest_component, F.ceil(F.max("tiles") * unmerged_fraction).alias("rows")
    )
    pending = salted_join(
        members,
        materialize_stage(canopy_grids.filter(F.col("rows") > 0), "divided"),
        "canopy",
        spread_by="node",
    )

    def explode_range(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    unmerged = pending.filter(F.col("component") != F.col("largest"))
    row_side = unmerged.select(
        "*", _lane("rows").alias("row"), explode_range("tiles").alias("column")
    )
    column_side = pending.select(
        "*",
        explode_range("rows").alias("row"),
        _lane("tiles", "canopy").alias("column"),
    )
    return row_side.unionByName(column_side)


def _lane(bucket_count_col: str, *salt_cols: str) -> Column:
    return F.pmod(F.xxhash64("node", *salt_cols), F.col(bucket_count_col))


def _verify(
    tiles: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster the sets in each tile, returning edges (`left`, `right`) from a cluster's lowest component id to the rest."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("component")
        component_ids = tile["component"].to_numpy()
        root_ids = component_ids[
            find_local_components(tile["text"].combine_chunks(), similarity)
        ]
        return pa.table(
            {
                "left": root_ids[root_ids != component_ids],
                "right": component_ids[root_ids != component_ids],
            }
        )

    with_texts = tiles.select("canopy", "row", "column", "node", "component").join(
        sets.select("node", "text"), "node"
    )
    return with_texts.groupBy("canopy", "row", "column").applyInArrow(
        find_spanning_edges, "left bigint, right bigint"
    )
