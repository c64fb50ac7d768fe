"""Single-linkage clustering with a distance threshold, without enumerating all point pairs.

Space is partitioned into tiles that overlap by the link distance, so every link is contained in some tile. Each tile
is clustered independently. Most local clusters lie entirely within their tile and are already final; the few that
reach an overlap are merged through their shared points. Dense regions are reduced first, so a tile always fits in
one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from athlytics.operators.components import connected_components
from athlytics.operators.crowds import AXES, CUBE_SIDE, reduce_dense_cubes
from athlytics.operators.kernels import (
    apply_kernel,
    expand_ranges,
    values,
    align_batches_to_groups,
)
from athlytics.operators.skew import Salting, min_slice_rows
from athlytics.scratch import materialize

LINKS_PER_LARGE_TILE = 128
LINKS_PER_SMALL_TILE = 4


def proximity_clusters(
    points: DataFrame, link_distance: float, within: Sequence[str] = ()
) -> DataFrame:
    """Cluster points that have a unique `id`, a `weight` and the coordinates `x`, `y` and `z`.

    Two points are linked if they are at most `link_distance` apart and match on the `within` columns. Each point is
    returned with `cluster`, the minimum ID in its cluster, and `cluster_weight`, the cluster's total weight.
    """
    points = materialize(points, "points")
    untiled = _TiledPoints.whole(points, within)
    tiled = untiled.in_tiles(link_distance, F.lit(LINKS_PER_LARGE_TILE))
    if (
        points.count() <= 2 * min_slice_rows(points.sparkSession)
        or not tiled.if_crowded()
    ):
        return _cluster(tiled, points, link_distance)
    if not (reduced := reduce_dense_cubes(points, link_distance, within)):
        return _cluster(_assign_tiles(untiled, link_distance), points, link_distance)
    retained = materialize(reduced[0], "thinned")
    pruned = reduced[1]
    clustered = _cluster(
        _assign_tiles(_TiledPoints.whole(retained, within), link_distance),
        retained,
        link_distance,
    )
    anchors = clustered.select(F.col("id").alias("anchor"), "cluster", "cluster_weight")
    labelled_pruned = (
        Salting.of(pruned, ["anchor"])
        .join(pruned, anchors, spread_by="id")
        .drop("anchor", *AXES)
    )
    return labelled_pruned.unionByName(
        clustered.drop("weight").withColumnRenamed("own_weight", "weight")
    )


def _cluster(units: _TiledPoints, points: DataFrame, link_distance: float) -> DataFrame:
    is_tile_start = (
        F.row_number().over(Window.partitionBy(*units.key).orderBy("id")) == 1
    )
    sorted_df = units.rows.withColumn("_opens", is_tile_start).sortWithinPartitions(
        *units.key, "id"
    )
    labelled = apply_kernel(
        sorted_df.select(*points.columns, "_opens", "_home", "_shared"),
        partial(_label_local_clusters, link_distance),
        cluster=points.schema["id"].dataType,
        cluster_weight=LongType(),
        _unfinished=BooleanType(),
    )
    return _merge_local_clusters(materialize(labelled.drop(*AXES, "_opens"), "pieces"))


def _assign_tiles(points: _TiledPoints, link_distance: float) -> _TiledPoints:
    """Assign points to large tiles to minimise replication, subdividing only the tiles with too many points."""
    tiled = points.in_tiles(link_distance, F.lit(LINKS_PER_LARGE_TILE))
    if flagged := tiled.if_crowded():
        return flagged.in_tiles(
            link_distance,
            F.when(F.col("_crowded"), LINKS_PER_SMALL_TILE).otherwise(math.inf),
        )
    return tiled


@dataclass(frozen=True)
class _TiledPoints:
    """Points grouped into tiles by `key`. `_shared` flags replicated points, and `_home` flags the primary copy."""

    rows: DataFrame
    key: tuple[str, ...]

    @classmethod
    def whole(cls, points: DataFrame, within: Sequence[str]) -> _TiledPoints:
        return cls(
            points.withColumns({"_home": F.lit(True), "_shared": F.lit(False)}),
            tuple(within),
        )

    def in_tiles(self, link_distance: float, links_per_side: Column) -> _TiledPoints:
        """Assign each point to its home tile and replicate it to lower-indexed tiles within the link distance."""
        tile_size = link_distance * links_per_side
        overlap = link_distance * 1.001
        df = self.rows
        key = self.key
        is_home = F.col("_home")
        is_shared = F.col("_shared")
        for axis in AXES:
            tile_col = f"_tile_{len(key)}"
            home_tile, min_tile = (
                F.floor((F.col(axis) - shift) / tile_size + 0.5)
                for shift in (0, overlap)
            )
            df = df.withColumn(tile_col, F.explode(F.sequence(min_tile, home_tile)))
            key = (*key, tile_col)
            is_home = is_home & (F.col(tile_col) == home_tile)
            is_shared = is_shared | (min_tile < home_tile)
        return _TiledPoints(
            df.withColumns({"_home": is_home, "_shared": is_shared}).drop("_crowded"),
            key,
        )

    def if_crowded(self) -> _TiledPoints | None:
        """Flag points as `_crowded` if their tile has too many rows for one task. Return None if no tile does."""
        counts = (
            self.rows.groupBy(*self.key)
            .count()
            .filter(F.col("count") > 2 * min_slice_rows(self.rows.sparkSession))
        )
        hot_tiles = materialize(
            counts.select(*self.key, F.lit(True).alias("_crowded")), "crowded"
        )
        if hot_tiles.isEmpty():
            return None
        return _TiledPoints(
            Salting.of(self.rows, self.key).join(
                self.rows, hot_tiles, spread_by="id", how="left"
            ),
            self.key,
        )


def _merge_local_clusters(labelled: DataFrame) -> DataFrame:
    """Merge local clusters that share a point, and return one row per point."""
    shared = labelled.filter("_shared")
    edges = shared.select(
        F.col("cluster").alias("left"),
        F.min("cluster").over(Window.partitionBy("id")).alias("right"),
    )
    components = connected_components(edges).withColumnRenamed("node", "cluster")
    home_points = labelled.filter("_home").drop("_home", "_shared")
    resolved = home_points.filter(~F.col("_unfinished"))
    unresolved = home_points.filter("_unfinished")
    local_clusters = (
        unresolved.groupBy("cluster")
        .agg(F.sum("weight").alias("weight"))
        .join(components, "cluster", "left")
        .withColumn("component", F.coalesce("component", "cluster"))
    )
    window = Window.partitionBy("component")
    totals = local_clusters.select(
        "cluster",
        F.min("cluster").over(window).alias("_least"),
        F.sum("weight").over(window).alias("_total"),
    )
    merged = unresolved.join(totals, "cluster").withColumns(
        {"cluster": F.col("_least"), "cluster_weight": F.col("_total")}
    )
    return resolved.unionByName(merged.drop("_least", "_total")).drop("_unfinished")


def _label_local_clusters(
    link_distance: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "_opens"):
        coordinates = np.column_stack([values(batch, axis) for axis in AXES])
        roots = find_component_roots(
            coordinates, values(batch, "_opens"), link_distance
        )
        weights = np.bincount(
            roots, values(batch, "weight") * values(batch, "_home")
        ).astype(np.int64)
        needs_merge = np.bincount(roots, values(batch, "_shared")) > 0
        yield (
            batch.append_column("cluster", batch.column("id").take(roots))
            .append_column("cluster_weight", pa.array(weights[roots]))
            .append_column("_unfinished", pa.array(needs_merge[roots]))
        )


def find_component_roots(
    coordinates: np.ndarray, is_group_start: np.ndarray, link_distance: float
) -> np.ndarray:
    """Return the index of the first row in each row's connected component, within groups marked by `is_group_start`.

    Points are binned into cubes small enough that all points in a cube are linked. A single link is then enough to
    connect two cubes, and the search for one stops as soon as they are in the same component.
    """
    group_ids = np.cumsum(is_group_start) - 1
    grid = np.floor(coordinates / (link_distance * CUBE_SIDE)).astype(np.int64)
    grid -= np.minimum.reduceat(grid, np.flatnonzero(is_group_start))[group_ids] - 2
    width = grid.max() + 3
    flat_index = np.ravel_multi_index(
        (group_ids, *grid.T), (group_ids[-1] + 1, width, width, width)
    )
    sort_order = np.argsort(flat_index, kind="stable")
    cube_keys, starts, sizes = np.unique(
        flat_index[sort_order], return_index=True, return_counts=True
    )
    points = coordinates[sort_order]
    point_to_cube = np.repeat(np.arange(len(starts)), sizes)

    def is_within_distance(delta: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", delta, delta) <= link_distance**2

    src_cubes, dst_cubes = _neighbouring_cubes(cube_keys, width)
    pair_idx, point_idx = expand_ranges(starts[src_cubes], sizes[src_cubes])
    cube_idx = dst_cubes[pair_idx]
    bbox_min = np.minimum.reduceat(points, starts)
    bbox_max = np.maximum.reduceat(points, starts)
    active = is_within_distance(
        points[point_idx]
        - np.clip(points[point_idx], bbox_min[cube_idx], bbox_max[cube_idx])
    )
    roots, offset = np.arange(len(starts)), 0
    while active.any():
        point_idx = point_idx[active]
        cube_idx = cube_idx[active]
        linked = is_within_distance(
            points[point_idx] - points[starts[cube_idx] + offset]
        )
        roots = _union_sets(roots, point_to_cube[point_idx[linked]], cube_idx[linked])
        offset += 1
        active = (roots[point_to_cube[point_idx]] != roots[cube_idx]) & (
            offset < sizes[cube_idx]
        )

    first_row_by_root = np.full(len(starts), len(points))
    np.minimum.at(first_row_by_root, roots, sort_order[starts])
    first_rows = np.empty_like(sort_order)
    first_rows[sort_order] = first_row_by_root[roots[point_to_cube]]
    return first_rows


def _neighbouring_cubes(
    cube_keys: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique pairs of occupied cubes that are at most two steps apart on every axis."""
    pairs = []
    for offset in product(range(3), range(-2, 3)):
        if offset >= (0, 0):
            shifted_keys = cube_keys + (offset[0] * width + offset[1]) * width
            low = np.searchsorted(
                cube_keys, shifted_keys + (1 if offset == (0, 0) else -2)
            )
            high = np.searchsorted(cube_keys, shifted_keys + 2, side="right")
            pairs.append(expand_ranges(low, high - low))
    src_cubes, dst_cubes = np.concatenate(pairs, axis=1)
    return src_cubes, dst_cubes


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find with full path compression: each entry of `roots` points directly to its set's root."""
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
