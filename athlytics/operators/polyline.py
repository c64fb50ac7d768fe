"""Distributed Douglas-Peucker simplification of polylines of any length.

Each key's points are split into fixed-size chunks (`_stretch`) by their index, so the split does not depend on
partitioning. Adjacent chunks share a boundary point. Each chunk is simplified in one task, and boundary points are
then removed wherever the line stays within the tolerance without them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from athlytics.operators.kernels import (
    apply_kernel,
    expand_ranges,
    values,
    align_batches_to_groups,
)
from athlytics.scratch import materialize

STRETCH_POINTS = 2**14
# Keep points that might fall within the tolerance only because of rounding error.
SAFETY_FACTOR = 1 - 1e-6


def simplify_lines(
    points: DataFrame, key: str, tolerance: float, max_points: int
) -> DataFrame:
    """Add a `kept` flag such that each dropped point is within `tolerance` of the segment between its kept neighbours.

    `points` has `x`, `y` and `place`, the zero-based index within the key. A line starts at a point flagged
    `opens_line` and ends just before the next such point. No key may have more than `max_points` points.
    """
    chunk_id = F.floor(F.col("place") / STRETCH_POINTS)
    is_boundary = (F.col("place") % STRETCH_POINTS == 0) & ~F.col("opens_line")
    chunked = points.withColumn(
        "_stretch", F.explode(F.sequence(chunk_id - is_boundary.cast("int"), chunk_id))
    )
    is_start = F.col("opens_line") | (
        F.row_number().over(Window.partitionBy(key, "_stretch").orderBy("place")) == 1
    )
    chunked = chunked.withColumns({"_opens": is_start, "_border": is_boundary})
    sorted_df = chunked.sortWithinPartitions(key, "_stretch", "place")
    flagged = apply_kernel(
        sorted_df,
        partial(_simplify_batches, tolerance),
        kept=BooleanType(),
        _by_border=BooleanType(),
    )
    flagged = flagged.filter(F.col("_stretch") == chunk_id)
    if max_points > STRETCH_POINTS:
        flagged = materialize(flagged, "stretches")
        required = _find_required_boundary_points(
            flagged.filter("_by_border").withColumnRenamed(key, "key"),
            tolerance * SAFETY_FACTOR,
        )
        boundaries = (
            flagged.filter("_border")
            .drop("kept")
            .join(required.toDF(key, "place", "kept"), [key, "place"], "left")
        )
        flagged = flagged.filter(~F.col("_border")).unionByName(
            boundaries.fillna({"kept": False})
        )
    return flagged.select(*points.columns, "kept")


def _find_required_boundary_points(points: DataFrame, tolerance: float) -> DataFrame:
    """Return the `key` and `place` of the boundary points that cannot be removed.

    `points` holds the points on segments that end at a boundary. Each iteration tests a set of non-adjacent
    boundary points, covering at least every other point in a consecutive run of them.
    """
    points = materialize(
        points.select("key", "place", "_stretch", "x", "y", "kept", "_border"),
        "by-borders",
    )
    vertices = points.filter("kept").select(
        "key", "place", "x", "y", "_border", F.col("_border").alias("untried")
    )
    window = Window.partitionBy("key").orderBy("place")
    vertex = F.struct("place", "x", "y")
    index = F.col("place")
    rank = F.when(F.col("untried"), F.struct(index.bitwiseAND(-index), index))
    is_candidate = F.col("untried") & (
        rank == F.least(rank, F.lag(rank).over(window), F.lead(rank).over(window))
    )
    ends = {"start": F.lag(vertex).over(window), "end": F.lead(vertex).over(window)}
    while not vertices.filter("untried").isEmpty():
        vertices = vertices.withColumns({"is_due": is_candidate, **ends})
        chunk_ids = F.explode(
            F.sequence(*(F.floor(F.col(end)["place"] / STRETCH_POINTS) for end in ends))
        )
        candidates = vertices.filter("is_due").select(
            "key", index.alias("tried"), *ends, chunk_ids.alias("_stretch")
        )
        spanned = points.join(candidates, ["key", "_stretch"]).filter(
            index.between(*(F.col(end)["place"] for end in ends))
        )
        required = (
            spanned.filter(_segment_distance_column() > tolerance)
            .select("key", F.col("tried").alias("place"))
            .distinct()
        )
        retained = vertices.filter(~F.col("is_due")).unionByName(
            vertices.join(required, ["key", "place"], "left_semi")
        )
        is_pending = (F.col("untried") & ~F.col("is_due")).alias("untried")
        vertices = materialize(
            retained.select("key", "place", "x", "y", "_border", is_pending), "corners"
        )
    return vertices.filter("_border").select("key", "place", "_border")


def _segment_distance_column() -> Column:
    """Return the distance from (`x`, `y`) to the segment between `start` and `end`."""
    offset_x, offset_y = (F.col(axis) - F.col("start")[axis] for axis in "xy")
    dx, dy = (F.col("end")[axis] - F.col("start")[axis] for axis in "xy")
    projection = F.zeroifnull(
        F.try_divide(offset_x * dx + offset_y * dy, dx * dx + dy * dy)
    )
    projection = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return F.hypot(offset_x - projection * dx, offset_y - projection * dy)


def _simplify_batches(
    tolerance: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "_opens"):
        keep_mask = douglas_peucker_mask(
            values(batch, "x") + 1j * values(batch, "y"),
            values(batch, "_opens"),
            tolerance,
        )
        is_boundary = values(batch, "_border")[keep_mask]
        vertex_idx = np.cumsum(keep_mask) - 1
        # Flag a point if it, or the nearest kept point on either side, is a boundary point.
        near_boundary = is_boundary.take(
            [vertex_idx - keep_mask, vertex_idx, vertex_idx + 1], mode="clip"
        ).any(axis=0)
        yield batch.append_column("kept", pa.array(keep_mask)).append_column(
            "_by_border", pa.array(near_boundary)
        )


def douglas_peucker_mask(
    points: np.ndarray, is_start: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the `points` (complex numbers) to keep. Each iteration splits all pending spans of all lines."""
    first = np.flatnonzero(is_start)
    last = np.r_[first[1:], len(points)] - 1
    keep_mask = is_start.copy()
    keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        interior_counts = last - first - 1
        span, index = expand_ranges(first + 1, interior_counts)
        span_starts = np.cumsum(interior_counts) - interior_counts
        distance = _distance_to_segment(
            points[index], points[first][span], points[last][span]
        )
        max_distance = np.maximum.reduceat(distance, span_starts)
        # Break ties by taking the middle point; otherwise a zigzag would advance only one point per iteration.
        farthest = np.flatnonzero(distance >= SAFETY_FACTOR * max_distance[span])
        bounds = np.searchsorted(farthest, np.r_[span_starts, len(index)])
        pivot = index[farthest[(bounds[:-1] + bounds[1:]) // 2]]
        needs_split = max_distance > SAFETY_FACTOR * tolerance
        keep_mask[pivot[needs_split]] = True
        first = np.r_[first[needs_split], pivot[needs_split]]
        last = np.r_[pivot[needs_split], last[needs_split]]
    return keep_mask


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    offset, direction = point - start, end - start
    projection = np.divide(
        offset, direction, out=np.zeros_like(offset), where=direction != 0
    ).real
    return np.abs(offset - np.clip(projection, 0, 1) * direction)
