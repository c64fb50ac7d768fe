"""Downsample dense regions of points while preserving their connected components.

Space is partitioned into cubes small enough that all points in a cube are within link distance. A dense cube then
needs only one representative point, plus one for each neighbouring cube it links to. These links are found by
comparing bounding boxes, which are subdivided only when the result is inconclusive. This avoids a point self-join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from athlytics.operators.skew import Salting
from athlytics.scratch import materialize

AXES = ("x", "y", "z")
# In units of link distance. The cube's diagonal is below 1, and a link crosses at most two cube boundaries per axis.
CUBE_SIDE = 0.57
DENSE_CUBE_POINTS = 128


def reduce_dense_cubes(
    points: DataFrame, link_distance: float, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame] | None:
    """Return the retained points and the removed points with their representative `anchor`; None if no cube is dense.

    The anchor is the point with the lowest `id` in its cube. Its `weight` is its `own_weight` plus the weights of
    the points it represents.
    """
    cube = F.struct(
        *group_cols,
        *(
            F.floor(F.col(axis) / (CUBE_SIDE * link_distance)).alias(axis)
            for axis in AXES
        ),
    )
    binned = points.withColumn("cube", cube)
    cubes = binned.groupBy("cube").agg(
        F.min("id").alias("anchor"), F.count("*").alias("points")
    )
    dense_cubes = materialize(
        cubes.filter(F.col("points") > DENSE_CUBE_POINTS).drop("points"), "crowded"
    )
    if dense_cubes.isEmpty():
        return None
    salting = Salting.of(binned, ["cube"])
    neighbours = _neighbour_cube_pairs(dense_cubes)
    nearby = salting.join(
        binned,
        neighbours.select(F.col("far").alias("cube")).distinct(),
        "id",
        "left_semi",
    )
    endpoints = _find_link_endpoints(
        materialize(nearby, "nearby"), neighbours.filter("near != far"), link_distance
    )

    labelled = salting.join(binned, dense_cubes, "id", "left").join(
        endpoints, F.col("id") == F.col("witness"), "left"
    )
    anchor = F.coalesce("witness", "anchor", "id").alias("anchor")
    labelled = materialize(labelled.select(*points.columns, anchor), "anchored")
    is_retained = F.col("anchor") == F.col("id")
    weights = labelled.groupBy(F.col("anchor").alias("id")).agg(
        F.sum("weight").alias("weight")
    )
    retained = (
        labelled.filter(is_retained)
        .withColumnRenamed("weight", "own_weight")
        .join(weights, "id")
    )
    return retained.drop("anchor"), labelled.filter(~is_retained)


def _neighbour_cube_pairs(cubes: DataFrame) -> DataFrame:
    """Pair each cube (`near`) with every cube (`far`) that may be within link distance, including itself."""
    pairs = cubes.select(F.col("cube").alias("near"), F.col("cube").alias("far"))
    for axis in AXES:
        shifted = F.col("far").withField(axis, F.col("far")[axis] + F.col("step"))
        pairs = pairs.withColumn("step", F.explode(F.lit([-2, -1, 0, 1, 2]))).select(
            "near", shifted.alias("far")
        )
    return pairs


def _find_link_endpoints(
    points: DataFrame, cube_pairs: DataFrame, link_distance: float
) -> DataFrame:
    """Return the endpoint ids of one link for each linked pair of cubes."""
    near = F.col("near")
    far = F.col("far")
    max_distance_sq = link_distance**2
    is_link = (
        _sum_of_squares(near["point"][axis] - far["point"][axis] for axis in AXES)
        <= max_distance_sq
    )
    gaps = (
        F.greatest(
            F.lit(0.0),
            near["low"][axis] - far["high"][axis],
            far["low"][axis] - near["high"][axis],
        )
        for axis in AXES
    )
    may_link = _sum_of_squares(gaps) <= max_distance_sq
    cube_pair = F.array(near["cell"]["cube"], far["cell"]["cube"])

    links_by_level = []
    parent = F.col("cube")
    side = None
    while not cube_pairs.isEmpty():
        boxes = materialize(_bounding_boxes(points, _grid_cell(side), parent), "boxes")
        for key in ("near", "far"):
            cube_pairs = (
                cube_pairs.join(boxes.toDF(key, "part"), key)
                .drop(key)
                .withColumnRenamed("part", key)
            )
        box_pairs = materialize(
            cube_pairs.filter(may_link).withColumn("cubes", cube_pair), "box-pairs"
        )
        endpoints = F.min(F.array(near["point"]["id"], far["point"]["id"])).alias(
            "ends"
        )
        links_by_level.append(box_pairs.filter(is_link).groupBy("cubes").agg(endpoints))
        unresolved = box_pairs.join(links_by_level[-1], "cubes", "left_anti")
        cube_pairs = unresolved.select(
            near["cell"].alias("near"), far["cell"].alias("far")
        )
        parent = _grid_cell(side)
        side = side / 2 if side else 2.0 ** math.floor(math.log2(link_distance / 2))
    return (
        reduce(DataFrame.union, links_by_level)
        .select(F.explode("ends").alias("witness"))
        .distinct()
    )


def _grid_cell(side: float | None) -> Column:
    """Return a point's grid cell within its cube, or the whole cube if `side` is None.

    Side lengths are powers of two, so cells nest and eventually contain a single location.
    """
    corner = (
        F.col(axis) - F.pmod(F.col(axis), F.lit(side)) if side else F.lit(0.0)
        for axis in AXES
    )
    return F.struct("cube", F.array(*corner).alias("corner"))


def _bounding_boxes(points: DataFrame, cell: Column, parent: Column) -> DataFrame:
    """Return the bounding box and a representative point for each non-empty cell, keyed by its `parent`."""
    low, high = (
        F.struct(*(agg_fn(axis).alias(axis) for axis in AXES))
        for agg_fn in (F.min, F.max)
    )
    boxes = points.groupBy(parent.alias("parent"), cell.alias("cell"))
    boxes = boxes.agg(
        low.alias("low"),
        high.alias("high"),
        F.min(F.struct("id", *AXES)).alias("point"),
    )
    return boxes.select("parent", F.struct("cell", "low", "high", "point").alias("box"))


def _sum_of_squares(differences: Iterable[Column]) -> Column:
    return sum(difference * difference for difference in differences)
