"""Balanced sampling using the cube method (Deville and Tillé, Biometrika 2004).

Each unit starts with its inclusion probability. The flight phase runs a random walk on these probabilities that
preserves their expectations, as well as each stratum's expected unit count and total size. Each step drives another
probability to 0 or 1. With two constraints, the walk continues until at most two units are undecided, and the landing
phase rounds those.

To scale to any stratum size, the flight phase runs in small hash buckets called cells. Each cell's undecided units are
regrouped into the cells of the next level, which has about 1% of the rows, until the stratum fits in one cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from athlytics.llm.frames import deterministic_uniform, materialize_stage
from athlytics.operators.kernels import apply_kernel, values, align_batches_to_groups

UNITS_PER_CELL = 200
NUM_CONSTRAINTS = 2
TOLERANCE = 1e-9


def balanced_sample(
    units: DataFrame, stratum_col: str, key_col: str, seed: int
) -> DataFrame:
    """Round each unit's `chance` to 0 or 1 so that the sample matches each stratum's expected count and total `size`.

    `key_col` identifies a unit within its stratum, and the `stratum_units` column holds the stratum's unit count.
    The sample is deterministic for a given seed and set of rows, regardless of row order or partitioning.
    """
    level_results = []
    is_undecided = ~F.col("chance").isin(0, 1)
    pending = units.withColumn("cells", F.ceil(F.col("stratum_units") / UNITS_PER_CELL))
    while not level_results or not pending.isEmpty():
        updated = materialize_stage(
            _run_flight_phase_per_cell(
                pending, stratum_col, key_col, draw=f"{seed}/{len(level_results)}"
            ),
            "flight",
        )
        level_results.append(updated.filter(~is_undecided))
        pending = updated.filter(is_undecided).withColumn(
            "cells", F.ceil(NUM_CONSTRAINTS * F.col("cells") / UNITS_PER_CELL)
        )
    return reduce(DataFrame.unionByName, level_results).select(*units.columns)


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    is_cell_start: np.ndarray,
    uniform_draws: np.ndarray,
) -> np.ndarray:
    """Run the flight phase, vectorised across cells.

    `is_cell_start` marks the first row of each cell. Units within a cell must be sorted by descending size.
    """
    probs = _snap_probabilities(probs)
    cell_ids = np.cumsum(is_cell_start) - 1
    cell_starts = np.flatnonzero(is_cell_start)
    active = np.arange(len(probs))
    for step in range(len(probs)):
        active = active[probs[active] % 1 > 0]
        active = active[
            np.bincount(cell_ids[active])[cell_ids[active]] > NUM_CONSTRAINTS
        ]
        if not len(active):
            break
        is_pivot = np.diff(cell_ids[active], prepend=-1) > 0
        pivots = np.flatnonzero(is_pivot)
        active_cell_ids = np.cumsum(is_pivot) - 1
        active_probs = probs[active]
        direction = _null_space_direction(
            active_probs, sizes[active], active_cell_ids, pivots
        )
        forward_step = 1 / np.maximum.reduceat(
            np.maximum(direction / (1 - active_probs), -direction / active_probs),
            pivots,
        )
        backward_step = 1 / np.maximum.reduceat(
            np.maximum(-direction / (1 - active_probs), direction / active_probs),
            pivots,
        )
        goes_forward = (
            uniform_draws[cell_starts[cell_ids[active[pivots]]] + step]
            * (forward_step + backward_step)
            < backward_step
        )
        probs[active] = _snap_probabilities(
            active_probs
            + np.where(goes_forward, forward_step, -backward_step)[active_cell_ids]
            * direction
        )
    return probs


def land(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Run the landing phase: return the 0/1 rounding closest to the expected size, breaking ties by expected count."""
    outcomes = np.array(list(product((0.0, 1.0), repeat=len(probs))))
    errors = outcomes - probs
    return outcomes[np.lexsort([np.abs(errors.sum(axis=1)), np.abs(errors @ sizes)])[0]]


def _null_space_direction(
    probs: np.ndarray, sizes: np.ndarray, cell_ids: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Return a direction that adds 1 to each cell's largest unit, offset by the minimum weighted change to the others.

    This decides large units while many others can still compensate, and leaves small units for the landing phase.
    """
    weights = probs * (1 - probs) + 0.01
    weights[pivots] = 0
    weights /= np.add.reduceat(weights, pivots)[cell_ids]
    centred = sizes - np.add.reduceat(weights * sizes, pivots)[cell_ids]
    last_indices = np.append(pivots[1:], len(cell_ids)) - 1
    # Equal-sized units cannot offset a larger pivot, so shift probability between two of them instead.
    has_equal_sizes = sizes[pivots + 1] == sizes[last_indices]
    variances = np.where(
        has_equal_sizes, 1, np.add.reduceat(weights * centred**2, pivots)
    )
    direction = -weights * (1 + centred * (centred[pivots] / variances)[cell_ids])
    direction[pivots] = 1
    direction[has_equal_sizes[cell_ids]] = 0
    (
        direction[last_indices[has_equal_sizes]],
        direction[last_indices[has_equal_sizes] - 1],
    ) = (1, -1)
    return direction


def _snap_probabilities(probs: np.ndarray) -> np.ndarray:
    return np.where(probs < TOLERANCE, 0, np.where(probs > 1 - TOLERANCE, 1, probs))


def _run_flight_phase_per_cell(
    units: DataFrame, stratum_col: str, key_col: str, draw: str
) -> DataFrame:
    bucketed = units.withColumns(
        {
            "cell": F.floor(
                deterministic_uniform(F.lit(draw), key_col) * F.col("cells")
            ),
            "lot": deterministic_uniform(key_col, F.lit(draw)),
        }
    )
    largest_first = (F.desc("size"), key_col)
    is_first = (
        F.row_number().over(
            Window.partitionBy(stratum_col, "cell").orderBy(*largest_first)
        )
        == 1
    )
    ordered = bucketed.withColumn("is_first", is_first).sortWithinPartitions(
        stratum_col, "cell", *largest_first
    )
    return (
        apply_kernel(ordered, _settle, moved=DoubleType())
        .withColumn("chance", F.col("moved"))
        .select(*units.columns)
    )


def _settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "is_first"):
        sizes = values(batch, "size").astype(float)
        is_cell_start = values(batch, "is_first")
        probs = run_flight_phase(
            values(batch, "chance"), sizes, is_cell_start, values(batch, "lot")
        )
        landing_indices = np.flatnonzero(
            (probs % 1 > 0) & (values(batch, "cells") == 1)
        )
        for indices in np.split(
            landing_indices,
            np.flatnonzero(np.diff(np.cumsum(is_cell_start)[landing_indices])) + 1,
        ):
            probs[indices] = land(probs[indices], sizes[indices])
        yield batch.append_column("moved", pa.array(probs))
