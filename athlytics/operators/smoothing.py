"""Exponential smoothing over a key's whole history.

Each row updates the smoothed level: `level += rate * (target - level)`. Consecutive updates compose into a
single update with a combined rate and target. That makes the recurrence a prefix scan, which numpy can vectorise
within a slice and which needs only one value carried between slices.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from athlytics.operators.cuts import SLICE
from athlytics.operators.kernels import apply_kernel, values
from athlytics.operators.series import Series


def smooth_exponentially(
    series: Series, name: str, target: Column, rate: Column
) -> DataFrame:
    """Add a column `name` with the smoothed level after each row.

    `target` must be finite and `rate` must be in (0, 1]. The level is initialised to a key's first target, and
    resets wherever the rate is 1.
    """
    steps = series.with_columns(
        _target=target.cast("double"), _rate=rate.cast("double")
    )
    df, initial_level = steps.frame, F.col("_target")
    if steps.cuts:
        df = steps.join_carry(_initial_slice_levels(steps))
        initial_level = F.coalesce(_smoothing_step(F.col("_carry")), initial_level)
    is_first_row = F.row_number().over(steps.window()) == 1
    initialised_df = df.withColumns(
        {
            "_target": F.when(is_first_row, initial_level).otherwise(F.col("_target")),
            "_rate": F.when(is_first_row, 1.0).otherwise(F.col("_rate")),
        }
    )
    sorted_df = initialised_df.sortWithinPartitions(*steps.slice_key, *steps.order)
    input_columns = series.rows.columns
    smoothed_df = apply_kernel(
        sorted_df, partial(_add_levels, name), **{name: DoubleType()}
    )
    return smoothed_df.select(*input_columns, name)


def _smoothing_step(level: Column) -> Column:
    return F.col("_target") + (1 - F.col("_rate")) * (level - F.col("_target"))


def _initial_slice_levels(steps: Series) -> DataFrame:
    """Compute each hot slice's initial level by reducing every slice to one step and smoothing over those steps."""
    following_rows = steps.window(backward=True).rowsBetween(
        Window.unboundedPreceding, -1
    )
    weight = F.col("_rate") * F.coalesce(
        F.product(1 - F.col("_rate")).over(following_rows), F.lit(1.0)
    )
    slice_steps = (
        steps.hot_rows.withColumn("_weight", weight)
        .groupBy(*steps.slice_key)
        .agg(
            (1 - F.product(1 - F.col("_rate"))).alias("_rate"),
            (F.sum(F.col("_weight") * F.col("_target")) / F.sum("_weight")).alias(
                "_target"
            ),
            F.min_by("_target", F.struct(*steps.order)).alias("_first_target"),
        )
    )
    slices = Series(slice_steps, steps.key, (SLICE,))
    is_first = F.row_number().over(slices.window()) == 1
    target = F.when(is_first, _smoothing_step(F.col("_first_target"))).otherwise(
        F.col("_target")
    )
    final_levels = smooth_exponentially(slices, "_level", target, F.col("_rate"))
    return final_levels.withColumn("_carry", F.lag("_level").over(slices.window()))


def _add_levels(
    name: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    level = 0.0
    for batch in batches:
        levels = scan_levels(
            np.r_[level, values(batch, "_target")], np.r_[1.0, values(batch, "_rate")]
        )
        level = levels[-1]
        yield batch.append_column(name, pa.array(levels[1:]))


def scan_levels(target: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Compute the level after each step with a recursive-doubling prefix scan. The first rate must be 1."""
    target, decay = target.copy(), 1 - rate
    stride = 1
    while decay.any():
        combined_decay = decay[stride:] * decay[:-stride]
        prev_weight = (decay[stride:] - combined_decay) / (1 - combined_decay)
        target[stride:] += (
            prev_weight * target[:-stride] - prev_weight * target[stride:]
        )
        decay[stride:] = combined_decay
        stride *= 2
    return target
