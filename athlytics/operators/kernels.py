"""Run NumPy kernels over rows that Spark has already partitioned and sorted."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

Kernel = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Pickle kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def apply_kernel(rows: DataFrame, kernel: Kernel, **new_columns: DataType) -> DataFrame:
    """Stream each partition through a kernel that appends `new_columns` to its Arrow batches."""
    fields = [StructField(field.name, field.dataType) for field in rows.schema]
    fields += [StructField(name, data_type) for name, data_type in new_columns.items()]
    return rows.mapInArrow(kernel, StructType(fields))


def values(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Return a writable NumPy copy of a column. The column must not contain nulls."""
    return batch.column(name).to_numpy(zero_copy_only=False, writable=True)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], start_flag_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans multiple batches. `start_flag_col` marks the first row of each group.

    This lets a kernel process thousands of small groups in one vectorised call. Callers must bound the group size.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        group_starts = np.flatnonzero(values(batch, start_flag_col))
        if len(group_starts) and (buffered or group_starts[-1]):
            yield pa.concat_batches([*buffered, batch.slice(0, group_starts[-1])])
            buffered = [batch.slice(group_starts[-1])]
        elif batch.num_rows:
            buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges into parallel arrays of range IDs and element indices."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - (np.cumsum(lengths) - lengths))[range_ids],
    )
