"""Vectorised NumPy and Arrow utilities, plus the UDF and broadcast helpers that run them on executors."""

from __future__ import annotations

import gc
import sys
from collections.abc import Callable
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2**20

# Pickle kernels by value with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def sanitize_text(text: Column | str = "text") -> Column:
    """Prepare text for the kernels by replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to a text column as an Arrow UDF, in chunks of about `slice_bytes` that never split a string."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(kernel, slice_by_bytes(texts, slice_bytes))
        gc.collect()
        release_memory()

    # Mark the UDF nondeterministic so that Spark does not inline it into downstream filters and rerun the kernel.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()(
        sanitize_text(text)
    )


def release_memory() -> None:
    """Release unused Arrow memory. Workers are reused, and would otherwise accumulate every kernel's peak memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def broadcast_with_worker_cache[Source, Built](
    spark: SparkSession, source: Source, build: Callable[[Source], Built]
) -> Callable[[], Built]:
    """Broadcast a value of bounded size and return a getter that computes `build(source)` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": cloudpickle.dumps(source)})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cloudpickle.loads(cache["source"]))
        return cache["built"]

    return get_or_build


def slice_by_bytes(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Split a string array into contiguous slices, each smaller than `limit` bytes excluding its last element."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (texts[start:end] for start, end in pairwise([*slice_starts, len(texts)]))


def to_byte_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all strings, and their start offsets followed by the final end offset."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def from_byte_buffer(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the data. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def translate(data: bytes, map_char: Callable[[str], int], dtype: type) -> np.ndarray:
    """Map every character of UTF-8 data through `map_char`, calling it once per distinct character."""
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    lookup_table = np.zeros(code_points.max(initial=0) + 1, dtype)
    lookup_table[code_points] = 1
    distinct_code_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_code_points] = [
        map_char(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup_table[code_points]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive offsets. The last offset must be `len(values)`. Ranges may be empty."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values`, returning integer codes and the distinct values in order of first occurrence."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each code produced by `factorize`."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def lookup_sorted(
    keys: np.ndarray, lookup_keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Find `lookup_keys` in the sorted `keys` and return each column's matching values, or zero for missing keys."""
    if not len(keys):
        return [np.zeros(len(lookup_keys), column.dtype) for column in columns]
    indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    found = keys[indices] == lookup_keys
    return [column[indices] * found for column in columns]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Compute a bijective hash of 64-bit integers using the SplitMix64 shifts and multipliers."""
    bits = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= multiplier
    bits ^= bits >> 31
    return bits.view(np.int64)


def to_list_array(offsets: np.ndarray, items: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def records(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
