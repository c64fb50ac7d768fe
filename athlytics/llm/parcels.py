"""Shard numeric tables by key and shuffle them as compressed payloads (parcels) instead of individual rows.

A corpus has about as many word pairs as words. As Spark rows they would be several times the size of the text
and dominate the runtime. Each payload holds everything one task sends to one shard, in columnar form.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from athlytics.llm.arrays import release_memory

# Keys are 63-bit hashes, range-partitioned evenly across shards.
MAX_KEY = 2**63 - 1
OUTBOX_TYPE = "map<bigint, binary>"
# Column header: the dtype code, whether the column is byte-transposed, and its length.
HEADER_FORMAT = "<c?I"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)

Columns = Sequence[np.ndarray]
Inbox = dict[int, Columns]
# Takes a shard id, the shard's partition of each table (or None), and its payloads by sender. Returns output columns.
Handler = Callable[[int, list[Columns | None], Inbox], dict[str, Sequence]]


def serialize_columns(*columns: np.ndarray) -> bytes:
    parts = []
    for column in columns:
        if column.dtype.kind == "i" and column.min(initial=0) >= 0:
            column = column.astype(np.min_scalar_type(~column.max(initial=0)))
        # Small or sorted values compress best when byte-transposed. Unsorted hashes only repeat as whole values.
        is_transposed = bool(column.itemsize < 8 or np.all(column[1:] >= column[:-1]))
        raw_bytes = (
            np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize)
        )
        header = struct.pack(
            HEADER_FORMAT, column.dtype.char.encode(), is_transposed, len(column)
        )
        parts += [
            header,
            np.ascontiguousarray(raw_bytes.T if is_transposed else raw_bytes).tobytes(),
        ]
    return zstandard.compress(b"".join(parts), 1)


def deserialize_columns(payload: bytes | pa.Buffer) -> list[np.ndarray]:
    data = zstandard.decompress(payload)
    offset = 0
    columns = []
    while offset < len(data):
        type_code, is_transposed, length = struct.unpack_from(
            HEADER_FORMAT, data, offset
        )
        dtype = np.dtype(type_code)
        raw_bytes = np.frombuffer(
            data, np.uint8, length * dtype.itemsize, offset + HEADER_BYTES
        )
        if is_transposed:
            raw_bytes = np.stack(
                list(raw_bytes.reshape(dtype.itemsize, length)), axis=1
            ).ravel()
        columns.append(
            raw_bytes.view(dtype).astype(
                np.promote_types(dtype, np.int32) if dtype.kind == "i" else dtype
            )
        )
        offset += HEADER_BYTES + len(raw_bytes)
    return columns


def shard_key_ranges(sorted_keys: np.ndarray, num_shards: int) -> dict[int, slice]:
    """Map each non-empty shard to its slice of `sorted_keys`. Only a key's upper 32 bits determine its shard."""
    shard_ids = (sorted_keys >> 32) * num_shards >> 31
    boundaries = [
        *np.flatnonzero(np.diff(shard_ids, prepend=-1)).tolist(),
        len(shard_ids),
    ]
    return {
        int(shard_ids[start]): slice(start, end)
        for start, end in zip(boundaries, boundaries[1:])
    }


def build_outbox(
    sorted_keys: np.ndarray, num_shards: int, *columns: np.ndarray
) -> dict[int, bytes]:
    """Partition the columns by key and return one serialized payload per destination shard."""
    ranges = shard_key_ranges(sorted_keys, num_shards).items()
    return {
        shard: serialize_columns(*(column[row_slice] for column in columns))
        for shard, row_slice in ranges
    }


def drain_inbox(inbox: Inbox, num_columns: int) -> list[np.ndarray]:
    """Empty the inbox and concatenate its columns in sender order, so that responses align with the sorted keys."""
    payloads = [inbox.pop(sender) for sender in sorted(inbox)]
    empty = np.zeros(0, np.int8)
    return [
        np.concatenate([empty, *(payload[index] for payload in payloads)])
        for index in range(num_columns)
    ]


def shuffle_and_apply(
    outboxes: DataFrame, tables: Sequence[DataFrame], handler: Handler, schema: str
) -> DataFrame:
    """Group the payloads and table partitions by shard, and apply `handler` to each shard.

    Every input has two columns: a shard id, and either its outbox or its serialized columns.
    """
    sender_col, outbox_col = outboxes.columns
    inputs = [
        outboxes.select(sender_col, F.explode(outbox_col)).toDF(
            "sender", "shard", "body"
        )
    ]
    inputs += [
        table.select(F.lit(~index), "*").toDF("sender", "shard", "body")
        for index, table in enumerate(tables)
    ]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    num_tables = len(tables)

    def process_shard(rows: pa.Table) -> pa.Table:
        inbox = {
            sender.as_py(): deserialize_columns(body.as_buffer())
            for sender, body in zip(rows["sender"], rows["body"])
        }
        local_tables = [inbox.pop(~index, None) for index in range(num_tables)]
        columns = handler(rows["shard"][0].as_py(), local_tables, inbox)
        release_memory()
        return pa.table(columns, arrow_schema)

    return (
        reduce(DataFrame.unionByName, inputs)
        .groupBy("shard")
        .applyInArrow(process_shard, schema)
    )


def to_single_row(**values: object) -> dict[str, list]:
    return {name: [value] for name, value in values.items()}
