"""Pack tokenized documents into training sequences with sum-of-squares bin packing (Csirik et al., JACM 2006).

Let N(g) be the number of open sequences with room for g more tokens. Each piece is placed to minimize the sum of
N(g)^2. This fills a sequence whenever possible, and otherwise keeps a variety of gap sizes available for later pieces.

Pieces are hash-partitioned evenly into shards, and each shard is packed independently in one pass, longest piece first.
Because shards are finite, a new sequence is opened only if no open one has room. This wastes about one sequence per shard.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from athlytics.llm.arrays import (
    from_byte_buffer,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    records,
)
from athlytics.llm.frames import materialize_stage, temp_column_name
from athlytics.llm.tokens import broadcast_tokenizer
from athlytics.operators.kernels import apply_kernel, expand_ranges

SEQUENCE_LENGTH = 2048
END_ID = 0
PIECES_PER_SHARD = 25_000
ID_TYPE = np.dtype("<u4")


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and return `doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32).

    Only documents longer than `capacity` are split; the first piece may be shorter and the rest are full. A null or
    empty text yields only `end_id`. Duplicate rows yield duplicate pieces, and `doc_id` may be null.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, token_counts = tokenizer().encode(texts)
        ids = np.insert(ids, np.cumsum(token_counts), end_id).astype(ID_TYPE)
        piece_counts = token_counts // capacity + 1
        first_lengths = token_counts % capacity + 1
        doc_indices, piece_indices = expand_ranges(
            np.zeros_like(piece_counts), piece_counts
        )
        ends = first_lengths[doc_indices] + piece_indices * capacity
        lengths = np.minimum(ends, capacity)
        piece_bytes = from_byte_buffer(
            ids, ID_TYPE.itemsize * lengths_to_offsets(lengths)
        )
        fields = records(
            piece=piece_indices.astype(np.int32),
            start=ends - lengths,
            length=lengths,
            ids=piece_bytes,
        )
        return to_list_array(lengths_to_offsets(piece_counts), fields)

    schema = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    return docs.select(
        "doc_id", map_texts("text", tokenize_and_split, schema).alias("pieces")
    ).select("doc_id", F.inline("pieces"))


def pack_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each row a `sequence_id` and a contiguous `offset`. A `length` outside 1 to `capacity` fails the job.

    Existing `sequence_id` and `offset` columns are replaced, and all others pass through. Duplicate rows are separate
    pieces, and ties between sequences go to the fullest. Empty input returns no rows.
    """
    row_id_col = temp_column_name("row_no")
    shard_col = temp_column_name("shard")
    materialized = materialize_stage(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        ),
        "pieces",
    )
    num_shards = max(1, math.ceil(materialized.count() / pieces_per_shard))
    sharded = materialized.withColumn(
        shard_col, F.pmod(F.xxhash64(row_id_col), F.lit(num_shards))
    ).repartition(shard_col)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, sequences = None, None
        for batch in batches:
            assignments = np.zeros((2, batch.num_rows), np.int64)
            for row, (shard, length) in enumerate(
                zip(batch[shard_col].to_pylist(), batch["length"].to_pylist())
            ):
                if shard != current_shard:
                    current_shard = shard
                    sequences = OpenSequences(capacity)
                sequence, offset = sequences.add(length)
                assignments[:, row] = sequence * num_shards + shard, offset
            yield batch.append_column(
                "sequence_id", pa.array(assignments[0])
            ).append_column("offset", pa.array(assignments[1]))

    sorted_pieces = sharded.sortWithinPartitions(
        shard_col, F.desc("length"), row_id_col
    )
    return apply_kernel(
        sorted_pieces, pack_partition, sequence_id=LongType(), offset=LongType()
    ).drop(row_id_col, shard_col)


def build_packing_manifest(
    docs: DataFrame, tokenizer_file: str | Path | None = None
) -> DataFrame:
    """Split and pack the documents, replacing each piece's token ids with their CRC-32 to avoid shuffling them."""
    return pack_sequences(
        split_into_pieces(docs, tokenizer_file)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each training sequence's `sequence_id`, `length`, concatenated `ids`, and `documents` with offsets."""
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece"))).alias(
            "documents"
        ),
    )


class OpenSequences:
    """The partially filled sequences of one shard, indexed by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.opened = capacity, 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self.by_gap: dict[int, list[int]] = defaultdict(list)

    def add(self, length: int | None) -> tuple[int, int]:
        """Place a piece, and return its sequence and offset."""
        if not length or not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of length {length} fits no sequence of {self.capacity}"
            )
        if gap := self._best_gap(length):
            sequence = self.by_gap[gap].pop()
            self.counts[gap] -= 1
        else:
            sequence, gap = self.opened, self.capacity
            self.opened += 1
        if gap > length:
            self.by_gap[gap - length].append(sequence)
            self.counts[gap - length] += 1
        return sequence, self.capacity - gap

    def _best_gap(self, length: int) -> int | None:
        residual_gaps = np.flatnonzero(self.counts[length:])
        if not len(residual_gaps):
            return None
        cost_deltas = (2 * self.counts[residual_gaps] + 1) * (residual_gaps > 0) - (
            2 * self.counts[residual_gaps + length] - 1
        )
        return int(residual_gaps[cost_deltas.argmin()]) + length
