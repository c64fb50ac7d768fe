"""Prefilter a large history table with a Bloom filter of incoming keys, so joins avoid shuffling the full history.

Spark injects runtime Bloom filters into some joins, but not the outer and anti joins used to detect new records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from athlytics.operators.skew import min_slice_rows

# Blocked Bloom filter: each row is a block of 64-bit words, and each key sets a few bits in one word. At the maximum
# size of 128 MiB, the false positive rate is about 2% for 100 million incoming keys.
MAX_BLOCKS = 2**20
WORDS_PER_BLOCK = 16
KEYS_PER_BLOCK = 64
BITS_PER_KEY = 4


def bloom_prefilter(
    stored: DataFrame, incoming: DataFrame, key: str, stored_rows: int | None = None
) -> DataFrame:
    """Filter `stored` to a superset of the rows whose key occurs in `incoming`. Both inputs must be cheap to count.

    Return `stored` unchanged if it is too small to benefit, either in absolute terms or relative to `incoming`.
    Pass an upper bound on its row count as `stored_rows` to skip counting it.
    """
    stored_rows = stored.count() if stored_rows is None else stored_rows
    if (
        stored_rows < 8 * min_slice_rows(stored.sparkSession)
        or (incoming_rows := incoming.count()) > 2 * stored_rows
    ):
        return stored
    block, word, mask = _bloom_position(
        F.xxhash64(key), blocks=min(MAX_BLOCKS, incoming_rows // KEYS_PER_BLOCK + 1)
    )
    words = (
        F.bit_or(F.when(F.col("word") == index, F.col("bits")))
        for index in range(WORDS_PER_BLOCK)
    )
    bloom_filter = (
        incoming.select(block.alias("_block"), word.alias("word"), mask.alias("bits"))
        .groupBy("_block")
        .agg(F.array(*words).alias("_words"))
    )
    may_match = (block == F.col("_block")) & (
        F.col("_words")[word].bitwiseAND(mask) == mask
    )
    return stored.join(F.broadcast(bloom_filter), may_match, "left_semi")


def _bloom_position(key_hash: Column, blocks: int) -> tuple[Column, Column, Column]:
    """Return a key's block index, word index and bit mask, each derived from a different part of its hash."""

    def slice_hash(index: int, modulus: int) -> Column:
        return (F.shiftrightunsigned(key_hash, 6 * index) % modulus).cast("int")

    one = F.lit(1).cast("bigint")
    bit_masks = (
        F.call_function("shiftleft", one, slice_hash(index, 64))
        for index in range(BITS_PER_KEY)
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    return (
        slice_hash(BITS_PER_KEY + 1, blocks),
        slice_hash(BITS_PER_KEY, WORDS_PER_BLOCK),
        mask,
    )
