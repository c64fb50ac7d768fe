"""Tokenize texts into blocks and count their bigrams (pairs of adjacent tokens).

Tokens are ASCII-lowercased words plus an end-of-text token, which also serves as the context of a text's first word.
Across blocks, tokens are identified by a 63-bit fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from athlytics.llm.arrays import (
    lengths_to_offsets,
    release_memory,
    splitmix64,
    slice_by_bytes,
)
from athlytics.llm.parcels import MAX_KEY
from athlytics.llm.words import split_words

END_FINGERPRINT = 0
# With a million bigrams per shard, the false positive rate for unseen bigrams is about one in two million.
KEY_BITS_IN_SHARD = 41


class Pairs(NamedTuple):
    """Bigrams with their vocabulary indices and counts, sorted by the high bits of their hash `keys`.

    `places` holds the end position of each occurrence in the block, grouped by bigram.
    """

    keys: np.ndarray
    contexts: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    places: np.ndarray


class Block(NamedTuple):
    """Tokenized texts: `tokens` indexes the fingerprints in `vocabulary`, and `lengths` counts the tokens per text."""

    vocabulary: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray

    def pairs(self) -> Pairs:
        """Count bigrams in one sort by packing positions into the keys' low bits. Collisions may repeat a bigram."""
        # Wrap around so the block's final end token is the context of its first word.
        contexts = np.roll(self.tokens, 1)
        position_mask = (1 << len(self.tokens).bit_length()) - 1
        keys = hash_pairs(self.vocabulary[contexts], self.vocabulary[self.tokens])
        positions = (
            np.sort(keys & ~position_mask | np.arange(len(keys))) & position_mask
        ).astype(np.int32)
        run_starts = np.flatnonzero(np.diff(keys[positions], prepend=-1))
        counts = np.diff(run_starts, append=len(keys)).astype(np.int32)
        first_positions = positions[run_starts]
        return Pairs(
            keys[first_positions],
            contexts[first_positions],
            self.tokens[first_positions],
            counts,
            positions,
        )

    def sum_by_text(self, token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values, lengths_to_offsets(self.lengths)[:-1])


def hash_pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(contexts + 1) + words) & MAX_KEY


def truncate_keys(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Truncate bigram keys to the bit width stored in a trained model."""
    return keys >> max(
        0, MAX_KEY.bit_length() - n_shards.bit_length() - KEY_BITS_IN_SHARD
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[pa.Table, Block]]:
    """Rebatch rows into tokenized blocks of about `block_bytes` of `text`, each yielded with its other columns."""
    row_batches, blocks, buffered_bytes = [], [], 0
    for batch in batches:
        other_columns = batch.drop_columns("text")
        for texts in slice_by_bytes(batch["text"], block_bytes // 8 + 1):
            row_batches.append(other_columns[: len(texts)])
            blocks.append(_tokenize(texts))
            other_columns = other_columns[len(texts) :]
            buffered_bytes = buffered_bytes + texts.nbytes
            if buffered_bytes >= block_bytes:
                yield pa.Table.from_batches(row_batches), _merge_blocks(blocks)
                row_batches, blocks, buffered_bytes = [], [], 0
                release_memory()
    if row_batches:
        yield pa.Table.from_batches(row_batches), _merge_blocks(blocks)


def _tokenize(texts: pa.Array) -> Block:
    words = split_words(pc.ascii_lower(texts))
    tokens = np.insert(words.ids + 1, np.cumsum(words.counts), 0).astype(np.int32)
    return Block(
        np.append(END_FINGERPRINT, words.fingerprints() & MAX_KEY),
        tokens,
        words.counts + 1,
    )


def _merge_blocks(blocks: list[Block]) -> Block:
    """Merge blocks, sorting the vocabulary by descending frequency because small token ids compress well."""
    vocabulary, inverse = np.unique(
        np.concatenate([block.vocabulary for block in blocks]), return_inverse=True
    )
    frequencies = np.concatenate(
        [np.bincount(block.tokens, minlength=len(block.vocabulary)) for block in blocks]
    )
    order = np.argsort(-np.bincount(inverse, frequencies), kind="stable")
    ranks = np.zeros(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    id_maps = np.split(
        ranks[inverse], np.cumsum([len(block.vocabulary) for block in blocks])
    )
    tokens = np.concatenate(
        [id_map[block.tokens] for id_map, block in zip(id_maps, blocks)]
    )
    return Block(
        vocabulary[order], tokens, np.concatenate([block.lengths for block in blocks])
    )
