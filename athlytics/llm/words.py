"""Tokenize a batch of texts into integer word ids. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from athlytics.llm.arrays import map_texts, factorize, lengths_to_offsets, range_sums
from athlytics.operators.kernels import expand_ranges


class WordWindows(NamedTuple):
    """Sliding word windows (n-grams): each window's text index, start offset and word ids, one column per position."""

    texts: np.ndarray
    starts: np.ndarray
    columns: list[np.ndarray]


class TokenizedTexts(NamedTuple):
    """All words in document order, as indices into `vocabulary`, and the word count per text."""

    ids: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry. Unlike indices, hashes are stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        ).view(np.int64)

    def windows(self, width: int) -> WordWindows:
        """Return all windows of `width` words. Shorter texts with words get one, padded with an out-of-vocabulary id."""
        text_offsets = lengths_to_offsets(self.counts)[:-1]
        text_indices, starts = expand_ranges(
            text_offsets, np.maximum(self.counts - width + 1, self.counts > 0)
        )
        columns = [
            self.ids.take(starts + position, mode="clip") for position in range(width)
        ]
        for position, column in enumerate(columns):
            short_texts = np.flatnonzero((self.counts > 0) & (self.counts <= position))
            column[np.searchsorted(text_indices, short_texts)] = len(self.vocabulary)
        return WordWindows(text_indices, starts, columns)


def split_words(texts: pa.Array) -> TokenizedTexts:
    parts = pc.ascii_split_whitespace(texts)
    ids, vocabulary = factorize(parts.values)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return TokenizedTexts(
        ids[is_word], range_sums(is_word, parts.offsets.to_numpy()), vocabulary
    )


def factorize_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Like `factorize`, for rows of small non-negative integers. Keys are packed, not hashed, so they never collide."""
    keys, key_space = 0, 1
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if key_space * base >= 2**63:
            keys, distinct_keys = factorize(keys)
            key_space = len(distinct_keys)
        keys = keys * base + column
        key_space = key_space * base
    return factorize(keys)[0]


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words in a text, or 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        parts = pc.ascii_split_whitespace(texts)
        return pa.array(
            range_sums(
                pc.binary_length(parts.values).to_numpy() > 0, parts.offsets.to_numpy()
            )
        )

    return map_texts(text, count_words, "bigint")
