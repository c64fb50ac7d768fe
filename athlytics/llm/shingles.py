"""Word shingle sets, pigeonhole signatures and exact Jaccard comparison.

The signatures follow Deng, Li, Wen and Feng (VLDB 2015). Sets are bucketed into bands by size, and each band
hash-partitions the shingle universe into its own number of segments. Similar sets have a small symmetric difference,
so if a set selects enough segments, every similar set matches it in at least one of them. A segment counts twice if
it also allows a difference of one shingle. The required number of segments is the set's `need`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from athlytics.llm.arrays import (
    from_byte_buffer,
    first_occurrence_indices,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    range_sums,
    records,
    splitmix64,
)
from athlytics.llm.words import factorize_rows, split_words
from athlytics.operators.kernels import expand_ranges

MIN_BAND_SIZE = 8
# Ratio of a band's segment count to the number its sets require. The headroom lets sets skip frequent segments.
SEGMENT_HEADROOM_FACTOR = 1.1
MAX_COMPARISON_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: texts match if their `width`-word shingle sets have a Jaccard index of at least `percent`.

    ASCII letters are lowercased. A text shorter than `width` words forms a single shingle, or none if it has no words.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "the width must be positive, and the percentage from 1 to 100"
            )

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return 100 * size // self.percent

    def differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two similar sets."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def band_ceilings(self) -> np.ndarray:
        """Return each band's maximum set size, spaced so that a larger similar set is in the same or the next band."""
        ratio = max((100 / self.percent) ** 2, 1.25)
        upper_bounds = [MIN_BAND_SIZE]
        while len(upper_bounds) < 2 or upper_bounds[-2] < 2**31:
            upper_bounds.append(math.ceil(upper_bounds[-1] * ratio))
        return np.array(upper_bounds)


class _SignatureLayout(NamedTuple):
    """Flattened signature arrays for a batch of shingle sets.

    Each set has an entry for its own band, and one for the next band if that could contain a similar set. Each entry
    covers a range of `signatures`, and `segments` maps each element of `shingles` to its signature index.
    """

    sizes: np.ndarray
    digests: pa.Array
    entry_offsets: np.ndarray
    needs: np.ndarray
    segment_offsets: np.ndarray
    signatures: np.ndarray
    shingles: np.ndarray
    segments: np.ndarray


def shingle_sketch(config: SimilarityConfig) -> Column:
    """Return each shingle set's `size`, `digest` and `entries`, which hold the signatures of non-empty segments."""

    def kernel(texts: pa.Array) -> pa.Array:
        layout = _build_layout(texts, config)
        is_non_empty = (
            np.bincount(layout.segments, minlength=len(layout.signatures)) > 0
        )
        signatures = to_list_array(
            lengths_to_offsets(range_sums(is_non_empty, layout.segment_offsets)),
            layout.signatures[is_non_empty],
        )
        return _to_sketch_array(
            layout, records(need=layout.needs, signatures=signatures)
        )

    return map_texts("text", kernel, _sketch_schema("signatures: array<bigint>"))


def deletion_neighbourhoods(config: SimilarityConfig) -> Column:
    """Like `shingle_sketch`, but return all `segments`, including empty ones.

    Each segment has its `signature` and its `deletions`, the signatures obtained by removing one shingle.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        layout = _build_layout(texts, config)
        deletion_signatures = (layout.signatures[layout.segments] - layout.shingles)[
            np.argsort(layout.segments)
        ]
        deletions = to_list_array(
            lengths_to_offsets(
                np.bincount(layout.segments, minlength=len(layout.signatures))
            ),
            deletion_signatures,
        )
        segments = to_list_array(
            layout.segment_offsets,
            records(signature=layout.signatures, deletions=deletions),
        )
        return _to_sketch_array(layout, records(need=layout.needs, segments=segments))

    return map_texts(
        "text",
        kernel,
        _sketch_schema(
            "segments: array<struct<signature: bigint, deletions: array<bigint>>>"
        ),
    )


def find_local_components(texts: pa.Array, config: SimilarityConfig) -> np.ndarray:
    """Label each text with the lowest index in its connected component of the similarity graph.

    Expects a small batch in which every text has at least one word. Compares the actual words rather than their
    hashes, and computes all intersection sizes with one matrix product.
    """
    ngrams = split_words(pc.ascii_lower(texts)).windows(config.width)
    shingle_text_keys = np.sort(
        factorize_rows(ngrams.columns) * len(texts) + ngrams.texts
    )
    shingles, text_ids = np.divmod(
        shingle_text_keys[np.diff(shingle_text_keys, prepend=-1) > 0], len(texts)
    )
    sizes = np.bincount(text_ids)
    is_shared = np.bincount(shingles) > 1
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    text_ids = text_ids[is_shared[shingles]]

    overlaps = np.zeros((len(texts), len(texts)), np.int64)
    chunk_size = MAX_COMPARISON_CELLS // len(texts)
    for chunk_start in range(0, is_shared.sum(), chunk_size):
        chunk = slice(
            *np.searchsorted(columns, [chunk_start, chunk_start + chunk_size])
        )
        incidence = np.zeros(
            (len(texts), columns[chunk][-1] + 1 - chunk_start), np.float32
        )
        incidence[text_ids[chunk], columns[chunk] - chunk_start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    adjacency = 100 * overlaps >= config.percent * (sizes[:, None] + sizes - overlaps)

    labels = np.arange(len(texts))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels


def _sketch_schema(entry_field: str) -> str:
    return f"size bigint, digest binary, entries array<struct<need: bigint, {entry_field}>>"


def _to_sketch_array(layout: _SignatureLayout, entries: pa.Array) -> pa.Array:
    return records(
        size=layout.sizes,
        digest=layout.digests,
        entries=to_list_array(layout.entry_offsets, entries),
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and count of each text's distinct shingles. Hash collisions can only add candidates."""
    words = split_words(pc.ascii_lower(texts))
    ngrams = words.windows(width)
    fingerprints = np.append(words.fingerprints(), 0)
    distinct_indices = first_occurrence_indices(
        factorize_rows([ngrams.texts, *ngrams.columns])
    )
    hashes = np.zeros(len(distinct_indices), np.int64)
    for column in ngrams.columns:
        hashes = splitmix64(hashes + fingerprints[column[distinct_indices]])
    return hashes, np.bincount(ngrams.texts[distinct_indices], minlength=len(texts))


def _build_layout(texts: pa.Array, config: SimilarityConfig) -> _SignatureLayout:
    hashes, sizes = _shingle_sets(texts, config.width)
    offsets = lengths_to_offsets(sizes)
    upper_bounds = config.band_ceilings()
    hash_sums = np.column_stack(
        [range_sums(hashes, offsets), range_sums(splitmix64(hashes), offsets)]
    )
    digests = from_byte_buffer(hash_sums.tobytes(), 16 * np.arange(len(texts) + 1))

    primary_bands = np.searchsorted(upper_bounds, sizes)
    entry_counts = np.where(
        sizes > 0, 1 + (config.largest_partner(sizes) > upper_bounds[primary_bands]), 0
    )
    set_ids, bands = expand_ranges(primary_bands, entry_counts)
    entry_sizes = sizes[set_ids]
    entry_bounds = upper_bounds[bands]
    required_counts = (
        config.differences(
            entry_sizes, np.minimum(entry_bounds, config.largest_partner(entry_sizes))
        )
        + 1
    )
    segment_counts = (
        SEGMENT_HEADROOM_FACTOR * config.differences(entry_bounds, entry_bounds)
    ).astype(np.int64) + 3

    # A signature is the sum of a segment's shingle hashes, seeded with a hash of its band and segment index.
    entry_ids, segment_indices = expand_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    signatures = splitmix64((bands[entry_ids] << 32) + segment_indices + 1)
    segment_offsets = lengths_to_offsets(segment_counts)
    entry_ids, hash_indices = expand_ranges(offsets[set_ids], entry_sizes)
    shingles = hashes[hash_indices]
    segments = segment_offsets[entry_ids] + (
        (shingles & 0x7FFFFFFF) * segment_counts[entry_ids] >> 31
    )
    np.add.at(signatures, segments, shingles)
    return _SignatureLayout(
        sizes,
        digests,
        lengths_to_offsets(entry_counts),
        required_counts,
        segment_offsets,
        signatures,
        shingles,
        segments,
    )
