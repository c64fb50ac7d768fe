"""Character-level interpolated Kneser-Ney models (Chen and Goodman, 1998), stored as sorted hash arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from athlytics.llm.arrays import (
    first_occurrence_indices,
    to_byte_buffer,
    lookup_sorted,
    factorize,
    lengths_to_offsets,
    range_sums,
    translate,
)

TEXT_START, GAP = 1, ord(" ")
# Approximate number of letters in Unicode. Unseen letters get a uniform share of the backoff probability mass.
ALPHABET_SIZE = 2**17
HASH_FACTOR = 0x2545F4914F6CDD1D


class CharacterModel(NamedTuple):
    """For each n-gram hash: its discounted probability and, as a context, its retained mass (1 - backoff weight)."""

    hashes: np.ndarray
    probabilities: np.ndarray
    kept_masses: np.ndarray


class NGrams(NamedTuple):
    """The id of the n-gram ending at each character (`numbers`), with the offset of each text.

    Row k of `endings` holds the hashes of the last k + 1 characters of each distinct n-gram. Row k of `contexts`
    holds the hashes of the k characters preceding its last character.
    """

    numbers: np.ndarray
    offsets: np.ndarray
    endings: np.ndarray
    contexts: np.ndarray


def extract_character_ngrams(texts: pa.Array, order: int) -> NGrams:
    """Extract n-grams from the lowercased texts, collapsing each run of non-letter, non-mark characters to a space."""
    symbols = translate(to_byte_buffer(texts)[0], _encode_character, np.int32)
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    is_letter = symbols != GAP
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    offsets = lengths_to_offsets(range_sums(keep_mask, offsets))

    padded = np.insert(symbols[keep_mask], offsets[:-1].repeat(order - 1), TEXT_START)
    positions = np.flatnonzero(padded != TEXT_START)
    hashes = np.zeros(len(padded) - order + 1, np.int64)
    for shift in range(order):
        hashes *= HASH_FACTOR
        hashes += padded[shift : shift + len(hashes)]
    ngram_ids, _ = factorize(hashes[positions - order + 1])
    first_positions = positions[first_occurrence_indices(ngram_ids)]
    suffixes = _suffix_hashes(padded, first_positions, order)[1:]
    contexts = _suffix_hashes(padded, first_positions - 1, order - 1)
    return NGrams(ngram_ids, offsets, suffixes, contexts)


def estimate(ngrams: NGrams) -> CharacterModel:
    """Estimate a model using raw counts for the highest order and continuation counts for lower orders."""
    hashes, probabilities, retained_masses = [], [], []
    ngram_ids = np.arange(ngrams.endings.shape[1])
    weights = np.bincount(ngrams.numbers)
    for suffixes, contexts in zip(ngrams.endings[::-1], ngrams.contexts[::-1]):
        unique_suffixes, first_indices, suffix_ids = np.unique(
            suffixes[ngram_ids], return_index=True, return_inverse=True
        )
        counts = np.bincount(suffix_ids, weights)
        ngram_ids = ngram_ids[first_indices]
        weights = None
        unique_contexts, context_ids = np.unique(
            contexts[ngram_ids], return_inverse=True
        )
        discounted = (counts - _estimate_discount(counts)) / np.bincount(
            context_ids, counts
        )[context_ids]
        hashes += [unique_suffixes, unique_contexts]
        probabilities += [discounted, np.zeros(len(unique_contexts))]
        retained_masses += [
            np.zeros(len(unique_suffixes)),
            np.bincount(context_ids, discounted),
        ]
    unique_hashes, entry_ids = np.unique(np.concatenate(hashes), return_inverse=True)
    columns = (
        np.bincount(entry_ids, np.concatenate(parts))
        for parts in (probabilities, retained_masses)
    )
    return CharacterModel(
        unique_hashes, *(column.astype(np.float32) for column in columns)
    )


def cross_entropies(ngrams: NGrams, models: Sequence[CharacterModel]) -> np.ndarray:
    """Compute bits per character for each text (rows) under each model (columns). Texts without letters score 0."""
    query_hashes, inverse = np.unique(
        np.stack([ngrams.endings, ngrams.contexts]), return_inverse=True
    )
    bits = np.zeros((len(ngrams.offsets) - 1, len(models)))
    for column, model in zip(bits.T, models):
        discounted, retained_masses = lookup_sorted(
            model.hashes, query_hashes, model.probabilities, model.kept_masses
        )
        probability = np.float64(1 / ALPHABET_SIZE)
        for suffix_ids, context_ids in zip(*inverse.reshape(2, *ngrams.endings.shape)):
            probability = (
                discounted[suffix_ids]
                + (1 - retained_masses[context_ids]) * probability
            )
        column -= range_sums(np.log2(probability)[ngrams.numbers], ngrams.offsets)
    return bits / np.maximum(np.diff(ngrams.offsets), 1)[:, None]


def _encode_character(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else GAP
    )


def _suffix_hashes(
    symbols: np.ndarray, positions: np.ndarray, max_length: int
) -> np.ndarray:
    """Return a matrix whose row k holds the hash of the k symbols ending at each position."""
    hashes = np.zeros((max_length + 1, len(positions)), np.int64)
    for length in range(max_length):
        hashes[length + 1] = (
            hashes[length] + symbols[positions - length]
        ) * HASH_FACTOR
    return hashes


def _estimate_discount(counts: np.ndarray) -> float:
    """Ney's estimate from the n-grams seen once and twice, smoothed so that it lies strictly between 0 and 1."""
    n1 = np.sum(counts == 1) + 1
    n2 = np.sum(counts == 2) + 1
    return n1 / (n1 + 2 * n2)
