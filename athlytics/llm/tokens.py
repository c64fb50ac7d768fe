"""Byte-level BPE token counting and encoding, using a tokenizer compiled into two transducers.

The split transducer pre-tokenizes a batch of texts into pieces with a prefix scan over state maps. The merge
transducer then processes each distinct piece once; the counts on its transitions sum to the piece's token count.
Results match the `tokenizers` library without added BOS or EOS tokens: special token strings inside a text are
encoded as those tokens, and no truncation is applied. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from athlytics.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    map_texts,
    factorize,
    lengths_to_offsets,
    broadcast_with_worker_cache,
    range_sums,
    translate,
    sanitize_text,
)
from athlytics.llm.bpe_vocabulary import (
    Vocabulary,
    default_tokenizer_file,
    read_vocabulary,
)
from athlytics.llm.merge_transducer import MergeTransducer
from athlytics.llm.split_transducer import RESTART, compile_splitter, kind_of
from athlytics.operators.kernels import expand_ranges


class _Pieces(NamedTuple):
    """Dictionary-encoded pieces: `numbers` indexes the distinct pieces and `text_offsets` delimits each text's pieces.

    The other fields describe the distinct pieces: their token counts, their special token ids (-1 if not special),
    and the last token at each byte position.
    """

    numbers: np.ndarray
    text_offsets: np.ndarray
    counts: np.ndarray
    special_ids: np.ndarray
    last_tokens: np.ndarray


class CompiledTokenizer:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self.splitter = compile_splitter()
        self.merger = MergeTransducer(vocabulary)
        self.kind_of = cache(kind_of)
        self.specials = pa.array(vocabulary.special_ids, pa.binary())
        self.special_ids = np.array([*vocabulary.special_ids.values(), -1])
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self.special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        self.token_lengths = np.zeros(max(vocabulary.ids.values()) + 1, np.int64)
        self.token_lengths[list(vocabulary.ids.values())] = list(
            map(len, vocabulary.ids)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        pieces = self._transduce(texts)
        return range_sums(pieces.counts[pieces.numbers], pieces.text_offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        pieces = self._transduce(texts)
        # Backtrack from the end: a piece's last token is final, as is the last token of the remaining prefix.
        lengths = self.token_lengths[pieces.last_tokens].tolist()
        is_token_end = bytearray(len(lengths))
        position = len(lengths) - 1
        while position >= 0:
            is_token_end[position] = True
            position -= lengths[position]
        ids = pieces.last_tokens[np.frombuffer(is_token_end, bool)]
        starts = lengths_to_offsets(pieces.counts)[:-1]
        ids[starts] = np.where(pieces.special_ids >= 0, pieces.special_ids, ids[starts])

        counts = pieces.counts[pieces.numbers]
        return ids[expand_ranges(starts[pieces.numbers], counts)[1]], range_sums(
            counts, pieces.text_offsets
        )

    def _transduce(self, texts: pa.Array) -> _Pieces:
        data, text_offsets = to_byte_buffer(texts)
        piece_offsets = self._split(data, text_offsets)
        piece_ids, distinct_pieces = factorize(from_byte_buffer(data, piece_offsets))
        special_indices = pc.index_in(distinct_pieces, self.specials)
        # Replace each special token with a one-byte placeholder, which always encodes to exactly one token.
        piece_bytes, offsets = to_byte_buffer(
            pc.if_else(special_indices.is_valid(), b" ", distinct_pieces)
        )
        emitted_counts, last_tokens = self.merger.run(
            np.frombuffer(piece_bytes, np.uint8), offsets
        )
        special_ids = self.special_ids[special_indices.fill_null(-1).to_numpy()]
        text_piece_offsets = np.searchsorted(piece_offsets, text_offsets)
        return _Pieces(
            piece_ids,
            text_piece_offsets,
            range_sums(emitted_counts, offsets),
            special_ids,
            last_tokens,
        )

    def _split(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return each piece's starting byte offset, plus the final end offset, marked by a sentinel character."""
        padded = data + b" "
        bounds = text_offsets.tolist()
        symbols = translate(padded, self.kind_of, np.uint8)
        char_offsets = np.flatnonzero(np.frombuffer(padded, np.uint8) & 0xC0 != 0x80)
        text_matches = (
            self.special_pattern.finditer(data, start, end)
            for start, end in zip(bounds, bounds[1:])
        )
        spans = np.array(
            [match.span() for matches in text_matches for match in matches], np.int64
        ).reshape(-1, 2)
        starts, ends = np.searchsorted(char_offsets, spans).T
        symbols[
            np.unique(
                np.concatenate(
                    [np.searchsorted(char_offsets, text_offsets), starts, ends]
                )
            )
        ] += RESTART
        is_piece_start = self.splitter.piece_starts(symbols)
        is_piece_start[expand_ranges(starts + 1, ends - starts - 1)[1]] = False
        return char_offsets[is_piece_start]


def broadcast_tokenizer(
    spark: SparkSession, file: str | Path | None = None
) -> Callable[[], CompiledTokenizer]:
    """Load a tokenizer on the driver and broadcast it. Each Python worker compiles it once and caches its states."""
    return broadcast_with_worker_cache(
        spark, read_vocabulary(file or default_tokenizer_file()), CompiledTokenizer
    )


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path | None = None
) -> DataFrame:
    """Return `doc_id`, the UTF-8 size (`n_bytes`) and the token count (`n_tokens`) of each row's full text.

    Both counts are 0 for null or empty text. Rows are processed independently, so ids may be duplicated or null.
    Empty input returns no rows.
    """
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    n_tokens = map_texts(
        "text", lambda texts: pa.array(get_tokenizer().count(texts)), "bigint"
    )
    return docs.select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )
