"""Load a byte-level BPE tokenizer from a JSON file in the `tokenizers` library format."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
LEFT, RIGHT = 0, 1
# Bytes stored as their own code points in the file. The remaining bytes map, in order, to U+0100 and up.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary(NamedTuple):
    """The ids of all reachable tokens, their merges as (left, right, rank), and the special token ids."""

    ids: dict[bytes, int]
    merges: dict[bytes, tuple[bytes, bytes, int]]
    special_ids: dict[bytes, int]

    def edge(
        self, token: bytes, side: int, merge_rank: float = math.inf
    ) -> Iterator[tuple[bytes, float]]:
        """Yield the tokens along one side of a token's merge tree, each with the rank of the merge that consumes it."""
        yield token, merge_rank
        while merge := self.merges.get(token):
            token, merge_rank = merge[side], merge[2]
            yield token, merge_rank


def default_tokenizer_file() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}"
        )
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Load a plain byte-level BPE vocabulary.

    Raises ValueError for any other tokenizer type, since token counts would differ from the `tokenizers` library.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    remapped_bytes = (byte for byte in range(256) if byte not in VISIBLE_BYTES)
    to_latin1 = dict(enumerate(remapped_bytes, start=0x100))
    token_bytes = {
        name: name.translate(to_latin1).encode("latin-1", "ignore")
        for name in config["model"]["vocab"]
    }
    ids = {
        token_bytes[name]: token_id
        for name, token_id in config["model"]["vocab"].items()
    }
    single_byte_ids = {
        token: token_id for token, token_id in ids.items() if len(token) == 1
    }
    if len(single_byte_ids) < 256:
        raise ValueError(f"{path} lacks a token for some byte")

    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    vocabulary = Vocabulary(single_byte_ids, {}, special_ids)
    seen_tokens = set(single_byte_ids)
    for rank, merge in enumerate(config["model"]["merges"]):
        left, right = map(
            token_bytes.get, merge.split(" ") if isinstance(merge, str) else merge
        )
        if (
            left not in seen_tokens
            or right not in seen_tokens
            or left + right in seen_tokens
        ):
            raise ValueError(
                f"merge {rank} of {path} does not make a new token from earlier ones"
            )
        seen_tokens.add(left + right)
        if _is_merge_reachable(vocabulary, left, right, rank):
            vocabulary.ids[left + right], vocabulary.merges[left + right] = ids[
                left + right
            ], (left, right, rank)
    return vocabulary


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )


def _is_merge_reachable(
    vocabulary: Vocabulary, left: bytes, right: bytes, rank: int
) -> bool:
    """Return whether `left` and `right` can form as adjacent tokens before an earlier merge crosses their boundary."""
    if left not in vocabulary.ids or right not in vocabulary.ids:
        return False
    prefixes = list(vocabulary.edge(right, LEFT, rank))
    for suffix, suffix_rank in vocabulary.edge(left, RIGHT, rank):
        for prefix, prefix_rank in prefixes:
            merge = vocabulary.merges.get(suffix + prefix)
            if (
                merge
                and merge[LEFT] == suffix
                and merge[2] < suffix_rank
                and merge[2] <= prefix_rank
            ):
                return False
    return True
