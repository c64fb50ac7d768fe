r"""The byte-level BPE pre-tokenization regex as a deterministic transducer, evaluated with a parallel prefix scan.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each transition reads a character class and can emit a cut before the current character, the previous one, or both.
A chunk of text is represented as a map from its entry state to its exit state. The up-sweep composes the maps of
adjacent chunks pairwise, and the down-sweep propagates the entry states. This avoids a per-character loop: the
number of array operations is logarithmic in the text length.
"""

from __future__ import annotations

from enum import IntEnum
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Whitespace classes are ordered first and letter classes last.
CharClass = IntEnum("Kind", "SPACE BLANK NUMBER MARK QUOTE LETTER DMST RV E L", start=0)
State = IntEnum(
    "State",
    "START WORD NUMBER MARKS SPACE BLANK SPACES BLANKS QUOTE QUOTE_RV QUOTE_L",
    start=0,
)
CUT_HERE, CUT_BEFORE_PREVIOUS = 1, 2
# Offset added to the class of the first character after a text boundary or a special token.
RESTART = len(CharClass)

NAMED_CHARACTERS = {
    " ": CharClass.SPACE,
    "'": CharClass.QUOTE,
    "dmst": CharClass.DMST,
    "rv": CharClass.RV,
    "e": CharClass.E,
    "l": CharClass.L,
}
OPENING_STATES = {
    CharClass.SPACE: State.SPACE,
    CharClass.BLANK: State.BLANK,
    CharClass.NUMBER: State.NUMBER,
    CharClass.MARK: State.MARKS,
    CharClass.QUOTE: State.QUOTE,
}
CONTRACTIONS = {
    (State.QUOTE, CharClass.DMST): State.START,
    (State.QUOTE, CharClass.RV): State.QUOTE_RV,
    (State.QUOTE, CharClass.L): State.QUOTE_L,
    (State.QUOTE_RV, CharClass.E): State.START,
    (State.QUOTE_L, CharClass.L): State.START,
}
# If a match cannot continue from one of these states, its last character starts a new piece in the fallback state.
FALLBACK_STATES = {
    State.SPACES: State.SPACE,
    State.BLANKS: State.BLANK,
    State.QUOTE_RV: State.WORD,
    State.QUOTE_L: State.WORD,
}


class SplitTransducer(NamedTuple):
    """Lookup tables for cut flags (`cuts[symbol, state]`), all reachable state maps and their pairwise compositions.

    The single-symbol maps come first in `maps`.
    """

    cuts: np.ndarray
    maps: np.ndarray
    composed: np.ndarray

    def piece_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the symbols that start a piece."""
        cuts = _lookup_cells(self.cuts, symbols, self.states_before(symbols))
        is_start = cuts & CUT_HERE > 0
        is_start[:-1] |= cuts[1:] & CUT_BEFORE_PREVIOUS > 0
        return is_start

    def states_before(self, chunks: np.ndarray) -> np.ndarray:
        """Return each chunk's entry state, using an exclusive scan over the state maps (Blelloch, 1990)."""
        states = np.full(len(chunks), State.START, np.uint8)
        if len(chunks) > 1:
            left_chunks = chunks[:-1:2]
            pairs = chunks[::2].astype(self.composed.dtype)
            pairs[: len(left_chunks)] = _lookup_cells(
                self.composed, left_chunks, chunks[1::2]
            )
            states[::2] = self.states_before(pairs)
            states[1::2] = _lookup_cells(self.maps, left_chunks, states[:-1:2])
        return states


def compile_splitter() -> SplitTransducer:
    transitions = np.array(
        [
            [rule(state, kind) for state in State]
            for rule in (_transition, _restart_transition)
            for kind in CharClass
        ],
        np.uint8,
    )
    symbol_maps = [tuple(targets) for targets in transitions[:, :, 0].tolist()]
    maps = list(symbol_maps)
    map_ids = {targets: map_id for map_id, targets in enumerate(symbol_maps)}
    for first in maps:
        for second in symbol_maps:
            composition = tuple(second[state] for state in first)
            if composition not in map_ids:
                map_ids[composition] = len(maps)
                maps.append(composition)
    composed = [
        [map_ids[tuple(second[state] for state in first)] for second in maps]
        for first in maps
    ]
    return SplitTransducer(
        transitions[:, :, 1].copy(),
        np.array(maps, np.uint8),
        np.array(composed, np.uint8),
    )


def kind_of(character: str) -> CharClass:
    """Classify a character using the `tokenizers` library, whose Unicode version differs from Python's."""
    for members, kind in NAMED_CHARACTERS.items():
        if character in members:
            return kind
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for probe, kind in (
        ("a", CharClass.LETTER),
        ("0", CharClass.NUMBER),
        ("!", CharClass.MARK),
    ):
        if len(pre_tokenizer.pre_tokenize_str(probe + character)) == 1:
            return kind
    return CharClass.BLANK


def _transition(state: State, kind: CharClass) -> tuple[State, int]:
    opening_state = OPENING_STATES.get(kind, State.WORD)
    run_state = State.MARKS if opening_state == State.QUOTE else opening_state
    if (state, kind) in CONTRACTIONS:
        return CONTRACTIONS[state, kind], 0
    if kind <= CharClass.BLANK and state in (
        State.SPACE,
        State.BLANK,
        State.SPACES,
        State.BLANKS,
    ):
        return State.SPACES if kind == CharClass.SPACE else State.BLANKS, 0
    if state in FALLBACK_STATES:
        next_state, cuts = _transition(FALLBACK_STATES[state], kind)
        return next_state, cuts | CUT_BEFORE_PREVIOUS
    if state in (run_state, State.SPACE) or (state, run_state) == (
        State.QUOTE,
        State.MARKS,
    ):
        return run_state, 0
    return opening_state, CUT_HERE


def _restart_transition(state: State, kind: CharClass) -> tuple[State, int]:
    is_partial_contraction = state in (State.QUOTE_RV, State.QUOTE_L)
    return (
        OPENING_STATES.get(kind, State.WORD),
        CUT_HERE | is_partial_contraction * CUT_BEFORE_PREVIOUS,
    )


def _lookup_cells(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return `table[rows, columns]` using a flat uint16 index, which is several times faster than 2D indexing."""
    return table.ravel()[rows.astype(np.uint16) * table.shape[1] + columns]
