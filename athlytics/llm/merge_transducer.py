"""A deterministic byte-level transducer that counts tokens according to the merges of a BPE vocabulary.

A token sequence is the BPE encoding of its bytes if and only if no merge would cross the boundary between adjacent
tokens (Berglund and van der Merwe, 2023). This defines an unambiguous automaton, which is determinised here. A state
holds the token that would be last if the input ended now, and the partial matches of longer tokens. Each transition
emits the change in token count, which can be negative when the byte completes a long token. A text's token count is
therefore the sum along its path, and no merge is ever applied.

The full state space is too large to precompute, so states are compiled lazily on first use.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from athlytics.llm.bpe_vocabulary import LEFT, RIGHT, Vocabulary

# Each state uses 1 KiB of the transition table. When the table is full, all cached states are evicted.
MAX_STATES = 2**17
# Smaller batches are processed one piece at a time, because a vectorized step would be slower.
MIN_VECTORIZED_BATCH = 32

# A partial match: the prefix read so far; a bitmask over the sorted tokens with that prefix, marking those that can
# still match; and the token count before the prefix, relative to the current count.
Candidate = tuple[bytes, int, int]
# The count delta emitted by every transition into the state, the last token, and the partial matches.
State = tuple[int, bytes, tuple[Candidate, ...]]
START: State = (0, b"", ())


class MergeTransducer:
    def __init__(self, vocabulary: Vocabulary, max_states: int = MAX_STATES) -> None:
        self.vocabulary = vocabulary
        self.max_states = max_states
        self._forget()
        # Maps each prefix to the (start index, size) of its range in the sorted tokens.
        self.ranges: dict[bytes, tuple[int, int]] = {}
        # Maps each token to those that extend it to the right, as (sorted index, rank of the merge that consumed it).
        self.outgrowths: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        self.partners: dict[tuple[bytes, bytes], list[tuple[bytes, int]]] = defaultdict(
            list
        )
        self.barred: dict[int, int] = {}
        for index, token in enumerate(sorted(vocabulary.ids)):
            for length in range(1, len(token) + 1):
                start, size = self.ranges.get(token[:length], (index, 0))
                self.ranges[token[:length]] = start, size + 1
            for prefix, merge_rank in vocabulary.edge(token, LEFT):
                self.outgrowths[prefix].append((index, merge_rank))
        for left, right, rank in vocabulary.merges.values():
            self.partners[left, right[:1]].append((right, rank))

    def run(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count delta and the last token's id at each byte of the pieces delimited by `offsets`."""
        labels = np.zeros((2, len(data)), np.int32)
        batch_size = self.max_states // 8
        for start in range(0, len(offsets) - 1, batch_size):
            positions = offsets[:-1][start : start + batch_size]
            ends = offsets[1:][start : start + batch_size]
            state_ids = np.zeros(len(positions), np.int32)
            while len(positions) >= MIN_VECTORIZED_BATCH:
                state_ids = self._step(state_ids, data[positions])
                labels[:, positions], has_next = (
                    self.labels[:, state_ids],
                    positions + 1 < ends,
                )
                state_ids, positions, ends = (
                    state_ids[has_next],
                    positions[has_next] + 1,
                    ends[has_next],
                )
            for state, position, end in zip(
                [self.states[state_id] for state_id in state_ids], positions, ends
            ):
                self._walk(state, data[position:end], labels[:, position:end])
        return labels[0], labels[1]

    def _step(self, state_ids: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by one byte. The start state is never a target, so 0 marks an uncompiled transition."""
        if len(self.states) + len(state_ids) > self.max_states:
            active_states = [self.states[state_id] for state_id in state_ids]
            self._forget()
            state_ids = np.array(list(map(self._number, active_states)), np.int32)
        transitions = state_ids << 8 | next_bytes
        for transition in np.unique(
            transitions[self.targets[transitions] == 0]
        ).tolist():
            self._compile(transition)
        return self.targets[transitions]

    def _walk(self, state: State, data: np.ndarray, labels: np.ndarray) -> None:
        chunk_size = self.max_states // 8
        for start in range(0, len(data), chunk_size):
            if len(self.states) + chunk_size >= self.max_states:
                self._forget()
            path = [self._number(state)]
            for byte in data[start : start + chunk_size].tolist():
                path.append(
                    self.targets.item(path[-1] << 8 | byte)
                    or self._compile(path[-1] << 8 | byte)
                )
            labels[:, start : start + chunk_size], state = (
                self.labels[:, path[1:]],
                self.states[path[-1]],
            )

    def _forget(self) -> None:
        self.states, self.numbers = [START], {START: 0}
        self.targets, self.labels = np.zeros(self.max_states << 8, np.int32), np.zeros(
            (2, self.max_states), np.int32
        )

    def _number(self, state: State) -> int:
        if (state_id := self.numbers.setdefault(state, len(self.states))) == len(
            self.states
        ):
            self.states.append(state)
            self.labels[:, state_id] = state[0], self.vocabulary.ids[state[1]]
        return state_id

    def _compile(self, transition: int) -> int:
        self.targets[transition] = target = self._number(
            self._successor(self.states[transition >> 8], transition & 0xFF)
        )
        return target

    def _successor(self, state: State, byte: int) -> State:
        _, last_token, candidates = state
        next_byte = bytes([byte])
        extended = [(next_byte, self._followers(last_token, next_byte), 0)]
        for prefix, mask, count_offset in candidates:
            if subrange := self.ranges.get(prefix + next_byte):
                start, size = subrange
                extended.append(
                    (
                        prefix + next_byte,
                        mask >> (start - self.ranges[prefix][0]) & ((1 << size) - 1),
                        count_offset,
                    )
                )
        # A token sorts before every longer token it is a prefix of. Exactly one candidate can end here.
        [(completed, delta)] = [
            (prefix, count_offset + 1)
            for prefix, mask, count_offset in extended
            if self._may_end(prefix, mask)
        ]
        pending = (
            (prefix, mask - (prefix is completed), count_offset - delta)
            for prefix, mask, count_offset in extended
        )
        return (
            delta,
            completed,
            tuple(candidate for candidate in pending if candidate[1]),
        )

    def _may_end(self, prefix: bytes, mask: int) -> bool:
        return mask & 1 and prefix in self.vocabulary.ids

    def _followers(self, token: bytes, byte: bytes) -> int:
        """Return a bitmask of the tokens that start with `byte` and can follow `token`."""
        start, size = self.ranges[byte]
        allowed = (1 << size) - 1
        for suffix, suffix_merge_rank in self.vocabulary.edge(token, RIGHT):
            for prefix, rank in self.partners.get((suffix, byte), ()):
                if rank >= suffix_merge_rank:
                    break
                if rank not in self.barred:
                    indices = (
                        index
                        for index, merge_rank in self.outgrowths[prefix]
                        if rank <= merge_rank
                    )
                    self.barred[rank] = sum(1 << (index - start) for index in indices)
                allowed &= ~self.barred[rank]
        return allowed
