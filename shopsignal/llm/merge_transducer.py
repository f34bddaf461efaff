"""Byte-pair encoding (BPE) as a deterministic transducer whose transitions carry the number of tokens emitted.

A state holds the pending bytes whose tokenization can still change with later input. Any continuation has a token
boundary after which the remaining pending bytes are a prefix of a vocabulary token, and the input up to there is
encoded as if the piece ended there. The leading tokens common to all those encodings are final, and are emitted.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shopsignal.llm.batches import BoundedCache, text_bytes

MOST_TRANSITIONS = 2**19
_END = 256
_SYMBOLS = 257
_SLOTS = 2**20
# Pieces are processed in vectorized groups; the last few of a group, which are the longest, finish sequentially.
_GROUP_PIECES = 2**13
_FEW_PIECES = 8


class MergeTransducer:
    """BPE token counter that compiles transitions lazily, since texts reach only a tiny fraction of all states.

    Above ``MOST_TRANSITIONS`` the table is cleared and rebuilt, which takes time but does not affect the counts.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._beginnings = {b""} | {
            token[:n] for token in map(b"".join, merges) for n in range(len(token))
        }
        self._token_lengths = BoundedCache(self._merge, budget=2**25)
        self._transitions: dict[int, tuple[int, int]] = {}
        self._slots = np.full((_SLOTS, 3), -1, np.int32)
        self._forget()

    def count(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each piece. Pieces must be non-empty."""
        starts = range(0, len(pieces), _GROUP_PIECES)
        return np.concatenate(
            [
                self._count_group(pieces[start : start + _GROUP_PIECES])
                for start in starts
            ]
        )

    def _count_group(self, pieces: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(pieces)
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END)
        bounds = offsets + np.arange(len(offsets))
        counts = np.zeros(len(pieces), np.int64)
        active, positions, states = (
            np.arange(len(pieces)),
            bounds[:-1],
            np.zeros(len(pieces), np.int32),
        )
        while len(active) > _FEW_PIECES:
            if len(self._transitions) > MOST_TRANSITIONS:
                states = np.array(self._forget(states))
            states, emitted = self._take_all(states + symbols[positions])
            counts[active] += emitted
            has_more = symbols[positions] != _END
            active, positions, states = (
                active[has_more],
                positions[has_more] + 1,
                states[has_more],
            )
        for piece, position, pending in zip(
            active, positions, [self._pending[state // _SYMBOLS] for state in states]
        ):
            counts[piece] += self._count_rest(
                self._state(pending), symbols[position : bounds[piece + 1]].tolist()
            )
        return counts

    def _take(self, name: int) -> tuple[int, int]:
        return self._transitions.get(name) or self._compile(name)

    def _take_all(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and token count for each transition key. Nearly all hit the direct-mapped cache."""
        entries = self._slots.take(keys % _SLOTS, axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        if len(misses):
            entries[misses] = [(key, *self._take(key)) for key in keys[misses].tolist()]
            self._slots[keys[misses] % _SLOTS] = entries[misses]
        return entries[:, 1], entries[:, 2]

    def _count_rest(self, state: int, symbols: list[int]) -> int:
        token_count = 0
        for symbol in symbols:
            if len(self._transitions) > MOST_TRANSITIONS:
                (state,) = self._forget([state])
            state, emitted = self._take(state + symbol)
            token_count += emitted
        return token_count

    def _forget(self, active_states: Sequence[int] = ()) -> list[int]:
        """Reset the transition table and return the new ids of ``active_states``."""
        active_pending = [self._pending[state // _SYMBOLS] for state in active_states]
        self._slots[np.fromiter(self._transitions, np.int64) % _SLOTS] = -1
        self._transitions.clear()
        self._pending, self._states = [b""], {b"": 0}
        return list(map(self._state, active_pending))

    def _state(self, pending: bytes) -> int:
        """Get or create a state id. Ids are multiples of the alphabet size, so id + symbol is a transition key."""
        if pending not in self._states:
            self._states[pending] = len(self._pending) * _SYMBOLS
            self._pending.append(pending)
        return self._states[pending]

    def _compile(self, name: int) -> tuple[int, int]:
        pending = self._pending[name // _SYMBOLS]
        symbol = name % _SYMBOLS
        if symbol == _END:
            emitted_lengths = self._token_lengths[pending]
        else:
            pending += bytes([symbol])
            emitted_lengths = self._certain_tokens(pending)
        transition = self._transitions[name] = self._state(
            pending[sum(emitted_lengths) :]
        ), len(emitted_lengths)
        return transition

    def _certain_tokens(self, data: bytes) -> Sequence[int]:
        encodings = [
            self._token_lengths[data[:n]]
            for n in range(len(data) + 1)
            if data[n:] in self._beginnings
        ]
        lowest, highest = min(encodings), max(encodings)
        common_prefix_len = next(
            (n for n, (a, b) in enumerate(zip(lowest, highest)) if a != b), len(lowest)
        )
        return lowest[:common_prefix_len]

    def _merge(self, piece: bytes) -> tuple[int, ...]:
        """Apply the merges to a short byte string, lowest rank first, then leftmost, and return the token lengths."""
        no_merge = len(self._ranks)
        tokens = [piece[n : n + 1] for n in range(len(piece))]
        while (
            ranks := [self._ranks.get(pair, no_merge) for pair in pairwise(tokens)]
        ) and min(ranks) < no_merge:
            index = ranks.index(min(ranks))
            tokens[index] += tokens.pop(index + 1)
        return tuple(map(len, tokens))
