"""Byte-level pre-tokenizer implemented as a deterministic finite-state transducer, vectorized with a prefix scan.

Text is split into pieces: English contractions, runs of letters, digits or other symbols (each with its leading
space), and runs of whitespace. Each chunk of text defines a map from entry state to exit state. These maps compose
associatively, and there are few enough to give each an integer id and compose them by table lookup. Composing
chunks of 1, 2, 4, ... characters yields the state at every character without a sequential pass.
"""

from enum import IntEnum
from itertools import product

import numpy as np

# Letters used in contractions have their own classes. STOP marks the end of a text or a special token.
CharClass = IntEnum(
    "Kind", "LETTER S_T_M_D R_V E L DIGIT SYMBOL APOSTROPHE SPACE BLANK STOP", start=0
)
State = IntEnum(
    "State",
    "FRESH WORD NUMBER SYMBOLS QUOTE QUOTE_R_V QUOTE_L AFTER_SPACE AFTER_BLANK",
    start=0,
)

NAMED_CHARACTERS = {
    **dict.fromkeys("stmd", CharClass.S_T_M_D),
    **dict.fromkeys("rv", CharClass.R_V),
    "e": CharClass.E,
    "l": CharClass.L,
    "'": CharClass.APOSTROPHE,
    " ": CharClass.SPACE,
}
# Transition output flags: a piece starts at the current character (_HERE) or at the previous one (_BEFORE).
_HERE, _BEFORE = 1, 2


def _transition(state: State, char_class: CharClass) -> tuple[State, int]:
    if state == State.QUOTE:
        contractions = {
            CharClass.S_T_M_D: State.FRESH,
            CharClass.R_V: State.QUOTE_R_V,
            CharClass.L: State.QUOTE_L,
        }
        return (
            (contractions[char_class], 0)
            if char_class in contractions
            else _transition(State.SYMBOLS, char_class)
        )
    if (state, char_class) in (
        (State.QUOTE_R_V, CharClass.E),
        (State.QUOTE_L, CharClass.L),
    ):
        return State.FRESH, 0
    if state in (State.QUOTE_R_V, State.QUOTE_L):
        next_state, split_flags = _transition(State.WORD, char_class)
        return next_state, split_flags | _BEFORE

    after_whitespace = state in (State.AFTER_SPACE, State.AFTER_BLANK)
    if char_class == CharClass.STOP:
        return State.FRESH, _HERE
    if char_class in (CharClass.SPACE, CharClass.BLANK):
        return (
            State.AFTER_SPACE if char_class == CharClass.SPACE else State.AFTER_BLANK
        ), (0 if after_whitespace else _HERE)
    run_state = (
        State.WORD
        if char_class < CharClass.DIGIT
        else State.NUMBER if char_class == CharClass.DIGIT else State.SYMBOLS
    )
    if state == run_state:
        return run_state, 0
    if state == State.AFTER_SPACE:
        return run_state, _BEFORE
    return State.QUOTE if char_class == CharClass.APOSTROPHE else run_state, _HERE | (
        _BEFORE if after_whitespace else 0
    )


class PieceTransducer:
    """Finds piece boundaries using precomputed state transition maps that are closed under composition."""

    def __init__(self):
        table = np.array(
            [
                [_transition(state, char_class) for state in State]
                for char_class in CharClass
            ],
            np.uint8,
        )
        transitions = table[..., 0]
        self._cuts = table[..., 1]
        maps = [tuple(range(len(State)))]
        for state_map in maps:
            maps += {
                tuple(transition[list(state_map)].tolist())
                for transition in transitions
            } - set(maps)
        composed = [
            maps.index(tuple(second[state] for state in first))
            for first, second in product(maps, maps)
        ]
        self._map_of_kind = np.array(
            [maps.index(tuple(transition.tolist())) for transition in transitions],
            np.uint8,
        )
        self._compose = np.array(composed, np.uint8).reshape(len(maps), len(maps))
        self._apply = np.array(maps, np.uint8)

    def piece_starts(self, char_classes: np.ndarray) -> np.ndarray:
        """Return the start index of each piece. ``char_classes`` must end with STOP."""
        split_flags = self._cuts[
            char_classes, self._entry_states(self._map_of_kind[char_classes])
        ]
        start_mask = split_flags & _HERE
        start_mask[:-1] |= split_flags[1:] & _BEFORE
        return np.flatnonzero(start_mask)

    def _entry_states(self, chunk_maps: np.ndarray) -> np.ndarray:
        """Compute each chunk's entry state: compose adjacent pairs, recurse, then fill in each pair's right half."""
        if len(chunk_maps) == 1:
            return np.array([State.FRESH], np.uint8)
        left, right = chunk_maps[0::2], chunk_maps[1::2]
        pair_maps = np.append(
            self._compose[left[: len(right)], right], left[len(right) :]
        )
        states = np.empty(len(chunk_maps), np.uint8)
        states[0::2] = self._entry_states(pair_maps)
        states[1::2] = self._apply[left[: len(right)], states[0 : 2 * len(right) : 2]]
        return states
