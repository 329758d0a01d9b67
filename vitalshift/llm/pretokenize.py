r"""Pre-tokenization for byte-level BPE, implemented as a vectorized finite-state machine.

Pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each character class defines a state transition function. Function composition is associative, so a
prefix scan gives the state after every character, and three consecutive states determine each boundary.
"""

from itertools import product

import numpy as np

from vitalshift.llm.text import (
    NUM_CODE_POINTS,
    UNICODE_WHITE_SPACE,
    TextBlock,
    build_letter_number_masks,
)

# Character classes. BLANK is any whitespace except U+0020; the last four are the letters used in contractions.
_CLASSES = OTHER, LETTER, DIGIT, SPACE, BLANK, APOSTROPHE, STMD, RV, E, L = range(10)

# States. CLOSED is the initial state and the state after a contraction; the last three are partial contractions.
_STATES = (
    CLOSED,
    IN_WORD,
    IN_NUMBER,
    IN_SYMBOLS,
    AFTER_SPACE,
    AFTER_BLANK,
    QUOTE,
    QUOTE_RV,
    QUOTE_L,
) = range(9)

_DEFAULT_TRANSITIONS = {
    OTHER: IN_SYMBOLS,
    DIGIT: IN_NUMBER,
    SPACE: AFTER_SPACE,
    BLANK: AFTER_BLANK,
    APOSTROPHE: QUOTE,
}
_SPECIAL_TRANSITIONS = {
    (IN_SYMBOLS, APOSTROPHE): IN_SYMBOLS,
    (AFTER_SPACE, APOSTROPHE): IN_SYMBOLS,
    (QUOTE, APOSTROPHE): IN_SYMBOLS,
    (QUOTE, STMD): CLOSED,
    (QUOTE, RV): QUOTE_RV,
    (QUOTE, L): QUOTE_L,
    (QUOTE_RV, E): CLOSED,
    (QUOTE_L, L): CLOSED,
}


def _next_state(state: int, char_class: int) -> int:
    return _SPECIAL_TRANSITIONS.get(
        (state, char_class), _DEFAULT_TRANSITIONS.get(char_class, IN_WORD)
    )


def _is_piece_start(prev_state: int, state: int, next_state: int) -> bool:
    """Return whether the character that caused the transition from ``prev_state`` to ``state`` starts a piece."""
    whitespace_states = (AFTER_SPACE, AFTER_BLANK)
    if state in whitespace_states:
        return (
            prev_state not in whitespace_states or next_state not in whitespace_states
        )
    if prev_state == AFTER_SPACE or state == CLOSED:
        return False
    if state in (QUOTE_RV, QUOTE_L):
        return next_state != CLOSED
    continues_from = {
        IN_WORD: (IN_WORD, QUOTE_RV, QUOTE_L),
        IN_NUMBER: (IN_NUMBER,),
        IN_SYMBOLS: (IN_SYMBOLS, QUOTE),
    }
    return prev_state not in continues_from.get(state, ())


def _build_character_classes() -> np.ndarray:
    classes = np.full(NUM_CODE_POINTS, OTHER, np.uint8)
    is_letter, is_number = build_letter_number_masks()
    classes[is_letter], classes[is_number], classes[UNICODE_WHITE_SPACE] = (
        LETTER,
        DIGIT,
        BLANK,
    )
    for characters, char_class in {
        " ": SPACE,
        "'": APOSTROPHE,
        "stmd": STMD,
        "rv": RV,
        "e": E,
        "l": L,
    }.items():
        classes[list(characters.encode())] = char_class
    return classes


class Pretokenizer:
    """State machine lookup tables. For each state ``s``, transition function ``s`` maps every state to ``s``."""

    def __init__(self):
        transitions = [
            tuple(_next_state(state, char_class) for state in _STATES)
            for char_class in _CLASSES
        ]
        functions = list(
            dict.fromkeys([(state,) * len(_STATES) for state in _STATES] + transitions)
        )
        for function in functions:
            functions += {
                _compose_transitions(function, transition) for transition in transitions
            } - set(functions)
        self._function_of = np.array(
            [functions.index(transition) for transition in transitions], np.uint8
        )[_build_character_classes()]
        self._chained = np.array(
            [
                [functions.index(_compose_transitions(f, g)) for g in functions]
                for f in functions
            ],
            np.uint8,
        )
        self._begins = np.array(
            [_is_piece_start(*states) for states in product(_STATES, repeat=3)]
        )

    def cuts(self, block: TextBlock) -> np.ndarray:
        """Return the byte offset of each piece in the block, followed by the end offset of the last piece."""
        char_offsets = np.append(np.flatnonzero(block.lead_bytes()), len(block.data))
        text_bounds = np.unique(np.searchsorted(char_offsets, block.bounds))
        states = self._scan(
            block.classify(self._function_of)[char_offsets[:-1]], text_bounds[:-1]
        ).astype(np.uint16)
        prev_states = np.roll(states, 1)
        next_states = np.roll(states, -1)
        prev_states[text_bounds[:-1]], next_states[text_bounds[1:] - 1] = (
            CLOSED,
            AFTER_BLANK,
        )
        is_start = self._begins.take(
            (prev_states * len(_STATES) + states) * len(_STATES) + next_states
        )
        return char_offsets[np.flatnonzero(np.append(is_start, True))]

    def _scan(self, functions: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Compute the state after each character with a doubling prefix scan that skips constant functions."""
        functions[text_starts] = self._chained[CLOSED, functions[text_starts]]
        unresolved = np.flatnonzero(functions >= len(_STATES))
        stride = 1
        while len(unresolved):
            functions[unresolved] = composed = self._chained[
                functions[unresolved - stride], functions[unresolved]
            ]
            unresolved = unresolved[composed >= len(_STATES)]
            stride = 2 * stride
        return functions


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)
