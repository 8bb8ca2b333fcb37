r"""Regex-free pre-tokenization for byte-level BPE. Splits texts into pieces that merges cannot cross.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
With the lookahead encoded in the character classes, this pattern becomes a small DFA in which each character
defines a state transition function. Function composition is associative, so a parallel prefix scan computes the
state at every character in a few vectorized passes.
"""

from __future__ import annotations

import unicodedata
from itertools import product

import numpy as np

from reissue.llm.ragged import RaggedArray
from reissue.llm.words import is_utf8_start_byte

(
    LETTER,
    NUMBER,
    OTHER,
    BLANK,
    LEADING_SPACE,
    LAST_BLANK,
    SHORT_CONTRACTION,
    LONG_CONTRACTION,
) = CLASSES = range(8)
(
    IN_LETTERS,
    IN_NUMBERS,
    IN_OTHERS,
    IN_BLANKS,
    AFTER_SPACE,
    BETWEEN_PIECES,
    ONE_TO_GO,
    TWO_TO_GO,
) = STATES = range(8)

# Code points with the Unicode White_Space property.
_WHITE_SPACE = "9-D 20 85 A0 1680 2000-200A 2028-2029 202F 205F 3000"
# Letters and numbers added in Unicode 16. The tokenizer libraries support them, but Python 3.13 ships Unicode 15.1.
_NEW_LETTERS = (
    "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E "
    "11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"
)
_NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"


class Pretokenizer:
    """Table-driven DFA. Transition IDs start with one constant function per state, then one function per character class."""

    def __init__(self) -> None:
        self._class_of = _code_point_classes()
        transition_table = np.array(
            [
                [_transition(state, char_class) for state in STATES]
                for char_class in CLASSES
            ]
        )
        transitions = [(state,) * len(STATES) for state in STATES] + [
            tuple(row) for row in transition_table[:, :, 0].tolist()
        ]
        while new_transitions := {
            _compose_transitions(*pair) for pair in product(transitions, repeat=2)
        }.difference(transitions):
            transitions += sorted(new_transitions)
        self._n_functions = np.uint16(len(transitions))
        self._compose = np.array(
            [
                transitions.index(_compose_transitions(*pair))
                for pair in product(transitions, repeat=2)
            ],
            np.uint8,
        )
        self._opens_piece = transition_table[:, :, 1].astype(bool).ravel()

    def piece_starts(self, texts: RaggedArray) -> np.ndarray:
        """Return the starting byte offset of each piece in ``texts.values``."""
        is_char_start = np.append(is_utf8_start_byte(texts.values), True)
        is_char_start[texts.bounds] = True
        offsets = np.flatnonzero(is_char_start[:-1])
        bounds = np.unique(np.searchsorted(offsets, texts.bounds))
        classes = self._classes(texts.values, offsets, bounds)

        transition_ids = classes + np.uint8(len(STATES))
        transition_ids[bounds[:-1]] = self._compose[
            BETWEEN_PIECES * self._n_functions + transition_ids[bounds[:-1]]
        ]
        stride = 1
        while transition_ids.max(initial=0) >= len(STATES):
            transition_ids[stride:] = self._compose.take(
                transition_ids[:-stride] * self._n_functions + transition_ids[stride:]
            )
            stride *= 2
        previous_states = np.roll(transition_ids, 1)
        previous_states[bounds[:-1]] = BETWEEN_PIECES
        return offsets[
            np.flatnonzero(
                self._opens_piece.take(
                    classes * np.uint8(len(STATES)) + previous_states
                )
            )
        ]

    def _classes(
        self, data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        lead_bytes = data.take(offsets)
        classes = self._class_of.take(lead_bytes)
        multibyte_indices = np.flatnonzero(lead_bytes >= 0x80)
        classes[multibyte_indices] = self._class_of.take(
            _decode_code_points(data, offsets[multibyte_indices]), mode="clip"
        )

        is_blank = classes == BLANK
        is_last_blank = is_blank & ~np.roll(is_blank, -1)
        is_last_blank[bounds[1:] - 1] = False
        last_blank_indices = np.flatnonzero(is_last_blank)
        classes[last_blank_indices] = np.where(
            lead_bytes[last_blank_indices] == ord(" "), LEADING_SPACE, LAST_BLANK
        )

        apostrophes = np.flatnonzero(lead_bytes == ord("'"))
        n_remaining = (
            bounds[np.searchsorted(bounds, apostrophes, "right")] - apostrophes - 1
        )
        lookahead = lead_bytes.take(apostrophes[:, None] + (1, 2), mode="clip")
        is_short = (n_remaining >= 1) & np.isin(lookahead[:, 0], list(b"stmd"))
        is_long = (n_remaining >= 2) & np.isin(
            lookahead.view("S2")[:, 0], [b"re", b"ve", b"ll"]
        )
        classes[apostrophes[is_short]], classes[apostrophes[is_long]] = (
            SHORT_CONTRACTION,
            LONG_CONTRACTION,
        )
        return classes


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a character of ``char_class``, and whether that character starts a piece."""
    if char_class == LETTER and state in (ONE_TO_GO, TWO_TO_GO):
        return (BETWEEN_PIECES if state == ONE_TO_GO else ONE_TO_GO), False
    if char_class in (SHORT_CONTRACTION, LONG_CONTRACTION) and state not in (
        IN_OTHERS,
        AFTER_SPACE,
    ):
        return (ONE_TO_GO if char_class == SHORT_CONTRACTION else TWO_TO_GO), True
    if char_class in (LEADING_SPACE, LAST_BLANK):
        return (AFTER_SPACE if char_class == LEADING_SPACE else BETWEEN_PIECES), True
    next_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, BLANK: IN_BLANKS}.get(
        char_class, IN_OTHERS
    )
    return next_state, state not in (next_state, AFTER_SPACE)


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _decode_code_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the UTF-8 sequences of two to four bytes that start at ``offsets``."""
    lead, *rest = data.take(offsets + np.arange(4)[:, None], mode="clip").astype(
        np.int64
    )
    length = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    bits = (
        (lead & (0x7F >> length)) << 18
        | (rest[0] & 0x3F) << 12
        | (rest[1] & 0x3F) << 6
        | rest[2] & 0x3F
    )
    return bits >> 6 * (4 - length)


def _code_point_classes() -> np.ndarray:
    """Build the character class table for the first four Unicode planes. Higher code points share the last entry's class."""
    categories = "".join(map(unicodedata.category, map(chr, range(4 * 2**16))))
    major_categories = np.frombuffer(categories[::2].encode(), "S1")
    classes = np.select(
        [major_categories == b"L", major_categories == b"N"], [LETTER, NUMBER], OTHER
    ).astype(np.uint8)
    for char_class, hex_ranges in (
        (BLANK, _WHITE_SPACE),
        (LETTER, _NEW_LETTERS),
        (NUMBER, _NEW_NUMBERS),
    ):
        for hex_range in hex_ranges.split():
            first, _, last = hex_range.partition("-")
            classes[int(first, 16) : int(last or first, 16) + 1] = char_class
    return classes
