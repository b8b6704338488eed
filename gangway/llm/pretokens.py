r"""Vectorized, regex-free pre-tokenization for byte-level BPE.

Texts are split into pieces equivalent to the matches of ``SPLIT_PATTERN``. A lookup table maps
characters to classes, and a small finite automaton over those classes finds where pieces start.
Each character defines a state transition function. Function composition is associative, so the
state after every character in a batch is computed with a parallel prefix scan instead of a
per-character loop (Hillis and Steele, "Data Parallel Algorithms", 1986).
"""

from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken

from gangway.llm.characters import (
    NUM_CODE_POINTS,
    SPACE,
    code_points_per_text,
    code_points,
    all_utf8_characters,
)
from gangway.llm.ragged import Ragged

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# LAST_WHITE and LAST_SPACE immediately precede a non-whitespace character. QUOTE_1 and QUOTE_2 are
# apostrophes that start a one- or two-letter contraction.
_Class = IntEnum(
    "_Class", "OTHER LETTER NUMBER WHITE LAST_WHITE LAST_SPACE QUOTE_1 QUOTE_2", start=0
)

# OWES_1 and OWES_2 track how many letters remain in the current contraction.
_State = IntEnum(
    "_State", "CLOSED OTHERS LETTERS NUMBERS WHITE AFTER_SPACE OWES_1 OWES_2", start=0
)

_RUNS = {_Class.LETTER: _State.LETTERS, _Class.NUMBER: _State.NUMBERS}
_PENDING_STATES = {_Class.QUOTE_1: _State.OWES_1, _Class.QUOTE_2: _State.OWES_2}
_NEXT_PENDING_STATE = {_State.OWES_2: _State.OWES_1, _State.OWES_1: _State.CLOSED}


def _transition(state: _State, char_class: _Class) -> tuple[_State, bool]:
    """Return the next state and whether the character starts a new piece."""
    if char_class == _Class.LAST_SPACE:
        return _State.AFTER_SPACE, True
    if char_class == _Class.LAST_WHITE:
        return _State.CLOSED, True
    if char_class == _Class.WHITE:
        return _State.WHITE, state != _State.WHITE
    if char_class == _Class.LETTER and state in _NEXT_PENDING_STATE:
        return _NEXT_PENDING_STATE[state], False
    run_state = _RUNS.get(char_class, _State.OTHERS)
    if state in (run_state, _State.AFTER_SPACE):
        return run_state, False
    return _PENDING_STATES.get(char_class, run_state), True


class _Automaton:
    """Indexes all compositions of the transition functions and precomputes a composition table.

    Constant functions come first, so the index of a constant function equals its output state.
    """

    def __init__(self) -> None:
        transitions = [
            tuple(_transition(state, char_class)[0] for state in _State)
            for char_class in _Class
        ]
        constants = [(state,) * len(_State) for state in _State]
        functions = list(dict.fromkeys(constants + transitions))
        for function in functions:
            composed = dict.fromkeys(
                self._then(function, other) for other in transitions
            )
            functions.extend(other for other in composed if other not in functions)
        products = [
            self._then(first, second) for first in functions for second in functions
        ]
        self._size = np.uint16(len(functions))
        self._products = np.array(
            [functions.index(func) for func in products], np.uint8
        )
        self._of_class = np.array(
            [functions.index(func) for func in transitions], np.uint8
        )
        self._opens = np.array(
            [
                _transition(state, char_class)[1]
                for state in _State
                for char_class in _Class
            ]
        )

    @staticmethod
    def _then(first: Sequence[int], second: Sequence[int]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._products.take(first * self._size + second)

    def openings(self, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the positions of the characters that start a piece."""
        initial_state = np.uint8(_State.CLOSED)
        prefixes = self._of_class.take(classes)
        prefixes[text_starts] = self._compose(initial_state, prefixes[text_starts])
        stride = 1
        while prefixes.max(initial=0) >= len(_State):
            prefixes[stride:] = self._compose(prefixes[:-stride], prefixes[stride:])
            stride *= 2
        prev_states = np.roll(prefixes, 1)
        prev_states[text_starts] = initial_state
        return np.flatnonzero(
            self._opens.take(prev_states * np.uint8(len(_Class)) + classes)
        )


_AUTOMATON = _Automaton()


@cache
def class_table() -> np.ndarray:
    """Build the lookup table from code point to character class.

    Python and the tokenizer libraries use different Unicode versions, so class membership is
    computed with tiktoken and cached.
    """
    characters = all_utf8_characters()
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    table = np.full(NUM_CODE_POINTS, _Class.OTHER, np.uint8)
    patterns = {_Class.LETTER: r"\p{L}", _Class.NUMBER: r"\p{N}", _Class.WHITE: r"\s"}
    for char_class, pattern in patterns.items():
        encoding = tiktoken.Encoding(
            char_class.name,
            pat_str=pattern,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        table[code_points(bytes(encoding.encode_ordinary(characters)).decode())] = (
            char_class
        )
    return table


def _classify_characters(texts: Ragged) -> np.ndarray:
    """Classify each character, using up to two characters of lookahead within the same text."""
    char_codes = texts.values
    classes = class_table().take(char_codes)

    is_whitespace = classes == np.uint8(_Class.WHITE)
    is_run_end = is_whitespace & ~np.roll(is_whitespace, -1)
    is_run_end[texts.first_positions() - 1] = False
    run_ends = np.flatnonzero(is_run_end)
    classes[run_ends] = np.where(
        char_codes[run_ends] == SPACE, _Class.LAST_SPACE, _Class.LAST_WHITE
    )

    apostrophes = np.flatnonzero(char_codes == ord("'"))
    remaining_chars = texts.offsets[texts.rows_at(apostrophes) + 1] - apostrophes - 1
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_chars >= len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[char_codes[matches + offset] == ord(letter)]
        classes[matches] = _Class.QUOTE_1 if len(suffix) == 1 else _Class.QUOTE_2
    return classes


@dataclass(frozen=True)
class Pretokens:
    """UTF-8 bytes of all pieces in a batch. Text ``i`` starts at piece ``text_offsets[i]``."""

    pieces: Ragged
    text_offsets: np.ndarray


def pretokenize(texts: pa.Array) -> Pretokens:
    """Split a batch of texts into pieces, preserving every input byte."""
    utf8 = Ragged.of_texts(texts).values
    characters = code_points_per_text(texts)
    piece_starts = _AUTOMATON.openings(
        _classify_characters(characters), characters.first_positions()
    )
    char_byte_offsets = np.flatnonzero((utf8 & 0xC0) != 0x80)
    pieces = Ragged(utf8, np.append(char_byte_offsets[piece_starts], len(utf8)))
    return Pretokens(pieces, np.searchsorted(piece_starts, characters.offsets))


class PieceCache:
    """Encodes each distinct piece in a batch once and caches short pieces across batches.

    Frequent pieces tend to appear early, so a full cache evicts its newest half.
    """

    _CAPACITY = 500_000
    _LONGEST_PIECE = 48

    def __init__(self) -> None:
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, pieces: Ragged, encode_piece: Callable[[bytes], list[int]]
    ) -> Ragged:
        """Return the token ids for each piece."""
        unique_pieces, inverse_indices = pieces.distinct()
        encoded, cached_ids = [], self._known
        for piece in unique_pieces.to_numpy(zero_copy_only=False):
            if (ids := cached_ids.get(piece)) is None:
                ids = array("i", encode_piece(piece)).tobytes()
                if len(piece) <= self._LONGEST_PIECE:
                    cached_ids[piece] = ids
            encoded.append(ids)
        if len(cached_ids) > self._CAPACITY:
            self._known = dict(islice(cached_ids.items(), self._CAPACITY // 2))
        return Ragged.of_buffers(encoded, np.int32).take(inverse_indices)
