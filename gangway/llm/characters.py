"""Code point arrays, text normalization, and case- and punctuation-insensitive word hashing."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from gangway.llm.ragged import Ragged, offsets_from_lengths

NUM_CODE_POINTS = sys.maxunicode + 1
SPACE = ord(" ")

_SURROGATES = slice(0xD800, 0xE000)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(points: np.ndarray) -> str:
    return points.tobytes().decode("utf-32-le")


def all_utf8_characters() -> str:
    """Return every character that UTF-8 can encode, for building lookup tables."""
    return from_code_points(
        np.delete(np.arange(NUM_CODE_POINTS, dtype=np.uint32), _SURROGATES)
    )


def code_points_per_text(texts: pa.Array) -> Ragged:
    """Return the code points of each text."""
    points = code_points(Ragged.of_texts(texts).values.tobytes().decode())
    return Ragged(
        points, offsets_from_lengths(pc.utf8_length(texts).fill_null(0).to_numpy())
    )


@cache
def _normalization_table() -> np.ndarray:
    """Build a table mapping letters, marks and digits to lowercase and all else to a space."""
    word_chars = "".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", all_utf8_characters()))
    table = np.full(NUM_CODE_POINTS, SPACE, np.uint32)
    table[code_points(word_chars)] = code_points(word_chars)
    for letter in regex.findall(r"\p{Cased}", word_chars):
        casefolded = letter.casefold()
        table[ord(letter)] = ord(
            casefolded if len(casefolded) == 1 else letter.lower()[0]
        )
    return table


def normalize_texts(texts: pa.Array) -> Ragged:
    """Normalize each text to lowercase words, each followed by a single space.

    A word is a run of letters, marks and digits, so case, punctuation and formatting are discarded.
    """
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = code_points_per_text(
        pc.binary_join_element_wise(texts.fill_null(""), empty, space)
    )
    normalized = _normalization_table().take(padded.values)
    keep_mask = normalized != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), padded.offsets)
    return Ragged(normalized[keep_mask], padded.offsets - dropped_before)


def normalized_words(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return all normalized words, with trailing spaces, and each text's first word index."""
    normalized = normalize_texts(texts)
    word_offsets = np.append(0, np.flatnonzero(normalized.values == SPACE) + 1)
    return Ragged(normalized.values, word_offsets), np.searchsorted(
        word_offsets, normalized.offsets
    )


def row_hashes(rows: Ragged) -> np.ndarray:
    """Return a 64-bit hash of each row."""
    vocabulary, inverse_indices = rows.distinct()
    distinct_values = vocabulary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_values), np.uint64, len(distinct_values)
    )[inverse_indices]


def word_hashes(texts: pa.Array) -> Ragged:
    """Return a 64-bit hash of each word produced by ``normalize_texts``."""
    words, text_offsets = normalized_words(texts)
    return Ragged(row_hashes(words), text_offsets)


def combine_hashes(prefix_hashes: np.ndarray, last_hashes: np.ndarray) -> np.ndarray:
    """Compute a sequence's 64-bit hash from the hashes of its prefix and its last element."""
    # The multipliers come from SplitMix64.
    mixed = prefix_hashes * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    mixed += last_hashes
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed
