"""Find candidate text windows within a small edit distance of an item, using CGK and LSH.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each
step emits the character at the pointer, and a shared random bit for that step and character decides
whether the pointer advances. After an edit, two walks diverge until they resynchronize, so a small
edit distance maps to a small Hamming distance. Sampling a few positions of the embedding then gives
a locality-sensitive hash, which is repeated over several samples and embeddings (Zhang and Zhang,
"EmbedJoin", 2017).

Each text is covered by overlapping item-sized windows, and each window is embedded in full. Two
design choices avoid needing a window at every character offset. First, the random bits repeat with
a short period and each item is embedded from every offset, so a window need not be aligned with the
start of the item. Second, each sample draws its positions from one segment of three periods and is
evaluated at every period of the window. The samples therefore cover the whole window, and a single
sample unaffected by the edits is enough for a match.
"""

import math
import random
from collections.abc import Iterator, Sequence

import numpy as np

from gangway.llm.characters import code_points
from gangway.llm.ragged import (
    Ragged,
    offsets_from_lengths,
    concat_ranges,
    slices_by_size,
)

MIN_ITEM_LENGTH = 8

_PERIODS_PER_SEGMENT = 3
_POSITIONS_PER_SAMPLE = 14
_SAMPLES_PER_EMBEDDING = 4
# Longer items span several windows and can be matched from any of them.
_MAX_WINDOW_WIDTH = 1024
_MAX_EMBEDDINGS = 200
_RECALL_TRIALS = 1000
_COLLISIONS_PER_BATCH = 1 << 17
_KEY_MULTIPLIER = np.uint32(0x9E3779B1)


def period_for(item_length: int) -> int:
    """Return the longest period for which any exact match of this length spans a full segment."""
    return next(
        p for p in (16, 8, 4, 2) if (_PERIODS_PER_SEGMENT + 1) * p <= item_length
    )


def _to_byte_symbols(points: np.ndarray) -> np.ndarray:
    """Hash each code point to one byte. Collisions of rare characters can only add candidates."""
    return (points ^ points >> 8).astype(np.uint8)


def _to_ragged_code_points(texts: Sequence[str]) -> Ragged:
    return Ragged(
        code_points("".join(texts)), offsets_from_lengths([len(text) for text in texts])
    )


class _LshTable:
    """A hash table of item segments, keyed by the symbols at the sampled positions."""

    def __init__(
        self, positions: Sequence[int], segments: np.ndarray, origins: np.ndarray
    ):
        self._positions = positions
        keys = self._keys([segments[position] for position in positions])
        sort_indices = np.argsort(keys)
        self._sorted_keys = keys[sort_indices]
        self._origins = origins[sort_indices]
        # Nearly all probes miss, so a bitmap of key prefixes rejects them without a binary search.
        self._shift = 32 - min(32, len(keys).bit_length() + 4)
        bitmap = np.zeros(1 << 32 - self._shift, bool)
        bitmap[keys >> self._shift] = True
        self._present = np.packbits(bitmap, bitorder="little")

    def _may_hold(self, keys: np.ndarray) -> np.ndarray:
        slots = keys >> self._shift
        return (
            self._present.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1
        ).view(bool)

    @staticmethod
    def _keys(sampled_symbols: Sequence[np.ndarray]) -> np.ndarray:
        keys = np.zeros(sampled_symbols[0].shape, np.uint32)
        for symbols in sampled_symbols:
            keys += symbols
            keys *= _KEY_MULTIPLIER
        return keys.ravel()

    def collisions(
        self, embedding: np.ndarray, period: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield colliding pairs of segment index (by period, then window) and item offset."""
        n_segments = len(embedding) // period - _PERIODS_PER_SEGMENT + 1
        keys = self._keys(
            [embedding[position::period][:n_segments] for position in self._positions]
        )
        probes = np.flatnonzero(self._may_hold(keys))
        bucket_starts = np.searchsorted(self._sorted_keys, keys[probes])
        is_hit = self._sorted_keys.take(bucket_starts, mode="clip") == keys[probes]
        probes = probes[is_hit]
        bucket_starts = bucket_starts[is_hit]
        counts = (
            np.searchsorted(self._sorted_keys, keys[probes], side="right")
            - bucket_starts
        )
        for batch in slices_by_size(counts, _COLLISIONS_PER_BATCH):
            origins = self._origins[concat_ranges(bucket_starts[batch], counts[batch])]
            yield np.repeat(probes[batch], counts[batch]), origins


class _CgkEmbedding:
    """A single CGK embedding and the LSH tables of the embedded items."""

    def __init__(self, items: Ragged, period: int, seed: Sequence[int]):
        rng = np.random.default_rng(seed)
        self._period = period
        self._stretch = _PERIODS_PER_SEGMENT * period
        # For every character, half of a period's bits advance the pointer, so no walk can stall.
        balanced_bits = np.tile(np.arange(period)[:, None] % 2, 256)
        self._coins = rng.permuted(balanced_bits, axis=0)

        self._item_symbols = _to_byte_symbols(items.values)
        origins = np.arange(len(items.values))
        segments, pointers = self._embed(self._item_symbols, origins)
        in_bounds = np.flatnonzero(
            pointers[-1] < np.repeat(items.offsets[1:], items.lengths())
        )
        # Deduplicate segments per item, or runs of one character would cause excessive collisions.
        item_id_bytes = (
            items.rows_at(in_bounds).astype(np.int32)[:, None].view(np.uint8)
        )
        entries = np.ascontiguousarray(
            np.hstack([item_id_bytes, segments[:, in_bounds].T])
        )
        _, first_indices = np.unique(
            entries.view(f"V{entries.shape[1]}"), return_index=True
        )
        origins = in_bounds[first_indices].astype(np.int32)
        strata = np.array_split(
            range(self._stretch), min(self._stretch, _POSITIONS_PER_SAMPLE)
        )
        self._samples = [
            _LshTable(
                [rng.choice(stratum) for stratum in strata],
                segments[:, origins],
                origins,
            )
            for _ in range(_SAMPLES_PER_EMBEDDING)
        ]

    def _embed(
        self, symbols: np.ndarray, starts: np.ndarray, width: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Embed from all ``starts`` at once, covering ``width`` characters plus one segment.

        Returns the embedding, with one row per step, and the pointers, with one row for the start
        of each period and one for the end of the last.
        """
        steps = []
        pointers = [starts]
        periods_left = _PERIODS_PER_SEGMENT
        while periods_left:
            positions = pointers[-1].copy()
            periods_left -= bool((positions >= starts + width).all())
            for advance_bits in self._coins:
                steps.append(symbols.take(positions, mode="clip"))
                positions += advance_bits.take(steps[-1])
            pointers.append(positions)
        return np.array(steps), np.array(pointers)

    def collisions(self, texts: Ragged, width: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield text and item positions whose segments collide and are close in Hamming distance.

        A segment must start within its window and end within its text, so texts are independent.
        """
        n_windows = -(-texts.lengths() // width)
        starts = texts.offsets[:-1].repeat(n_windows) + width * concat_ranges(
            0, n_windows
        )
        text_ends = texts.offsets[1:].repeat(n_windows)
        width = min(width, texts.lengths().max())
        embedding, pointers = self._embed(_to_byte_symbols(texts.values), starts, width)
        steps = np.arange(self._stretch)[:, None]
        for table in self._samples:
            for segment_indices, origins in table.collisions(embedding, self._period):
                periods, windows = np.divmod(segment_indices, len(starts))
                item_segments, _ = self._embed(
                    self._item_symbols, origins.astype(np.int64)
                )
                hamming = (
                    embedding[periods * self._period + steps, windows] != item_segments
                ).sum(axis=0)
                positions = pointers[periods, windows]
                is_candidate = (2 * hamming <= self._stretch) & (
                    positions < starts[windows] + width
                )
                is_candidate &= (
                    pointers[periods + _PERIODS_PER_SEGMENT, windows]
                    < text_ends[windows]
                )
                yield positions[is_candidate], origins[is_candidate]


def _apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """Return a copy of ``text`` with ``n_edits`` random substitutions, deletions or insertions.

    A long item is cropped to one window with a proportional number of edits, which underestimates
    its recall.
    """
    if len(text) > _MAX_WINDOW_WIDTH:
        start = rng.randint(0, len(text) - _MAX_WINDOW_WIDTH)
        n_edits = math.ceil(n_edits * _MAX_WINDOW_WIDTH / len(text))
        text = text[start : start + _MAX_WINDOW_WIDTH]
    characters = list(text)
    for position in rng.sample(range(len(text)), n_edits):
        random_char = rng.choice(text)
        characters[position] = rng.choice(
            [random_char, "", text[position] + random_char]
        )
    return "".join(characters)


class WindowIndex:
    """An LSH index of items that share a ``period_for``, sized to reach the target recall.

    Recall is measured empirically: items receive their full ``max_edits`` at random positions, the
    hardest case, and embeddings are added until ``target_recall`` of the edited copies collide with
    their source. An exact copy collides in every embedding.
    """

    def __init__(
        self,
        items: Sequence[str],
        max_edits: Sequence[int],
        target_recall: float,
        seed: int,
    ):
        self._items = _to_ragged_code_points(items)
        self._width = min(int(np.median(self._items.lengths())), _MAX_WINDOW_WIDTH)
        self._walks: list[_CgkEmbedding] = []

        rng = random.Random(seed)
        source_ids = np.linspace(0, len(items), _RECALL_TRIALS, endpoint=False).astype(
            int
        )
        edited_copies = _to_ragged_code_points(
            [_apply_random_edits(items[n], max_edits[n], rng) for n in source_ids]
        )
        period = period_for(self._items.lengths().min())
        self.recall = 0.0
        while self.recall < target_recall:
            if self.walks == _MAX_EMBEDDINGS:
                raise ValueError(
                    f"Recall stays at {self.recall}; ask for less, or for fewer edits"
                )
            self._walks.append(_CgkEmbedding(self._items, period, [seed, self.walks]))
            missed = np.ones(len(source_ids), bool)
            for item_ids, positions in self._collisions(
                edited_copies, self._walks[-1:]
            ):
                copy_ids = edited_copies.rows_at(positions)
                missed[copy_ids[source_ids[copy_ids] == item_ids]] = False
            source_ids, edited_copies = source_ids[missed], edited_copies.take(
                np.flatnonzero(missed)
            )
            self.recall = 1 - len(source_ids) / _RECALL_TRIALS

    @property
    def walks(self) -> int:
        return len(self._walks)

    def _collisions(
        self, texts: Ragged, embeddings: list[_CgkEmbedding]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for embedding in embeddings:
            for positions, origins in embedding.collisions(texts, self._width):
                yield self._items.rows_at(origins), positions

    def candidates(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct, sorted (item index, text position) pairs that collide."""
        pairs = np.empty(0, np.int64)
        for item_ids, positions in self._collisions(texts, self._walks):
            pairs = np.union1d(pairs, item_ids << 32 | positions)
        return pairs >> 32, pairs & 0xFFFFFFFF
