"""Ragged arrays stored as flat NumPy values and offsets, in Arrow's list and string layout."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets_from_lengths(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    offsets = offsets_from_lengths(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.diff(np.flatnonzero(is_boundary))


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices of at most ``target_size``, excluding each last row."""
    slice_ids = offsets_from_lengths(sizes)[:-1] // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


@dataclass(frozen=True)
class Ragged:
    """A ragged array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Wrap the bytes of an Arrow string or binary array (zero-copy). Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array, null_value: int = 0) -> "Ragged":
        """Build from a numeric Arrow list array. Null lists become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().fill_null(null_value).to_numpy(),
            offsets_from_lengths(lengths),
        )

    @classmethod
    def of_buffers(cls, buffers: Sequence[bytes], dtype: type = np.uint8) -> "Ragged":
        """Build one row from each buffer of ``dtype`` values."""
        sizes = np.fromiter(map(len, buffers), np.int64, len(buffers))
        values = np.frombuffer(b"".join(buffers), dtype)
        return cls(values, offsets_from_lengths(sizes // values.itemsize))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of every value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row indices of the values at ``positions``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def first_positions(self) -> np.ndarray:
        """Return the start offsets of the non-empty rows."""
        return self.offsets[:-1][self.lengths() > 0]

    def sums(self) -> np.ndarray:
        sums = np.zeros(len(self), self.values.dtype)
        sums[self.lengths() > 0] = np.add.reduceat(self.values, self.first_positions())
        return sums

    def take(self, indices: np.ndarray) -> "Ragged":
        lists = pa.LargeListArray.from_arrays(self.offsets, self.values).take(indices)
        return Ragged(lists.values.to_numpy(), lists.offsets.to_numpy())

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate groups of consecutive rows. ``group_offsets`` contains row indices."""
        return Ragged(self.values, self.offsets[group_offsets])

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct rows as a binary array, and each row's index into that array."""
        encoded = self.to_binary().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return each row's raw bytes as an Arrow binary array."""
        arrays = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        buffers = [None, *map(pa.py_buffer, arrays)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
