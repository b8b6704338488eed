"""Exact Hamming-distance self-join of 64-bit fingerprints using a Gray-order hierarchical index.

Fingerprints that are adjacent in Gray order share most of their leading bits. Each node of a tree
built over the sorted list stores the bits common to all its descendants as a mask and a pattern.
If two nodes' patterns already differ in too many bits, that pair of subtrees is pruned (Tang et
al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce",
2015).

Spark sorts the list and splits it into pages of bounded size. Pages act as the upper nodes and are
pruned by joining their headers; the trees within each pair of pages are traversed in NumPy.

With a single sort order, each page would have to be compared with hundreds of others. The index is
therefore built ``max_distance + 1`` times, each rotated to start with a different block of bits.
Two fingerprints within ``max_distance`` match on at least one block and are found by that rotation,
so every rotation can prune a node pair as soon as it differs in the leading block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from gangway.llm.components import merge_labels
from gangway.llm.workers import map_batches
from gangway.runtime import materialize
from gangway.settings import IntSetting

# Maximum number of fingerprints per page. Each comparison holds up to two pages in memory.
PAGE_SIZE = IntSetting("spark.gangway.llm.pageFingerprints", 65_536)

_BITS = 64
_NODE_PAIRS_PER_BATCH = 1 << 16
_PAGE_SCHEMA = (
    "page bigint, rotation bigint, first bigint, last bigint, mask bigint, pattern bigint, "
    "codes binary"
)


class GrayIndex:
    """A binary tree over Gray-ordered codes. Level 0 holds the codes, the last level the root."""

    def __init__(self, codes: np.ndarray):
        self._levels = [(np.full(len(codes), ~np.uint64(0)), codes)]
        while len(self._levels[-1][0]) > 1:
            masks, patterns = self._levels[-1]
            left = np.arange(0, len(masks), 2)
            right = np.minimum(left + 1, len(masks) - 1)
            parent_masks = (
                masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
            )
            self._levels.append((parent_masks, patterns[left] & parent_masks))

    def level(self, height: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the masks and patterns at ``height``, clamped to the root level."""
        return self._levels[min(height, len(self._levels) - 1)]

    def close_pairs(
        self, other: "GrayIndex", max_distance: int, prefix_bits: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions in both indexes of code pairs within ``max_distance`` bits.

        The first ``prefix_bits`` bits must match exactly. A self-join yields each pair once.
        """
        max_xor = np.uint64(2 ** (_BITS - prefix_bits) - 1)
        root = np.zeros(1, np.int64)
        stack = [(max(len(self._levels), len(other._levels)) - 1, root, root)]
        while stack:
            level, left, right = stack.pop()
            (masks, patterns), (other_masks, other_patterns) = self.level(
                level
            ), other.level(level)
            diff_bits = (patterns[left] ^ other_patterns[right]) & masks[left]
            diff_bits &= other_masks[right]
            is_close = np.bitwise_count(diff_bits) <= max_distance
            is_close &= diff_bits <= max_xor
            if level == 0:
                yield left[is_close], right[is_close]
                continue
            left = (2 * left[is_close, None] + [0, 0, 1, 1]).ravel()
            right = (2 * right[is_close, None] + [0, 1, 0, 1]).ravel()
            is_valid = left < len(self.level(level - 1)[0])
            is_valid &= right < len(other.level(level - 1)[0])
            if other is self:
                is_valid &= left < right if level == 1 else left <= right
            left, right = left[is_valid], right[is_valid]
            for start in range(0, len(left), _NODE_PAIRS_PER_BATCH):
                batch = slice(start, start + _NODE_PAIRS_PER_BATCH)
                stack.append((level - 1, left[batch], right[batch]))


def _rotate_left(code: Column, bits: int) -> Column:
    return shiftleft(code, bits).bitwiseOR(
        shiftrightunsigned(code, (_BITS - bits) % _BITS)
    )


def with_gray_rank(df: DataFrame, code_col: str) -> DataFrame:
    """Add a ``gray_rank`` column with each code's position in the Gray code sequence."""
    rank = col("gray_rank")
    df = df.withColumn("gray_rank", col(code_col))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "gray_rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift))
        )
    return df


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Split a sorted partition into single-rotation pages of at most ``page_size`` codes."""
    runs = (
        (rotation, batch["code"].to_numpy()[batch["rotation"].to_numpy() == rotation])
        for batch in batches
        for rotation in batch["rotation"].unique().to_pylist()
    )
    for rotation, group in groupby(runs, itemgetter(0)):
        buffer = np.empty(0, np.int64)
        for _, codes in group:
            buffer = np.concatenate([buffer, codes])
            while len(buffer) > page_size:
                yield rotation, buffer[:page_size]
                buffer = buffer[page_size:]
        yield rotation, buffer


@dataclass(frozen=True)
class _HammingSearch:
    max_distance: int
    page_size: int

    @property
    def block_bits(self) -> int:
        return _BITS // (self.max_distance + 1)

    def pages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_page_id = TaskContext.get().partitionId() << 32
        for page_id, (rotation, codes) in enumerate(
            _split_into_pages(batches, self.page_size), first_page_id
        ):
            mask = ~np.bitwise_or.reduce(codes ^ codes[0])
            header = {
                "page": page_id,
                "rotation": rotation,
                "first": codes[0],
                "last": codes[-1],
            }
            common_bits = {"mask": mask, "pattern": codes[0] & mask}
            yield pa.RecordBatch.from_pylist(
                [{**header, **common_bits, "codes": codes.tobytes()}]
            )

    def page_pairs(self, pages_df: DataFrame) -> DataFrame:
        """Return candidate pairs of distinct pages that may contain codes within ``max_distance``.

        Candidates must share a leading block. Pages are sorted, so only the leading blocks of their
        first and last codes are needed as join keys.
        """
        prefixes = (
            shiftrightunsigned(bound, _BITS - self.block_bits)
            for bound in ("first", "last")
        )
        block = explode(array_distinct(array(*prefixes))).alias("block")
        headers = pages_df.select("rotation", block, "page", "mask", "pattern")
        other_headers = headers.toDF(
            "rotation", "block", "other_page", "other_mask", "other_pattern"
        )
        min_distance = expr("bit_count((pattern ^ other_pattern) & mask & other_mask)")
        return (
            headers.join(other_headers, ["rotation", "block"])
            .where(
                (col("page") < col("other_page")) & (min_distance <= self.max_distance)
            )
            .select("page", "other_page")
        )

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for comparison in batch.to_pylist():
                yield self._spanning_links(**comparison)

    def _spanning_links(
        self, rotation: int, codes: bytes, other_codes: bytes | None
    ) -> pa.RecordBatch:
        """Compare a page with another or itself, linking codes to their component's first code."""
        nodes = np.frombuffer(codes + (other_codes or b""), np.uint64)
        index = other_index = GrayIndex(np.frombuffer(codes, np.uint64))
        other_offset = 0
        if other_codes:
            other_offset = len(codes) // nodes.itemsize
            other_index = GrayIndex(nodes[other_offset:])
        labels = np.arange(len(nodes))
        for left, right in index.close_pairs(
            other_index, self.max_distance, self.block_bits
        ):
            labels = merge_labels(labels, left, right + other_offset)
        non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
        fingerprints = (nodes >> rotation | nodes << (_BITS - rotation) % _BITS).view(
            np.int64
        )
        return pa.record_batch(
            {"left": fingerprints[non_roots], "right": fingerprints[labels[non_roots]]}
        )


def spanning_edges(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``left``, ``right``) between distinct values of the ``fingerprint`` column.

    The edges form the same connected components as the set of all pairs within ``max_distance``
    bits, but each page comparison emits at most one edge per fingerprint, even for dense clusters.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"The distance must be from 0 to {_BITS - 1} bits")
    search = _HammingSearch(max_distance, PAGE_SIZE.value(fingerprints_df.sparkSession))
    rotations = (
        struct(lit(bits), _rotate_left(col("fingerprint"), bits))
        for bits in range(0, (max_distance + 1) * search.block_bits, search.block_bits)
    )
    codes_df = fingerprints_df.select(
        inline(array(*rotations)).alias("rotation", "code")
    )
    sorted_df = (
        with_gray_rank(codes_df, "code")
        .repartitionByRange("rotation", "gray_rank")
        .sortWithinPartitions("rotation", "gray_rank")
    )
    pages_df = materialize(
        map_batches(sorted_df.select("rotation", "code"), search.pages, _PAGE_SCHEMA)
    )
    page_codes = pages_df.select("page", "rotation", "codes")
    other_page_codes = pages_df.select("page", "codes").toDF(
        "other_page", "other_codes"
    )
    pairs_df = (
        search.page_pairs(pages_df)
        .join(page_codes, "page")
        .join(other_page_codes, "other_page")
    )
    comparisons_df = page_codes.unionByName(pairs_df, allowMissingColumns=True)
    return map_batches(
        comparisons_df.select("rotation", "codes", "other_codes"),
        search.links,
        "left bigint, right bigint",
    )
