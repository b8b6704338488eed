"""Detect documents that contain a benchmark item, verbatim or within a few edits.

Candidates are generated by ``cgk`` and verified by exact edit distance, so there are no false
positives. The benchmark is broadcast in blocks of bounded size, with one pass over the documents
per block. Document text is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline_outer,
    isnotnull,
    length,
    sort_array,
    struct,
)

from gangway.llm.cgk import MIN_ITEM_LENGTH, WindowIndex, period_for
from gangway.llm.characters import normalize_texts, from_code_points
from gangway.llm.edit_distance import substring_distance, lower_bound_exceeds
from gangway.llm.ragged import Ragged
from gangway.llm.row_keys import ROW_KEY, join_decisions, with_row_key
from gangway.llm.workers import sliced_udf, sanitize_text
from gangway.operators.lookup import Lookup
from gangway.runtime import materialize
from gangway.settings import IntSetting

# Approximate maximum number of benchmark characters per pass. Each worker's index uses about
# 45 bytes per character per CGK walk, so increase this for executors with more memory.
BLOCK_CHARACTERS = IntSetting("spark.gangway.llm.benchmarkCharacters", 700_000)

_MATCHES_SCHEMA = "array<struct<item_id: bigint, edit_distance: bigint>>"
_ARROW_MATCHES = pa.list_(
    pa.struct([("item_id", pa.int64()), ("edit_distance", pa.int64())])
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and target recall for benchmark leak detection.

    Texts are normalized to lowercase words, so case, punctuation and layout do not count as edits.
    An item has leaked if its edit distance to a substring of a document is at most
    ``max_edit_share`` times the item's length. Verbatim copies are always found, and recall is at
    least ``target_recall`` for copies at the maximum distance. Items shorter than
    ``min_item_characters``, such as "Yes.", are ignored because they often match by chance.
    """

    max_edit_share: float = 0.15
    target_recall: float = 0.98
    min_item_characters: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_share < 0.5 and 0 < self.target_recall <= 1):
            raise ValueError(
                "The edit share must be in [0, 0.5), and the recall in (0, 1]"
            )
        if self.min_item_characters < MIN_ITEM_LENGTH:
            raise ValueError(f"Items need at least {MIN_ITEM_LENGTH} characters")

    def allowed_edits(self, item: str) -> int:
        return int(self.max_edit_share * len(item))


class _LengthBucket:
    """Benchmark items of similar length and their search index."""

    def __init__(self, items: dict[str, list[int | None]], config: LeakSearchConfig):
        self._texts = list(items)
        self._ids = list(items.values())
        self._edits = list(map(config.allowed_edits, items))
        self._reach = np.array(list(map(len, items))) + self._edits
        self.index = WindowIndex(
            self._texts, self._edits, config.target_recall, config.seed
        )

    def _windows(self, texts: Ragged) -> Iterator[list[int]]:
        """Yield the span a match could cover around each hash collision, merging overlaps."""
        items, positions = self.index.candidates(texts)
        rows = texts.rows_at(positions)
        starts = np.maximum(positions - self._reach[items], texts.offsets[rows])
        ends = np.minimum(positions + self._reach[items], texts.offsets[rows + 1])
        is_start = np.ones(len(items), bool)
        is_start[1:] = (items[1:] != items[:-1]) | (starts[1:] >= ends[:-1])
        windows = [
            items[is_start],
            rows[is_start],
            starts[is_start],
            ends[np.roll(is_start, -1)],
        ]
        yield from np.transpose(windows).tolist()

    def matches(self, texts: Ragged) -> Iterator[tuple[int, int | None, int]]:
        """Yield the row index, item ID and edit distance of each verified match."""
        for item_idx, row, start, end in self._windows(texts):
            window = from_code_points(texts.values[start:end])
            # Reject cheaply first: most collisions share only a common phrase with the item.
            if lower_bound_exceeds(
                self._texts[item_idx], window, self._edits[item_idx]
            ):
                continue
            distance = substring_distance(self._texts[item_idx], window)
            if distance <= self._edits[item_idx]:
                yield from ((row, item_id, distance) for item_id in self._ids[item_idx])


@dataclass(frozen=True)
class BenchmarkBlock:
    """A batch of items. The index is much larger than the items, so each worker builds its own."""

    items: list[tuple[int | None, str]]
    search: LeakSearchConfig

    @cached_property
    def size_classes(self) -> list[_LengthBucket]:
        normalized = normalize_texts(
            pa.array([text for _, text in self.items], pa.string())
        )
        by_period: defaultdict[int, dict[str, list[int | None]]] = defaultdict(dict)
        for row, (item_id, _) in enumerate(self.items):
            text = from_code_points(normalized.row(row)).rstrip(" ")
            if len(text) >= self.search.min_item_characters:
                by_period[period_for(len(text))].setdefault(text, []).append(item_id)
        return [_LengthBucket(items, self.search) for items in by_period.values()]

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark items found in each text, with their edit distances."""
        normalized = normalize_texts(texts)
        row_matches = [set() for _ in range(len(texts))]
        for bucket in self.size_classes:
            for row, *match in bucket.matches(normalized):
                row_matches[row].add(tuple(match))
        return pa.array(map(list, row_matches), _ARROW_MATCHES, size=len(row_matches))


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[BenchmarkBlock]:
    """Stream the benchmark one block at a time in deterministic order, yielding at least one."""
    max_chars = BLOCK_CHARACTERS.value(benchmark.sparkSession)
    items_df = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    items, num_chars = [], 0
    for item_id, text in items_df.orderBy(
        length("text"), "text", "item_id"
    ).toLocalIterator():
        if num_chars >= max_chars:
            yield BenchmarkBlock(items, config)
            items, num_chars = [], 0
        items.append((item_id, text))
        num_chars += len(text) + 1
    yield BenchmarkBlock(items, config)


def _find_leaks(
    keyed_df: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return ``ROW_KEY``, ``item_id`` and ``edit_distance`` for every verified window."""
    spark = keyed_df.sparkSession

    def scan_for_block(block: BenchmarkBlock) -> DataFrame:
        broadcast_block = spark.sparkContext.broadcast(block)
        match_udf = sliced_udf(
            spark, lambda texts: broadcast_block.value.matches(texts), _MATCHES_SCHEMA
        )
        matches_df = keyed_df.select(
            *ROW_KEY, inline_outer(match_udf(sanitize_text("text")))
        )
        materialized_df = materialize(matches_df.where(isnotnull("edit_distance")))
        broadcast_block.unpersist()
        return materialized_df

    return reduce(
        DataFrame.unionByName,
        map(scan_for_block, _iter_benchmark_blocks(benchmark, config)),
    )


def with_leaked_items(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``leaks`` and ``contaminated`` columns for the benchmark items found in each document.

    ``benchmark`` must have an integer ``item_id`` column and a ``text`` column. ``leaks`` lists
    each matched ``item_id`` with its minimum ``edit_distance``, sorted by item, and
    ``contaminated`` is true if there are any matches. Null or empty texts are never contaminated,
    nor is any text if the benchmark is empty. Null and empty items match nothing, a null
    ``item_id`` is reported as null, and duplicate items are reported once. Each row is evaluated
    on its own text, regardless of its ID.
    """
    keyed_df = with_row_key(documents, doc_id, text)
    leaks_df = (
        _find_leaks(keyed_df, benchmark, config)
        .groupBy(*ROW_KEY, "item_id")
        .agg(F.min("edit_distance").alias("edit_distance"))
        .groupBy(*ROW_KEY)
        .agg(
            sort_array(collect_list(struct("item_id", "edit_distance"))).alias("leaks")
        )
    )
    annotated_row = (
        col("row")
        .withField("contaminated", isnotnull("leaks"))
        .withField("leaks", coalesce("leaks", array()))
    )
    joined_df = join_decisions(keyed_df, Lookup(leaks_df, ROW_KEY), "left")
    return joined_df.select(annotated_row.alias("row")).select("row.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows that ``with_leaked_items`` would flag, leaving the columns unchanged."""
    keyed_df = with_row_key(documents, doc_id, text)
    contaminated_keys = Lookup(
        _find_leaks(keyed_df, benchmark, config).select(*ROW_KEY).distinct(), ROW_KEY
    )
    return join_decisions(keyed_df, contaminated_keys, "left_anti").select("row.*")
