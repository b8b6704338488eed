"""Exact top-k search by integer inner product, using Fagin's threshold algorithm.

Candidates and queries are hash-partitioned into blocks of bounded size, and each query block is
paired with each candidate block. For each pair, the candidates are sorted once per dimension, and
each query scans those lists only until no unseen candidate can enter its top k (Fagin, Lotem and
Naor, "Optimal Aggregation Algorithms for Middleware", 2001). A window function then merges each
query's per-block top k results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from gangway.llm.ragged import Ragged
from gangway.llm.workers import prepare_workers
from gangway.runtime import (
    materialize_with_metrics,
    run_concurrently,
    choose_task_count,
)
from gangway.settings import IntSetting

# Approximate maximum number of vector components per candidate or query block.
BLOCK_VALUES = IntSetting("spark.gangway.llm.blockValues", 1 << 21)

_LONG = np.iinfo(np.int64)
_SCORES_PER_BATCH = 1 << 22


def quantize_vector(vector: str, scale: float) -> Column:
    """Map each component x to ``floor(scale * x)``, or to null if x is null or not finite."""
    return transform(
        col(vector).cast("array<double>"),
        lambda x: when(F.abs(x) < math.inf, floor(x * scale)),
    )


@dataclass(frozen=True)
class TopKResult:
    """A query's top candidates in rank order, and the number of candidates scored to find them."""

    ids: np.ndarray
    scores: np.ndarray
    scored: int


def _clamp_to_int64(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = scores.clip(_LONG.min, _LONG.max)
    return scores.astype(np.int64)


class _TopKBuffer:
    """The running top k for a batch of queries, as (query index, candidate id, score) entries."""

    def __init__(self, n_queries: int, k: int):
        self._k = k
        self._entries = np.empty((3, 0), np.int64)
        self.kth_scores = np.full(n_queries, _LONG.min)

    def admit(self, entries: np.ndarray) -> None:
        query_indices, ids, scores = entries = np.hstack([self._entries, entries])
        query_indices, _, scores = entries = entries[
            :, np.lexsort((ids, ~scores, query_indices))
        ]
        ranks = np.arange(1, len(query_indices) + 1) - np.searchsorted(
            query_indices, query_indices
        )
        self.kth_scores[query_indices[ranks == self._k]] = scores[ranks == self._k]
        self._entries = entries[:, ranks <= self._k]

    def per_query(self) -> list[np.ndarray]:
        split_points = np.searchsorted(
            self._entries[0], np.arange(1, len(self.kth_scores))
        )
        return np.hsplit(self._entries, split_points)


class SortedLists:
    """An index over one block of candidates, with one list per dimension sorted by value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._ascending = np.argsort(np.ascontiguousarray(vectors.T), axis=1)
        self._largest = np.abs(vectors.astype(float)).max(axis=0)

    def _exact_type(self, queries: np.ndarray) -> type:
        """Return the fastest dtype that represents every partial sum for these queries exactly."""
        score_bound = (np.abs(queries.astype(float)) @ self._largest).max()
        return (
            float
            if score_bound < 2**52
            else np.int64 if score_bound < 2**62 else object
        )

    def _met(self, descending: np.ndarray, start: int, depth: int) -> np.ndarray:
        """Return a mask of the candidates at ``start:depth`` in any query's scan direction."""
        visited = np.zeros(len(self._ids), bool)
        visited[self._ascending[:, ::-1][descending.any(axis=0), start:depth]] = True
        visited[self._ascending[~descending.all(axis=0), start:depth]] = True
        return visited

    def _thresholds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's score upper bound for candidates beyond ``depth`` in every list."""
        dimensions = np.arange(queries.shape[1])
        highs, lows = self._vectors[
            self._ascending[:, [-depth, depth - 1]].T, dimensions
        ]
        last_read = np.where(queries > 0, highs, lows).astype(queries.dtype)
        return _clamp_to_int64((queries * last_read).sum(axis=1))

    def _search_together(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None
    ) -> Iterator[TopKResult]:
        queries = queries.astype(self._exact_type(queries))
        top_k = _TopKBuffer(len(queries), k)
        active = np.arange(len(queries))
        unseen = np.ones(len(self._ids), bool)
        n_scored = np.zeros(len(queries), np.int64)
        depth = 0
        while len(active) and unseen.any():
            start = depth
            depth = min(len(unseen), depth + 1 + depth // 2)
            active_queries = queries[active]
            new_indices = np.flatnonzero(
                self._met(active_queries > 0, start, depth) & unseen
            )
            unseen[new_indices] = False
            n_scored[active] += len(new_indices)

            scores = _clamp_to_int64(
                active_queries @ self._vectors[new_indices].astype(queries.dtype).T
            )
            eligible_indices = np.flatnonzero(scores >= top_k.kth_scores[active, None])
            rows, columns = np.unravel_index(eligible_indices, scores.shape)
            entries = np.stack(
                [active[rows], self._ids[new_indices[columns]], scores[rows, columns]]
            )
            if excluded_ids is not None:
                entries = entries[:, entries[1] != excluded_ids[entries[0]]]
            top_k.admit(entries)
            # Use >= because an unseen candidate tied with the k-th score could have a smaller id.
            active = active[
                self._thresholds(active_queries, depth) >= top_k.kth_scores[active]
            ]
        for (_, ids, scores), count in zip(top_k.per_query(), n_scored):
            yield TopKResult(ids, scores, count)

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None = None
    ) -> Iterator[TopKResult]:
        """Yield the top ``k`` candidates for each query in order, skipping its excluded id.

        Queries scan the lists in batches with a growing step size, so one matrix product scores
        all new candidates at each step. Each query stops as soon as its own threshold allows.
        """
        batch_size = max(1, _SCORES_PER_BATCH // len(self._ids))
        for start in range(0, len(queries), batch_size):
            batch_slice = slice(start, start + batch_size)
            batch_excluded_ids = (
                None if excluded_ids is None else excluded_ids[batch_slice]
            )
            yield from self._search_together(
                queries[batch_slice], k, batch_excluded_ids
            )


def _block_to_matrix(block: pa.Table, width: int) -> np.ndarray:
    vectors = Ragged.of_lists(block["vector"].combine_chunks())
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.lengths()[:, None]] = vectors.values
    return matrix


def _prepare_vectors(
    df: DataFrame, key: str, vector: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize one null-free vector per id, collecting the row count and maximum length."""
    vectors_df = df.select(
        col(key).cast("bigint").alias("id"), col(vector).alias("vector")
    )
    valid_df = vectors_df.where(
        isnotnull("id") & forall("vector", lambda x: x.isNotNull())
    )
    return materialize_with_metrics(
        valid_df.groupBy("id").agg(F.max("vector").alias("vector")),
        rows=F.count("*"),
        width=coalesce(F.max(size("vector")), lit(0)),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    skip_own_id: bool = True,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``key`` and an integer array column (see ``quantize_vector``). Ranks
    start at 1, and ties go to the smaller id. If there are fewer than ``k`` candidates, all are
    returned. Rows with a null id, vector or component are dropped. Rows are deduplicated by id,
    keeping the greatest vector. Short vectors are zero-padded, and scores are clamped to int64.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    prepare_workers(spark)
    (query_df, query_metrics), (candidate_df, candidate_metrics) = run_concurrently(
        spark,
        [
            lambda: _prepare_vectors(queries, key, vector),
            lambda: _prepare_vectors(candidates, key, vector),
        ],
    )
    width = max(1, query_metrics["width"], candidate_metrics["width"])
    block_rows = math.ceil(BLOCK_VALUES.value(spark) / width)
    block_counts = {
        "query_block": max(1, math.ceil(query_metrics["rows"] / block_rows)),
        "candidate_block": choose_task_count(
            spark, candidate_metrics["rows"], math.ceil(block_rows / 8), block_rows
        ),
    }
    # Block pairs are small but compute-heavy, so don't let Spark coalesce partitions by size.
    n_tasks = min(
        math.prod(block_counts.values()), 16 * spark.sparkContext.defaultParallelism
    )
    pair_id = col("query_block").cast("long") * block_counts["candidate_block"] + col(
        "candidate_block"
    )

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        return (
            df.withColumn(
                block_col,
                pmod(xxhash64("id"), lit(block_counts[block_col])).cast("int"),
            )
            .withColumn(
                other_block_col,
                explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))),
            )
            .withColumn("task", (pair_id % n_tasks).cast("int"))
            .repartitionById(n_tasks, "task")
            .groupBy("task", *block_counts)
        )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(query_block) and len(candidate_block):
            index = SortedLists(
                candidate_block["id"].to_numpy(),
                _block_to_matrix(candidate_block, width),
            )
            query_ids = query_block["id"].to_numpy()
            query_results = index.search(
                _block_to_matrix(query_block, width),
                k,
                query_ids if skip_own_id else None,
            )
            for query_id, result in zip(query_ids, query_results):
                results.append(
                    [np.full_like(result.ids, query_id), result.ids, result.scores]
                )
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    block_results_df = (
        group_by_block_pair(query_df, "query_block", "candidate_block")
        .cogroup(group_by_block_pair(candidate_df, "candidate_block", "query_block"))
        .applyInArrow(search_block_pair, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = block_results_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked_df.where(col("rank") <= k)
