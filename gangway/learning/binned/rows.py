"""Training rows cached as blocks of bin indices, and the Spark aggregations over them."""

import math
import operator
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, raise_error, when, xxhash64

from gangway.learning import KEY, LABEL
from gangway.learning.binned.kernels import (
    Block,
    BinEdges,
    Margins,
    HistogramRequest,
    Tree,
    to_feature_matrix,
    bin_batch,
    prune_and_update_block,
    bundle_block,
    merge_chunks,
    compute_packed_histograms,
    progress,
    freeze_worker_gc,
    unpack_histogram,
    select_binning,
)
from gangway.learning.training_set import FEATURE_VALUES, TrainingSet

# Sample size for computing bin edges. As in MLlib, the bin count squared is used if it is larger.
_EDGE_SAMPLE_ROWS = 10_000
_HASH_RANGE = 1 << 52
_NUM_HASHED_VALUES = 3

# Re-evaluating a few trees on every pass is cheaper than caching all rows after each tree.
_TREES_PER_CACHE = 4
_CACHES_PER_CHECKPOINT = 24

# Above this many tasks, partial sums are combined on the executors with treeReduce.
_SUMS_PER_TASK = 24


def _bin_edges(sample: np.ndarray, bins: int) -> np.ndarray:
    """Compute equal-frequency bin edges. A frequent value takes up only one bin."""
    values, counts = np.unique(np.nan_to_num(sample), return_counts=True)
    edges = values[:-1] / 2 + values[1:] / 2
    if len(values) <= bins:
        return edges
    cum_counts = np.minimum(counts, len(sample) / bins).cumsum()
    indices = np.searchsorted(cum_counts, np.arange(1, bins) * cum_counts[-1] / bins)
    return edges[np.unique(indices.clip(max=len(edges) - 1))]


def _row_hash(training: TrainingSet) -> Column:
    """Hash each row for sampling, including a few feature values to distinguish duplicate keys."""
    indices = range(min(_NUM_HASHED_VALUES, len(training.features)))
    return xxhash64(KEY, *(col(FEATURE_VALUES)[i] for i in indices))


def _sampled_edges(training: TrainingSet, bin_counts: Iterable[int]) -> BinEdges:
    draw = pmod(_row_hash(training), lit(_HASH_RANGE)) / _HASH_RANGE
    fractions = {
        bins: max(_EDGE_SAMPLE_ROWS, bins**2) / training.size for bins in bin_counts
    }
    sampled_df = training.rows.where(draw < max(fractions.values()))
    sample = sampled_df.select(FEATURE_VALUES, draw.alias("draw")).toArrow()
    matrix = to_feature_matrix(
        sample[FEATURE_VALUES].combine_chunks(), len(training.features)
    )
    draws = sample["draw"].to_numpy()
    return {
        bins: [_bin_edges(column[draws < fraction], bins) for column in matrix]
        for bins, fraction in fractions.items()
    }


class BinnedRows:
    """A binned training set that tracks each row's margin for every active booster.

    The rows are read once and binned for each distinct bin count in ``bins`` (one entry per fit).
    """

    def __init__(self, training: TrainingSet, is_train: Column, *bins: int):
        self.edges = edges = _sampled_edges(training.where(is_train), bins)
        num_features = len(training.features)

        def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                bin_batch(batch, edges, num_features) for batch in batches if len(batch)
            )

        def build_blocks(
            rows: Iterable[tuple[bytes]],
        ) -> Iterator[tuple[Block, Margins]]:
            blocks = merge_chunks(chunk for (chunk,) in rows)
            return ((bundle_block(block, set(bins)), {}) for block in blocks)

        chunks_df = training.rows.select(
            col(FEATURE_VALUES).alias("values"),
            when(col(LABEL).isin(0, 1), col(LABEL).cast("tinyint"))
            .otherwise(raise_error("Labels must be 0 or 1"))
            .alias("label"),
            F.hash(_row_hash(training)).alias("hash"),
            is_train.eqNullSafe(True).alias("trains"),
        ).mapInArrow(bin_batches, "chunk binary")
        self._bins, self._caches = bins, 0
        self._cached: list[RDD] = []
        self._new_trees: dict[int, list[Tree]] = {}
        self._cache(
            chunks_df.repartition(training.block_tasks).rdd.mapPartitions(build_blocks)
        )

    def add_tree(self, fit_id: int, tree: Tree) -> None:
        """Queue a tree whose predictions will be added to a booster's margins."""
        self._new_trees.setdefault(fit_id, []).append(tree)

    def sums(
        self,
        booster_ids: Collection[int],
        monitored_ids: Sequence[int],
        requests: Sequence[HistogramRequest],
    ) -> list[np.ndarray]:
        """Compute each monitored booster's ``progress``, then the histograms, in one pass."""
        bins = {
            fit_id: self._bins[fit_id]
            for fit_id in (*booster_ids, *(req.fit for req in requests))
        }
        if sum(map(len, self._new_trees.values())) >= _TREES_PER_CACHE:
            trees_to_apply, self._new_trees = self._trees_of(booster_ids), {}
            self._cache(
                self._cached[-1].map(
                    lambda pair: prune_and_update_block(*pair, trees_to_apply, bins)
                )
            )
        trees = self._trees_of(booster_ids)
        widths = {
            num_bins: [len(cuts) + 1 for cuts in edges]
            for num_bins, edges in self.edges.items()
        }

        def aggregate_block(pair: tuple[Block, Margins]) -> list[np.ndarray]:
            freeze_worker_gc()
            block, margins = pair
            _, updated_margins = prune_and_update_block(
                block,
                margins,
                {fit_id: trees[fit_id] for fit_id in monitored_ids},
                bins,
            )
            sums = [
                progress(block, updated_margins[fit_id]) for fit_id in monitored_ids
            ]
            margins = margins | updated_margins
            pending_trees = {
                fit_id: new_trees
                for fit_id, new_trees in trees.items()
                if fit_id not in updated_margins
            }
            for num_bins, group in groupby(requests, lambda request: bins[request.fit]):
                binned_block = select_binning(block, num_bins)
                sums += compute_packed_histograms(
                    binned_block,
                    margins,
                    pending_trees,
                    list(group),
                    widths[num_bins],
                    num_bins,
                )
            return sums

        def merge_sums(
            left: list[np.ndarray], right: list[np.ndarray]
        ) -> list[np.ndarray]:
            return list(map(operator.add, left, right))

        partial_sums = self._cached[-1].map(aggregate_block)
        depth = math.ceil(math.log(partial_sums.getNumPartitions(), _SUMS_PER_TASK))
        totals = (
            partial_sums.treeReduce(merge_sums, depth)
            if depth > 1
            else partial_sums.reduce(merge_sums)
        )
        self.release(keep=1)
        for i, request in enumerate(requests, start=len(monitored_ids)):
            totals[i] = unpack_histogram(
                totals[i], widths[bins[request.fit]], bins[request.fit]
            )
        return totals

    def release(self, keep: int = 0) -> None:
        """Unpersist the cached blocks, except for the latest ``keep`` versions."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _trees_of(self, booster_ids: Collection[int]) -> dict[int, list[Tree]]:
        return {fit_id: list(self._new_trees.get(fit_id, ())) for fit_id in booster_ids}

    def _cache(self, blocks: RDD) -> None:
        # The blocks are already bytes. A serialized storage level would decompress them every pass.
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self._caches += 1
        if self._caches % _CACHES_PER_CHECKPOINT == 0:
            blocks.checkpoint()
