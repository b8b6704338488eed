"""NumPy kernels that operate on one block of rows. All matrices have shape (features, rows)."""

import gc
import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from gangway.learning.training_set import MISSING_FEATURE

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOREST = "forest"
GRADIENT = "gradient"
NEWTON = "newton"

# Lower bound on p(1 - p), so that one confidently misclassified row cannot dominate its leaf.
MIN_HESSIAN = 1e-3

# Each tree has a fixed call overhead per node and block; it takes this many rows to amortize it.
_BLOCK_ROWS = 400_000
_BLOCK_BYTES = 16 * 1024 * 1024
_UNBUNDLED_BLOCK_BYTES = 2 * _BLOCK_BYTES
_BITMAP_LEVELS = 8
_MAX_CACHED_BITMAPS = 256

# Features share a joint histogram only while it stays dense and fits in the CPU cache.
_ROWS_PER_CELL = 8
_MAX_JOINT_CELLS = 1 << 13

# Sample size sufficient to detect that two columns have too many distinct pairs to be bundled.
_PROBE_ROWS = 4096

_MAX_GC_TRACKED_OBJECTS = 20_000

# Multiples of this step sum exactly in floating point, so sums are independent of partitioning.
_QUANTIZATION_STEP = 2.0**-24

# Probabilities that a Poisson bootstrap samples a row more than 0, 1, 2, ... times.
_POISSON_TAIL_PROBABILITIES = 1 - np.cumsum(
    [math.exp(-1) / math.factorial(k) for k in range(10)]
)

# Per-row arrays: bin ``codes``, ``label``, ``hash`` and the ``trains`` (training row) mask.
Block = dict[str, np.ndarray]
Margins = dict[int, np.ndarray]

# For each bundled feature: its column index, and a lookup table from column value to bin.
BundleEncoding = tuple[np.ndarray, np.ndarray]

# Per-feature bin edges, keyed by number of bins.
BinEdges = Mapping[int, Sequence[np.ndarray]]


class Tree(NamedTuple):
    """A tree as per-node arrays. Values above ``cut`` go right, and a leaf is its own child."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray


# For each booster, the completed trees not yet applied to its stored margins.
NewTrees = Mapping[int, Sequence[Tree]]


class HistogramRequest(NamedTuple):
    """The histograms required by an in-progress tree: one per leaf with a non-negative slot."""

    fit: int
    tree: Tree
    slots: np.ndarray
    method: str
    multiplier: int
    row_share: float
    bootstrap: bool
    positive_weight: float


def freeze_worker_gc() -> None:
    """Exclude a Python worker's loaded modules from the garbage collection after every task.

    Scanning them takes as long as a short pass over the data. Once they are frozen, few tracked
    objects remain, and garbage from later tasks is collected as usual.
    """
    if len(gc.get_objects()) > _MAX_GC_TRACKED_OBJECTS:
        gc.freeze()


def to_feature_matrix(values: pa.ListArray, num_features: int) -> np.ndarray:
    matrix = (
        values.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(values), num_features)
        .T.copy()
    )
    matrix[np.isnan(matrix)] = MISSING_FEATURE
    return matrix


def bin_batch(
    batch: pa.RecordBatch, edges: BinEdges, num_features: int
) -> pa.RecordBatch:
    """Map each value to its bin index (the number of edges below it) and pickle into one row."""
    matrix = to_feature_matrix(batch["values"], num_features)
    chunk = {name: np.array(batch[name]) for name in ("label", "hash", "trains")}
    for num_bins, feature_edges in edges.items():
        dtype, columns = np.min_scalar_type(max(map(len, feature_edges))), zip(
            matrix, feature_edges
        )
        codes = [
            (x > thresholds[:, None]).sum(axis=0, dtype=dtype)
            for x, thresholds in columns
        ]
        chunk[f"codes_{num_bins}"] = np.stack(codes)
    return pa.record_batch({"chunk": [pickle.dumps(chunk)]})


def select_binning(block: Block, num_bins: int) -> Block:
    """Return a view of a stored block with ``codes`` and ``coding`` for the given bin count."""
    return {
        **block,
        "codes": block[f"codes_{num_bins}"],
        "coding": block.get(f"coding_{num_bins}"),
    }


def _pair_codes(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack two byte columns into one code per row; return the codes and their distinct values."""
    pairs = first.astype(np.intp) << 8 | second
    return pairs, np.flatnonzero(np.bincount(pairs) > 0)


def _bundle_features(
    codes: np.ndarray, num_bins: int
) -> tuple[np.ndarray, BundleEncoding]:
    """Greedily bundle features into columns with at most ``num_bins`` distinct combinations each."""
    max_codes = min(num_bins, 256)
    stride = 1 + codes.shape[1] // _PROBE_ROWS
    columns, col_indices = [], np.full(len(codes), -1)
    bin_maps = np.tile(np.arange(256, dtype=np.uint8), (len(codes), 1))
    for feature in codes.max(axis=1).argsort(kind="stable")[::-1]:
        pair_counts = [
            len(_pair_codes(col[::stride], codes[feature, ::stride])[1])
            for col in columns
        ]
        candidates = (
            idx for idx, count in enumerate(pair_counts) if count <= max_codes
        )
        for idx in sorted(
            candidates, key=lambda idx: pair_counts[idx] / (columns[idx].max() + 1.0)
        ):
            pairs, distinct = _pair_codes(columns[idx], codes[feature])
            if len(distinct) <= max_codes:
                pair_to_code = np.zeros(distinct[-1] + 1, np.uint8)
                pair_to_code[distinct] = range(len(distinct))
                bin_maps[col_indices == idx, : len(distinct)] = bin_maps[
                    col_indices == idx
                ][:, distinct >> 8]
                bin_maps[feature, : len(distinct)] = distinct & 255
                columns[idx], col_indices[feature] = pair_to_code.take(pairs), idx
                break
        else:
            col_indices[feature] = len(columns)
            columns.append(codes[feature])
    return np.stack(columns), (col_indices, bin_maps)


def bundle_block(block: Block, bin_counts: Iterable[int]) -> Block:
    """Losslessly bundle the block's features into fewer columns.

    Indicator features, and features derived from the same categorical, share a single column.
    This reduces the data transferred and aggregated in every pass.
    """
    block = dict(block)
    for bins in bin_counts:
        if block[f"codes_{bins}"].dtype == np.uint8:
            block[f"codes_{bins}"], block[f"coding_{bins}"] = _bundle_features(
                block[f"codes_{bins}"], bins
            )
    return block


def merge_chunks(pickled_chunks: Iterable[bytes]) -> Iterator[Block]:
    return merge_blocks(map(pickle.loads, pickled_chunks), _UNBUNDLED_BLOCK_BYTES)


def merge_blocks(
    blocks: Iterable[Block], target_bytes: int = _BLOCK_BYTES
) -> Iterator[Block]:
    def concat(chunks: Sequence[Block]) -> Block:
        return {
            name: np.concatenate([chunk[name] for chunk in chunks], -1)
            for name in chunks[0]
        }

    chunks, num_rows, num_bytes = [], 0, 0
    for chunk in blocks:
        chunks.append(chunk)
        num_rows += max(array.shape[-1] for array in chunk.values())
        num_bytes += sum(array.nbytes for array in chunk.values())
        if num_rows >= _BLOCK_ROWS or num_bytes >= target_bytes:
            yield concat(chunks)
            chunks, num_rows, num_bytes = [], 0, 0
    if chunks:
        yield concat(chunks)


def _make_comparator(matrix: np.ndarray) -> Callable[[int, float], np.ndarray]:
    """Return a function that computes the bitmap of rows where a feature exceeds a threshold.

    Bin indices are read once into bit planes, which are then reused for every threshold.
    """
    if matrix.dtype.kind == "f":
        return lambda feature, threshold: np.packbits(matrix[feature] > threshold)

    @cache
    def get_bit_planes(feature: int) -> list[np.ndarray]:
        column = matrix[feature]
        return [
            np.packbits(column & 1 << bit)
            for bit in range(int(column.max()).bit_length())
        ]

    def greater_than(feature: int, threshold: int) -> np.ndarray:
        bitmap = np.zeros((matrix.shape[1] + 7) // 8, np.uint8)
        if threshold < 1 << len(get_bit_planes(feature)):
            for bit, plane in enumerate(get_bit_planes(feature)):
                (np.bitwise_and if threshold >> bit & 1 else np.bitwise_or)(
                    bitmap, plane, bitmap
                )
        return bitmap

    return greater_than


def _make_bundled_comparator(
    matrix: np.ndarray, coding: BundleEncoding
) -> Callable[[int, int], np.ndarray]:
    """Return a comparator for bundled codes. Features monotonic in their column skip decoding."""
    col_indices, bin_maps = coding

    @cache
    def decode_feature(feature: int) -> np.ndarray:
        column = matrix[col_indices[feature]].tobytes()
        return np.frombuffer(column.translate(bin_maps[feature].tobytes()), np.uint8)

    def greater_than(feature: int, threshold: int) -> np.ndarray:
        min_code = int(np.count_nonzero(bin_maps[feature] <= threshold))
        if (bin_maps[feature, min_code:] > threshold).all():
            return np.packbits(matrix[col_indices[feature]] >= min_code)
        return np.packbits(decode_feature(feature) > threshold)

    return greater_than


class LeafFinder:
    """Routes the rows of a feature matrix to their leaf nodes. Reusable across trees.

    The upper levels have few nodes, so their rows are stored as bitmaps and split with bitwise
    operations, eight rows per byte. Only the requested rows are processed individually.
    """

    def __init__(self, matrix: np.ndarray, coding: BundleEncoding | None = None):
        self._table = matrix
        self._coding = coding
        self._rows = matrix.shape[1]
        self._everyone = np.packbits(np.ones(self._rows, bool))
        comparator = (
            _make_comparator(matrix)
            if coding is None
            else _make_bundled_comparator(matrix, coding)
        )
        self._above = lru_cache(_MAX_CACHED_BITMAPS)(comparator)

    def __len__(self) -> int:
        return self._rows

    def __call__(self, tree: Tree, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf index for each of ``rows``, or for all rows by default."""
        end_nodes, paths, _ = self._upper_levels(
            tree, self._everyone, np.zeros(len(tree.left), bool)
        )
        nodes = end_nodes.take(paths if rows is None else paths.take(rows))
        if (tree.left != tree.right)[end_nodes].any():
            self._lower_levels(
                tree, nodes, np.arange(self._rows) if rows is None else rows
            )
        return nodes

    def in_slots(
        self, tree: Tree, slots: np.ndarray, sample_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and slots of the sampled rows whose leaf has a non-negative slot."""
        is_split = tree.left != tree.right
        end_nodes, paths, selected = self._upper_levels(
            tree, np.packbits(sample_mask), is_split | (slots >= 0)
        )
        rows = np.flatnonzero(np.unpackbits(selected).view(bool))
        if not is_split[end_nodes].any():
            return rows, slots[end_nodes].take(paths.take(rows))
        nodes = end_nodes.take(paths.take(rows))
        self._lower_levels(tree, nodes, rows)
        requested = np.flatnonzero((slots >= 0).take(nodes))
        return rows.take(requested), slots.take(nodes.take(requested))

    def _upper_levels(
        self, tree: Tree, row_bitmap: np.ndarray, node_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each path's end node, each row's path, and a bitmap of rows ending in ``node_mask``."""
        feature, threshold, left, right = (array.tolist() for array in tree[:4])
        end_nodes = np.zeros(1 << _BITMAP_LEVELS, np.intp)
        selected = np.zeros_like(row_bitmap)
        right_by_level = []
        stack = [(0, 0, 0, row_bitmap)]
        while stack:
            node, level, path, row_bitmap = stack.pop()
            if left[node] == right[node] or level == _BITMAP_LEVELS:
                end_nodes[path :: 1 << level] = node
                if node_mask[node]:
                    selected |= row_bitmap
                continue
            if level == len(right_by_level):
                right_by_level.append(np.zeros_like(row_bitmap))
            right_bitmap = row_bitmap & self._above(feature[node], threshold[node])
            right_by_level[level] |= right_bitmap
            stack.append((left[node], level + 1, path, row_bitmap ^ right_bitmap))
            stack.append((right[node], level + 1, path | 1 << level, right_bitmap))
        paths = np.zeros(len(selected), np.uint64)
        for level, level_bitmap in enumerate(right_by_level):
            paths |= np.unpackbits(level_bitmap).view(np.uint64) << np.uint64(level)
        return end_nodes, paths.view(np.uint8)[: self._rows], selected

    def _lower_levels(self, tree: Tree, nodes: np.ndarray, rows: np.ndarray) -> None:
        """Advance each row from its current node to a leaf, updating ``nodes`` in place."""
        col_indices = (
            tree.feature if self._coding is None else self._coding[0][tree.feature]
        )
        is_split = tree.left != tree.right
        offsets = col_indices * self._rows
        active = np.flatnonzero(is_split.take(nodes))
        while len(active):
            node = nodes.take(active)
            values = self._table.take(offsets.take(node) + rows.take(active))
            if self._coding is not None:
                values = self._coding[1].take(tree.feature.take(node) << 8 | values)
            nodes[active] = node = tree.left.take(node) + (values > tree.cut.take(node))
            active = active.compress(is_split.take(node))


def add_tree_predictions(
    margin: np.ndarray,
    trees: Iterable[Tree],
    leaf_finder: LeafFinder,
    rows: np.ndarray | None = None,
) -> np.ndarray:
    return sum(
        (
            tree.value.astype(margin.dtype).take(leaf_finder(tree, rows))
            for tree in trees
        ),
        margin,
    )


def _make_leaf_finder(block: Block) -> LeafFinder:
    return LeafFinder(block["codes"], block.get("coding"))


def update_margins(block: Block, margins: Margins, new_trees: NewTrees) -> Margins:
    """Return the margins of each booster in ``new_trees`` after adding those trees' predictions."""
    leaf_finder = _make_leaf_finder(block)
    zeros = np.zeros(len(block["label"]), np.float32)
    return {
        fit: add_tree_predictions(margins.get(fit, zeros), trees, leaf_finder)
        for fit, trees in new_trees.items()
    }


def prune_and_update_block(
    block: Block, margins: Margins, new_trees: NewTrees, bins_by_fit: Mapping[int, int]
) -> tuple[Block, Margins]:
    """Prune a block to the arrays the fits in ``bins_by_fit`` need, and update their margins."""
    pruned_block = {name: block[name] for name in ("label", "hash", "trains")}
    updated_margins = {}
    for num_bins in set(bins_by_fit.values()):
        pruned_block |= {
            name: block.get(name)
            for name in (f"codes_{num_bins}", f"coding_{num_bins}")
        }
        matching_trees = {
            fit: trees
            for fit, trees in new_trees.items()
            if bins_by_fit[fit] == num_bins
        }
        updated_margins |= update_margins(
            select_binning(block, num_bins), margins, matching_trees
        )
    return pruned_block, updated_margins


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def probabilities(
    leaf_finder: LeafFinder, trees: Sequence[Tree], method: str
) -> np.ndarray:
    zeros = np.zeros(len(leaf_finder), np.float64 if method == FOREST else np.float32)
    total = add_tree_predictions(zeros, trees, leaf_finder).astype(np.float64)
    if method == FOREST:
        return total / len(trees)
    return _logistic(2 * total if method == GRADIENT else total)


def _quantize(values: np.ndarray) -> np.ndarray:
    return (np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP).astype(
        np.float64
    )


def _weighted_targets(
    request: HistogramRequest,
    label: np.ndarray,
    margin: np.ndarray,
    sample_counts: np.ndarray | int,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each row's weighted target, plus its Hessian weight for Newton boosting (else None)."""
    if request.method == FOREST:
        return sample_counts * label, None
    if request.method == NEWTON:
        prob = _logistic(margin)
        hessian = np.maximum(prob * (1 - prob), MIN_HESSIAN)
        return _quantize(label - prob), _quantize(hessian)
    neg_gradient = 4 * (label - _logistic(2 * margin))
    if request.positive_weight == 1:
        return _quantize(neg_gradient), None
    return _quantize((1 + label * (request.positive_weight - 1.0)) * neg_gradient), None


def _group_features(bin_counts: Sequence[int], max_cells: int) -> list[list[int]]:
    """Group features into at most ``max_cells`` joint bins; larger features get their own group."""
    groups: list[list[int]] = []
    for feature in sorted(range(len(bin_counts)), key=bin_counts.__getitem__):
        if (
            not groups
            or math.prod(bin_counts[f] for f in [*groups[-1], feature]) > max_cells
        ):
            groups.append([])
        groups[-1].append(feature)
    return groups


def _sums_by_bin(
    codes: np.ndarray,
    bin_counts: Sequence[int],
    row_slots: np.ndarray,
    stats: Sequence[np.ndarray],
    shape: tuple[int, int, int],
) -> list[np.ndarray]:
    """Sum each per-row array in ``stats`` into a histogram of ``shape`` (slots, features, bins).

    When rows far outnumber cells, several features are accumulated into one joint histogram,
    which is then marginalized into per-feature histograms.
    """
    histograms = [np.zeros(shape, stat.dtype) for stat in stats]
    num_slots = shape[0]
    max_cells = min(len(row_slots) // _ROWS_PER_CELL, _MAX_JOINT_CELLS)
    row_slots = row_slots.astype(
        np.min_scalar_type(max(max_cells, num_slots * shape[2]))
    )
    for group in _group_features(bin_counts, max_cells // num_slots):
        cell_idx, num_cells = row_slots, num_slots
        for feature in group:
            cell_idx = cell_idx * bin_counts[feature] + codes[feature]
            num_cells = num_cells * bin_counts[feature]
        cell_idx = cell_idx.astype(np.intp)
        for stat, hist in zip(stats, histograms):
            joint = np.zeros(num_cells, stat.dtype)
            np.add.at(joint, cell_idx, stat)
            for feature in group[:-1]:
                joint = joint.reshape(num_slots, bin_counts[feature], -1)
                hist[:, feature, : bin_counts[feature]], joint = joint.sum(
                    axis=2
                ), joint.sum(axis=1)
            hist[:, group[-1], : bin_counts[group[-1]]] = joint.reshape(num_slots, -1)
    return histograms


def compute_histograms(
    block: Block,
    margins: Margins,
    new_trees: NewTrees,
    requests: Sequence[HistogramRequest],
    bin_counts: Sequence[int],
    num_bins: int,
) -> Iterator[np.ndarray]:
    """Yield each request's target sums, row counts and optional weight sums by slot, column and bin.

    ``bin_counts`` is the number of bins each column uses. ``new_trees`` are applied to the margins
    of only the rows that a request aggregates.
    """
    leaf_finder = _make_leaf_finder(block)
    zeros = np.zeros(len(block["label"]), np.float32)
    for request in requests:
        row_hashes = block["hash"].view(np.uint32) * np.uint32(request.multiplier)
        sample_probs = (
            _POISSON_TAIL_PROBABILITIES
            if request.bootstrap
            else np.array([request.row_share])
        )
        thresholds = (sample_probs * (2**32 - 1)).astype(np.uint32)
        sample_mask = (row_hashes <= thresholds[0]) & block["trains"]
        rows, row_slots = leaf_finder.in_slots(request.tree, request.slots, sample_mask)
        # Indices are always in range, and mode="wrap" is faster than bounds-checking every feature.
        codes = block["codes"].take(rows, axis=1, mode="wrap")
        label = block["label"].take(rows)
        sample_counts = 1
        if request.bootstrap:
            sample_counts = (row_hashes.take(rows) <= thresholds[:, None]).sum(
                axis=0, dtype=np.int8
            )
        shape = (int(request.slots.max()) + 1, len(bin_counts), num_bins)
        stored_margin = margins.get(request.fit, zeros).take(rows)
        margin = add_tree_predictions(
            stored_margin, new_trees.get(request.fit, ()), leaf_finder, rows
        )
        target, weight = _weighted_targets(request, label, margin, sample_counts)

        # Pack the target and count into a complex number to accumulate both in one operation.
        packed = np.empty(len(rows), complex)
        packed.real, packed.imag = target, sample_counts
        if request.method == GRADIENT and request.positive_weight != 1:
            # Count positive rows in the fractional part, then derive the weight from both counts.
            packed.imag += label * _QUANTIZATION_STEP
            (sums,) = _sums_by_bin(codes, bin_counts, row_slots, [packed], shape)
            count = np.floor(sums.imag)
            extra_weight = _quantize(np.float64(request.positive_weight)) - 1
            yield np.stack(
                [
                    sums.real,
                    count,
                    count + (sums.imag - count) / _QUANTIZATION_STEP * extra_weight,
                ]
            )
            continue
        stats = [packed] if weight is None else [packed, weight]
        sums, *weight_sums = _sums_by_bin(codes, bin_counts, row_slots, stats, shape)
        yield np.stack([sums.real, sums.imag, *weight_sums])


def compute_packed_histograms(
    block: Block,
    margins: Margins,
    new_trees: NewTrees,
    requests: Sequence[HistogramRequest],
    bin_counts: Sequence[int],
    num_bins: int,
) -> Iterator[np.ndarray]:
    """Run ``compute_histograms`` on a possibly bundled block and concatenate each feature's used bins."""
    coding = block.get("coding") or (
        range(len(bin_counts)),
        [np.arange(num_bins)] * len(bin_counts),
    )
    code_counts = [int(max_code) + 1 for max_code in block["codes"].max(axis=1)]
    for sums in compute_histograms(
        block, margins, new_trees, requests, code_counts, num_bins
    ):
        feature_hists = []
        for col_idx, bin_map, bin_count in zip(*coding, bin_counts):
            bin_map = bin_map[: code_counts[col_idx]]
            if np.array_equal(bin_map, np.arange(len(bin_map))):
                feature_hists.append(sums[:, :, col_idx, :bin_count])
            else:
                one_hot = (bin_map[:, None] == np.arange(bin_count)).astype(float)
                feature_hists.append(sums[:, :, col_idx, : len(bin_map)] @ one_hot)
        yield np.concatenate(feature_hists, axis=-1)


def unpack_histogram(
    packed: np.ndarray, bin_counts: Sequence[int], num_bins: int
) -> np.ndarray:
    """Expand one result of ``compute_packed_histograms`` into sums by slot, feature and bin."""
    sums = np.zeros((*packed.shape[:2], len(bin_counts), num_bins))
    for feature, (bin_count, end) in enumerate(zip(bin_counts, np.cumsum(bin_counts))):
        sums[:, :, feature, :bin_count] = packed[:, :, end - bin_count : end]
    return sums


def progress(block: Block, margin: np.ndarray) -> np.ndarray:
    """Return [training rows, total training log loss, validation rows, correct validation rows]."""
    label, is_train = block["label"], block["trains"]
    loss = np.maximum(margin, 0) - margin * label + np.log1p(np.exp(-np.abs(margin)))
    is_correct = ((margin > 0) == label) & ~is_train
    return np.array(
        [
            is_train.sum(),
            _quantize(loss * is_train).sum(),
            (~is_train).sum(),
            is_correct.sum(),
        ]
    )
