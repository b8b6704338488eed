"""Decision tree split finding from histograms aggregated over all rows."""

import math
from dataclasses import dataclass

import numpy as np

from gangway.learning.binned.kernels import FOREST, GRADIENT, HistogramRequest, Tree

# Maximum number of histogram cells per request. Wider tree levels take several passes.
_CELLS_PER_REQUEST = 1 << 18
_MIN_GAIN = 1e-9

# Gains are computed in batches small enough to fit in the CPU cache.
_CELLS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class TreePlan:
    """Tree ensemble hyperparameters. A forest samples sqrt(feature count) features per node."""

    method: str
    trees: int
    depth: int
    leaf_rows: int
    seed: int
    bins: int = 32
    learning_rate: float = 1.0
    row_share: float = 1.0
    column_share: float = 1.0
    positive_weight: float = 1.0
    bootstrap: bool = False
    criterion: str = "gini"
    patience: int | None = None

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.leaf_rows, self.bins - 1) < 1
            or self.positive_weight < 0
        ):
            raise ValueError(
                "A fit needs a tree, a row per leaf, two bins and no negative weight"
            )
        rates = [self.learning_rate] if self.method == GRADIENT else []
        if not all(
            0 < rate <= 1 for rate in (self.row_share, self.column_share, *rates)
        ):
            raise ValueError(
                "Shares and the learning rate must be above 0 and at most 1"
            )
        if self.criterion not in ("gini", "entropy"):
            raise ValueError(
                f"Unknown criterion {self.criterion!r}; choose from gini, entropy"
            )


def _entropy(sums: np.ndarray) -> np.ndarray:
    class_counts = np.stack([sums[0], sums[-1] - sums[0]])
    return -(class_counts * np.log2(np.maximum(class_counts, 1) / sums[-1])).sum(axis=0)


def _split_gains(left: np.ndarray, plan: TreePlan) -> np.ndarray:
    """Compute each split's weighted impurity decrease. Binary Gini ranks splits like variance."""
    total = left[..., -1:]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        if plan.criterion == "entropy":
            gains = _entropy(total) - _entropy(left) - _entropy(right)
        else:
            imbalance = left[0] * right[-1] - right[0] * left[-1]
            gains = imbalance**2 / (left[-1] * right[-1] * total[-1])
    return np.where(
        (np.minimum(left[1], right[1]) >= plan.leaf_rows) & (gains < np.inf), gains, 0
    )


def _find_best_splits(
    histograms: np.ndarray, candidate_features: np.ndarray, plan: TreePlan
) -> list[np.ndarray]:
    """Return each node's best gain, split feature, split bin, left-child sums and total sums."""
    batch_size = max(1, _CELLS_PER_STEP // (candidate_features.shape[1] * plan.bins))
    results = []
    for start in range(0, len(candidate_features), batch_size):
        features = candidate_features[start : start + batch_size]
        nodes = np.arange(len(features))
        left = histograms[:, start + nodes[:, None], features].cumsum(axis=-1)
        gains = _split_gains(left, plan).reshape(len(nodes), -1)
        best = gains.argmax(axis=1)
        column, split_bin = np.divmod(best, plan.bins)
        sums = left[:, nodes, column, split_bin], left[:, nodes, column, -1]
        results.append((gains[nodes, best], features[nodes, column], split_bin, *sums))
    return [np.concatenate(parts, axis=-1) for parts in zip(*results)]


class GrowingTree:
    """A tree built by alternating calls to ``request`` (for histograms) and ``split``.

    Uses histogram subtraction: only the smaller sibling is aggregated, and the larger one is
    derived from the parent. The deepest leaves are expanded first, which bounds the number of
    parent histograms held in memory.
    """

    def __init__(self, plan: TreePlan, tree_index: int, features: int):
        self.number, self._plan = tree_index, plan
        self._random = np.random.default_rng([plan.seed % 2**64, tree_index])
        self._multiplier = int(self._random.integers(2**32)) | 1
        self._room = max(1, _CELLS_PER_REQUEST // (features * plan.bins))
        subset_size = (
            math.sqrt(features)
            if plan.method == FOREST
            else plan.column_share * features
        )
        self._features = features
        self._tried = math.ceil(subset_size)
        self._tree = Tree(*np.zeros((4, 1), np.intp), np.zeros(1))
        self._depth = np.zeros(1, int)
        self._gain = np.zeros(1)
        self._waiting: list[tuple[int, int, np.ndarray | None]] = [(0, 0, None)]

    @property
    def is_grown(self) -> bool:
        return not self._waiting

    def request(self, fit_id: int) -> HistogramRequest:
        requested_nodes = [smaller for smaller, _, _ in self._waiting[-self._room :]]
        slots = np.full(len(self._depth), -1)
        slots[requested_nodes] = range(len(requested_nodes))
        plan = self._plan
        sampling = (
            self._multiplier,
            plan.row_share,
            plan.bootstrap,
            plan.positive_weight,
        )
        return HistogramRequest(fit_id, self._tree, slots, plan.method, *sampling)

    def split(self, histograms: np.ndarray) -> None:
        smaller, larger, parent_histograms = zip(*self._waiting[-self._room :])
        del self._waiting[-self._room :]
        if parent_histograms[0] is None:
            nodes = np.array(smaller)
            totals = histograms[:, 0, 0].sum(axis=1)
            self._tree.value[0] = totals[0] / totals[-1] if totals[-1] else 0.0
        else:
            nodes = np.array(smaller + larger)
            histograms = np.concatenate(
                [histograms, np.stack(parent_histograms, axis=1) - histograms], axis=1
            )

        shuffled_features = self._random.random((len(nodes), self._features)).argsort(
            axis=1
        )
        candidate_features = np.sort(shuffled_features[:, : self._tried], axis=1)
        gain, feature, split_bin, left_sums, totals = _find_best_splits(
            histograms, candidate_features, self._plan
        )
        split_idx = np.flatnonzero(
            (gain > _MIN_GAIN) & (self._depth[nodes] < self._plan.depth)
        )
        nodes = nodes[split_idx]
        child_sums = np.stack([left_sums, totals - left_sums], axis=-1)[:, split_idx]

        tree = self._tree
        left_ids = len(self._depth) + 2 * np.arange(len(nodes))
        tree.feature[nodes], tree.cut[nodes] = feature[split_idx], split_bin[split_idx]
        tree.left[nodes], tree.right[nodes], self._gain[nodes] = (
            left_ids,
            left_ids + 1,
            gain[split_idx],
        )
        depth = self._depth[nodes] + 1
        smaller_side = child_sums[1].argmin(axis=1)
        can_split = (depth < self._plan.depth) & (
            child_sums[1].max(axis=1) >= 2 * self._plan.leaf_rows
        )
        self._waiting += [
            (
                left_ids[i] + smaller_side[i],
                left_ids[i] + 1 - smaller_side[i],
                histograms[:, split_idx[i]],
            )
            for i in np.flatnonzero(can_split)
        ]
        self._add_leaves((child_sums[0] / child_sums[-1]).ravel(), depth.repeat(2))

    def _add_leaves(self, values: np.ndarray, depths: np.ndarray) -> None:
        leaf_ids = len(self._depth) + np.arange(len(values))
        zeros = np.zeros(len(values), np.intp)
        self._tree = Tree(
            *map(
                np.concatenate,
                zip(self._tree, (zeros, zeros, leaf_ids, leaf_ids, values)),
            )
        )
        self._depth, self._gain = np.append(self._depth, depths), np.append(
            self._gain, zeros
        )

    def finish(self) -> tuple[Tree, np.ndarray]:
        """Return the tree with its final values, and the total gain per feature."""
        tree, plan = self._tree, self._plan
        if plan.method == FOREST:
            self._join_agreeing_leaves()
        gains = np.bincount(tree.feature, self._gain, self._features)
        if plan.method == GRADIENT and self.number == 0:
            # As in MLlib, the first tree fits the labels as 1 and -1, which is half the gradient.
            return tree._replace(value=tree.value / 2), gains / 4
        return tree._replace(value=plan.learning_rate * tree.value), gains

    def _join_agreeing_leaves(self) -> None:
        """Prune sibling leaves that predict the same class, as MLlib does."""
        left = self._tree.left
        right = self._tree.right
        is_positive = self._tree.value > 0.5
        for node in np.flatnonzero(left != right)[::-1]:
            left_id, right_id = left[node], right[node]
            if (
                left[left_id] == left_id
                and left[right_id] == right_id
                and is_positive[left_id] == is_positive[right_id]
            ):
                left[node], right[node], self._gain[node] = node, node, 0
