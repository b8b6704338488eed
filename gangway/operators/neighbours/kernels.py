"""NumPy kernels for a single cell of bounded size. Missing coordinates are represented as NaN."""

import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from gangway.operators.neighbours.boxes import KDTree

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POINTS_PER_MEDIAN = 512

# Pairs are batched so that the distance matrix fits in the CPU cache.
_PAIRS_PER_BATCH = 1 << 15

# Below this many pairs, brute force is faster than building a KD-tree.
_FEWEST_BOXED_PAIRS = 1 << 14

# The radius cannot prune tied donors, so compact the buffer after this many excess pairs.
_SPARE_PAIRS = 1 << 17

# A sequence of splits, each as (axis, threshold, side), where side is "upto" or "above".
_SplitPath = tuple[tuple[int, float, str], ...]

# Probe indices, each with a row of donors and a row of distances. NaN marks an invalid candidate.
_Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]


def _coordinates(table: pa.Table, axes: Sequence[str]) -> np.ndarray:
    """Return the coordinates as an array of shape (n_axes, n_points)."""
    return np.stack([table[axis].to_numpy() for axis in axes])


def _find_best_split(points: np.ndarray) -> tuple[int, float] | None:
    """Split by null pattern if the points differ in it, else at the median of the widest axis."""
    non_null_counts = (points > -np.inf).sum(axis=1)
    minority_counts = np.minimum(non_null_counts, points.shape[1] - non_null_counts)
    if minority_counts.any():
        return int(minority_counts.argmax()), -np.inf
    ordered = np.sort(
        np.nan_to_num(points[:, :: 1 + points.shape[1] // _POINTS_PER_MEDIAN])
    )
    medians = ordered[:, (ordered.shape[1] - 1) // 2]
    axis = int(np.abs(ordered - medians[:, None]).sum(axis=1).argmax())
    below_max = ordered[axis][ordered[axis] < ordered[axis, -1]]
    return (axis, float(min(medians[axis], below_max[-1]))) if len(below_max) else None


def _partition_points(
    points: np.ndarray, most_points: float
) -> Iterator[tuple[np.ndarray, _SplitPath]]:
    """Split until partitions are small enough, yielding each one's point indices and split path."""
    stack = [(np.arange(points.shape[1]), ())]
    while stack:
        indices, path = stack.pop()
        split = (
            _find_best_split(points.take(indices, axis=1))
            if len(indices) > most_points
            else None
        )
        if split is None:
            yield indices, path
            continue
        axis, threshold = split
        is_above = points[axis, indices] > threshold
        stack.append((indices[is_above], (*path, (axis, threshold, "above"))))
        stack.append((indices[~is_above], (*path, (axis, threshold, "upto"))))


def _build_split_tree(branches: Mapping[_SplitPath, int]) -> list[dict]:
    """Build a tree from split paths. Each child is a node index, or ``-1 - n`` for branch n."""
    splits = {
        path[:depth]: step for path in branches for depth, step in enumerate(path)
    }
    node_ids = {prefix: node_id for node_id, prefix in enumerate(splits)}
    node_ids |= {path: -1 - branch_id for path, branch_id in branches.items()}
    return [
        {"axis": axis, "cut": threshold}
        | {
            side: node_ids[*prefix, (axis, threshold, side)]
            for side in ("upto", "above")
        }
        for prefix, (axis, threshold, _) in splits.items()
    ]


def _select_small_partitions(
    sizes: Mapping[_SplitPath, int], most_points: int
) -> list[_SplitPath]:
    """Return the smallest partitions with missing values that can be merged into one."""
    null_paths = [
        path for path in sizes if any(step[1:] == (-np.inf, "upto") for step in path)
    ]
    null_paths.sort(key=sizes.get)
    totals = accumulate(map(sizes.get, null_paths))
    small_paths = [
        path for path, total in zip(null_paths, totals) if total <= most_points
    ]
    return small_paths if len(small_paths) > 1 else []


def split_into_regions(sample: pa.Table, axes: Sequence[str], most_points: int) -> dict:
    """Partition all of space into ``regions`` holding at most ``most_points`` of a cell's sample.

    On each axis a region is ``(above, upto]``, and either bound may be absent. A missing value
    never compares greater than a threshold, so a split at negative infinity separates missing from
    non-missing values. The ``forks`` tree maps any point to its region in at most ``depth`` steps.

    Nearly every probe must be compared with the donors of each rare null pattern. These donors are
    therefore merged into a final, unbounded region, so that a probe needs only one visit for them.
    """
    points = _coordinates(sample.sort_by("donor"), axes)
    sizes = {
        path: len(indices) for indices, path in _partition_points(points, most_points)
    }
    small_paths = _select_small_partitions(sizes, most_points)
    paths = [path for path in sizes if path not in small_paths]
    branches = {path: branch_id for branch_id, path in enumerate(paths)}
    if small_paths:
        branches |= dict.fromkeys(small_paths, len(paths))
        paths.append(())
    return {
        "cell": sample["cell"][0].as_py(),
        "depth": max(map(len, sizes)),
        "forks": _build_split_tree(branches),
        "regions": [
            {f"{side}_{axes[axis]}": bound for axis, bound, side in path}
            for path in paths
        ],
    }


def _group_by_null_pattern(
    not_null: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each distinct mask of non-null axes with the indices of its points, in input order."""
    patterns = pd.Series((1 << np.arange(len(not_null))) @ not_null)
    for indices in patterns.groupby(patterns).indices.values():
        yield not_null[:, indices[0]], indices


def _cumcount(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the number of equal keys that precede each element of a sorted array."""
    indices = np.arange(len(sorted_keys))
    return indices - np.maximum.accumulate(
        indices * (sorted_keys != sorted_keys.take(indices - 1))
    )


def _first_k_per_value(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the first ``k`` occurrences of each distinct value."""
    return np.flatnonzero(pd.Series(values).groupby(values, sort=False).cumcount() < k)


def _kd_tree_candidates(
    probes: np.ndarray,
    donors: np.ndarray,
    shared_axes: Sequence[int],
    indices: tuple[np.ndarray, np.ndarray],
    radius: np.ndarray,
) -> Iterator[_Candidates]:
    """Yield candidates within the radius for probes and donors sharing exactly ``shared_axes``."""
    probe_idx, donor_idx = indices
    tree = KDTree(
        np.stack([donors[axis].take(donor_idx) for axis in shared_axes]), len(probe_idx)
    )
    probe_points = np.stack([probes[axis].take(probe_idx) for axis in shared_axes])
    donor_rows = donor_idx.take(tree.members)
    for probe, row, distances in tree.rows_in_reach(probe_points, probe_idx, radius):
        yield probe, donor_rows.take(row, axis=0), distances


def _brute_force_candidates(
    probes: np.ndarray, targets: np.ndarray, donors: np.ndarray, donor_idx: np.ndarray
) -> Iterator[_Candidates]:
    """Yield distances from every probe to the selected donors, which may have any null pattern."""
    donor_points = donors.take(donor_idx, axis=1)
    not_null = ~np.isnan(donor_points)
    batch_size = 1 + _PAIRS_PER_BATCH // len(donor_idx)
    for start in range(0, len(targets), batch_size):
        probe = np.arange(start, min(start + batch_size, len(targets)))
        probe_points = probes.take(probe, axis=1)
        sum_sq = sum(
            np.fmax((x[:, None] - y) ** 2, 0.0)
            for x, y in zip(probe_points, donor_points)
        )
        n_shared = (
            (~np.isnan(probe_points.T)).astype(float)
            @ not_null
            * not_null[targets[probe]]
        )
        yield probe, np.tile(donor_idx, (len(probe), 1)), sum_sq / np.where(
            n_shared, n_shared, np.nan
        )


def _generate_candidates(
    probes: np.ndarray,
    targets: np.ndarray,
    radius: np.ndarray,
    donors: np.ndarray,
    k: int,
) -> Iterator[_Candidates]:
    """Yield distinct candidates that include each probe's ``k`` nearest donors within its radius.

    Splits on an axis that a probe is missing cannot prune anything. Donors with the same null
    pattern therefore get a separate KD-tree for each set of axes that they share with some probes.
    """
    probe_groups = [
        (mask, idx, targets[idx])
        for mask, idx in _group_by_null_pattern(~np.isnan(probes))
    ]
    rare_groups = []
    for donor_mask, donor_idx in sorted(
        _group_by_null_pattern(~np.isnan(donors)), key=lambda group: -len(group[1])
    ):
        if len(donor_idx) * len(targets) < _FEWEST_BOXED_PAIRS * len(probe_groups):
            rare_groups.append(donor_idx)
            continue
        probes_by_axes = defaultdict(list)
        for mask, probe_idx, target in probe_groups:
            probes_by_axes[*np.flatnonzero(mask & donor_mask)].append(
                probe_idx[donor_mask[target]]
            )
        for shared_axes, chunks in probes_by_axes.items():
            if shared_axes and len(probe_idx := np.concatenate(chunks)):
                selected = (
                    _first_k_per_value(donors[shared_axes][donor_idx], k)
                    if len(shared_axes) == 1
                    else slice(None)
                )
                indices = probe_idx, donor_idx[selected]
                yield from _kd_tree_candidates(
                    probes, donors, shared_axes, indices, radius
                )
    if rare_groups:
        yield from _brute_force_candidates(
            probes, targets, donors, np.concatenate(rare_groups)
        )


class _TopKNeighbours:
    """Track each probe's ``k`` nearest donors so far, shrinking its ``radius`` accordingly."""

    def __init__(self, radius: np.ndarray, k: int):
        self.radius, self._k = radius.copy(), k
        self._distances = np.repeat(radius[:, None], k, axis=1)
        self._pairs = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        self._new_pairs = 0

    def offer(
        self, probe: np.ndarray, donors: np.ndarray, distances: np.ndarray
    ) -> None:
        """Add a row of candidate donors and distances per ``probe`` entry. Probes may repeat."""
        width = distances.shape[1]
        closer_rows = np.flatnonzero(distances < self.radius[probe, None]) // width
        rows = np.flatnonzero(np.bincount(closer_rows))
        top_k = np.sort(distances.take(rows, axis=0))[:, : self._k]
        probe_idx = probe.take(rows)
        order = top_k[:, 0].argsort()
        order = order[(probe_idx[order] * len(order) + np.arange(len(order))).argsort()]
        ranks = _cumcount(probe_idx[order])
        # A probe's k nearest donors can only be in its k rows with the smallest minimum distance.
        for rank in range(min(self._k, ranks.max(initial=-1) + 1)):
            rank_rows = order[ranks == rank]
            ids = probe_idx.take(rank_rows)
            merged = np.sort(
                np.hstack([self._distances.take(ids, axis=0), top_k[rank_rows]])
            )
            self._distances[ids], self.radius[ids] = (
                merged[:, : self._k],
                merged[:, self._k - 1],
            )
        in_range = np.flatnonzero(distances <= self.radius[probe, None])
        self._pairs.append(
            (probe[in_range // width], donors.take(in_range), distances.take(in_range))
        )
        self._new_pairs += len(in_range)
        if self._new_pairs > self._distances.size + _SPARE_PAIRS:
            self._pairs, self._new_pairs = [self.pairs()], 0

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (probe, donor, distance) sorted by probe and rank. Ties go to earlier donors."""
        probe, donor, distance = map(np.concatenate, zip(*self._pairs))
        in_range = np.flatnonzero(distance <= self.radius[probe])
        order = in_range[
            np.lexsort((donor[in_range], distance[in_range], probe[in_range]))
        ]
        top_k = order[_cumcount(probe[order]) < self._k]
        return probe[top_k], donor[top_k], distance[top_k]


def find_nearest_in_cell(
    probes: pa.Table, donors: pa.Table, axes: Sequence[str], k: int
) -> pa.Table:
    """Return each probe's ``k`` nearest donors in the cell within its radius, one row per pair."""
    donors = donors.sort_by("donor")
    probe_points = _coordinates(probes, axes)
    donor_points = _coordinates(donors, axes)
    targets = probes["target"].to_numpy()
    nearest = _TopKNeighbours(probes["radius"].to_numpy(), k)
    for candidates in _generate_candidates(
        probe_points, targets, nearest.radius, donor_points, k
    ):
        nearest.offer(*candidates)
    probe, donor, distance = nearest.pairs()
    return (
        probes.drop_columns(["radius", "cell", "slice"])
        .take(probe)
        .append_column("donor", donors["donor"].take(donor))
        .append_column("mean_square", pa.array(distance))
        .append_column("donor_value", pa.array(donor_points[targets[probe], donor]))
    )
