"""KD-tree over a subset of one cell's donors, used to prune distance computations per probe.

Point arrays have shape (n_axes, n_points) and contain no missing values.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DONORS_PER_ROW = 16
_MIN_DONORS_PER_LEAF = 16
_SAMPLE_PER_LEAF = 3

# A deeper tree would cost more to build than it saves at query time.
_MAX_LEAVES_PER_PROBE = 4

# Batch sizes are chosen so that the working arrays fit in the CPU cache.
_POINTS_PER_BATCH = 1 << 13
_ROWS_PER_BATCH = 1 << 11

# The search expands to the subtrees this many levels above a probe's leaf, then to the whole tree.
_EXPANSION_STEPS = (2, 5)

# Parallel arrays of probe indices and the tree node or donor row that each probe visits.
_Visits = tuple[np.ndarray, np.ndarray]


def _mean_square(differences: Iterable[np.ndarray]) -> np.ndarray:
    """Return the mean square, summed in axis order so that rounding matches the index's bounds."""
    total, *others = (
        np.square(difference, out=difference) for difference in differences
    )
    for square in others:
        total += square
    return total / (1 + len(others))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return (starts - lengths.cumsum() + lengths).repeat(lengths) + np.arange(
        lengths.sum()
    )


def _choose_splits(donors: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's widest axis and its median. Sampling only affects the split positions."""
    indices = np.random.default_rng(0).integers(
        donors.shape[1], size=_SAMPLE_PER_LEAF << depth
    )
    sample = donors.take(indices, axis=1)
    axes = np.zeros(1 << depth, int)
    splits = np.zeros(1 << depth)
    for level in range(depth):
        nodes = np.arange(1 << level)
        size = len(indices) >> level
        by_node = sample.reshape(len(donors), -1, size)
        subsample = by_node[:, :, :: 1 + int(size**0.5) // 6].transpose(2, 0, 1).copy()
        axis = np.abs(subsample - subsample.mean(axis=0)).sum(axis=0).argmax(axis=0)
        order = by_node[axis, nodes].argpartition(size // 2 - 1) + size * nodes[:, None]
        sample = sample.take(order.ravel(), axis=1)
        axes[len(nodes) + nodes] = axis
        splits[len(nodes) + nodes] = sample[axis, size * nodes + size // 2 - 1]
    return axes, splits


class KDTree:
    """Array-backed KD-tree of donors. Node 1 is the root, and node n has children 2n and 2n + 1.

    ``members`` stores each leaf's donor indices in fixed-width rows. Padding slots in a leaf's last
    row have a NaN distance to every probe.
    """

    def __init__(self, donors: np.ndarray, probe_count: int):
        n_axes, n_donors = donors.shape
        max_leaves = min(
            n_donors // _MIN_DONORS_PER_LEAF, _MAX_LEAVES_PER_PROBE * probe_count
        )
        self._depth = max(max_leaves, 1).bit_length() - 1
        self._leaves = n_leaves = 1 << self._depth
        self._axes, self._cuts = _choose_splits(donors, self._depth)
        batches = np.array_split(donors, 1 + n_donors // _POINTS_PER_BATCH, axis=1)
        leaf = np.concatenate([self._home(batch) for batch in batches]) - n_leaves
        order = leaf.astype(np.min_scalar_type(n_leaves - 1)).argsort(kind="stable")
        sizes = np.bincount(leaf, minlength=n_leaves)

        self._row_counts = -(-sizes // _DONORS_PER_ROW)
        self._first_rows = self._row_counts.cumsum() - self._row_counts
        self.members = np.full((self._row_counts.sum(), _DONORS_PER_ROW), -1)
        self.members.put(
            _concat_ranges(self._first_rows * _DONORS_PER_ROW, sizes), order
        )
        self._points = donors.take(np.append(self.members, -1), axis=1, mode="wrap")

        nonempty = np.flatnonzero(sizes)
        starts = self._first_rows[nonempty] * _DONORS_PER_ROW
        spans = np.column_stack([starts, starts + sizes[nonempty]]).ravel()
        self._low, self._high = (
            np.full((n_axes, 2 * n_leaves), fill) for fill in (np.inf, -np.inf)
        )
        for bounds, ufunc in ((self._low, np.minimum), (self._high, np.maximum)):
            bounds[:, n_leaves + nonempty] = ufunc.reduceat(
                self._points, spans, axis=1
            )[:, ::2]
            for first in n_leaves >> np.arange(self._depth):
                children = bounds[:, first : 2 * first]
                bounds[:, first // 2 : first] = ufunc(
                    children[:, ::2], children[:, 1::2]
                )
        self._points = [
            values[:-1].reshape(self.members.shape) for values in self._points
        ]
        self._points[0][self.members < 0] = np.nan

    def rows_in_reach(
        self, probes: np.ndarray, probe_ids: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of probe IDs, in-range ``members`` rows and their mean squared distances.

        Each probe searches its own leaf first, then progressively larger sibling subtrees.
        ``radius`` is indexed by probe ID and re-read at every step, so the caller can shrink it
        between batches to prune the remaining search.
        """
        for start in range(0, len(probe_ids), _POINTS_PER_BATCH):
            batch = slice(start, start + _POINTS_PER_BATCH)
            points = probes[:, batch].copy()
            ids = probe_ids[batch]
            for visits in self._widening(points, ids, radius):
                for probe, row in self._rows_of(
                    self._leaves_in_reach(visits, points, ids, radius)
                ):
                    coords = zip(self._points, points.take(probe, axis=1)[:, :, None])
                    yield ids[probe], row, _mean_square(
                        y.take(row, axis=0) - x for y, x in coords
                    )

    def _home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf node that each point falls into."""
        values = points.ravel()
        indices = np.arange(points.shape[1])
        node = np.ones(len(indices), int)
        axis_offsets = self._axes * len(indices)
        for _ in range(self._depth):
            # Indices are always in range, and mode="wrap" is faster than bounds checking.
            flat_idx = axis_offsets.take(node, mode="wrap")
            flat_idx += indices
            is_above = values.take(flat_idx, mode="wrap") > self._cuts.take(
                node, mode="wrap"
            )
            node += node
            node += is_above
        return node

    def _widening(
        self, points: np.ndarray, probe_ids: np.ndarray, radius: np.ndarray
    ) -> Iterator[_Visits]:
        """Yield each probe's leaf, then the sibling at each ancestor split within its radius."""
        indices = np.arange(len(probe_ids))
        node = self._home(points)
        yield indices, node
        sibling_visits = []
        for height in range(1, self._depth + 1):
            sibling, node = node ^ 1, node >> 1
            gap = points.take(
                self._axes.take(node) * len(indices) + indices
            ) - self._cuts.take(node)
            probe = np.flatnonzero(gap * gap / len(points) <= radius.take(probe_ids))
            sibling_visits.append((probe, sibling.take(probe)))
            if height in (*_EXPANSION_STEPS, self._depth):
                yield tuple(map(np.concatenate, zip(*sibling_visits)))
                sibling_visits = []

    def _leaves_in_reach(
        self,
        visits: _Visits,
        points: np.ndarray,
        probe_ids: np.ndarray,
        radius: np.ndarray,
    ) -> Iterator[_Visits]:
        stack, leaf_visits = [visits], []
        while stack:
            probe, node = stack.pop()
            if len(node) > _POINTS_PER_BATCH:
                stack.append((probe[_POINTS_PER_BATCH:], node[_POINTS_PER_BATCH:]))
                probe, node = probe[:_POINTS_PER_BATCH], node[:_POINTS_PER_BATCH]
            per_axis = zip(points.take(probe, axis=1), self._low, self._high)
            gaps = (
                x - x.clip(low.take(node), high.take(node)) for x, low, high in per_axis
            )
            in_range = _mean_square(gaps) <= radius.take(probe_ids.take(probe))
            is_leaf = node >= self._leaves
            leaves = np.flatnonzero(in_range & is_leaf)
            inner = np.flatnonzero(in_range & ~is_leaf)
            leaf_visits.append((probe.take(leaves), node.take(leaves) - self._leaves))
            if len(inner):
                probe = probe.take(inner)
                left = 2 * node.take(inner)
                stack.append(
                    (np.concatenate([probe, probe]), np.concatenate([left, left + 1]))
                )
            if (
                not stack
                or sum(len(leaf) for _, leaf in leaf_visits) >= _POINTS_PER_BATCH
            ):
                yield tuple(map(np.concatenate, zip(*leaf_visits)))
                leaf_visits = []

    def _rows_of(self, leaf_visits: Iterable[_Visits]) -> Iterator[_Visits]:
        for probe, leaf in leaf_visits:
            counts = self._row_counts.take(leaf)
            ends, total = counts.cumsum(), counts.sum()
            offsets = self._first_rows.take(leaf) - ends + counts
            for start in range(0, total, _ROWS_PER_BATCH):
                indices = np.arange(start, min(start + _ROWS_PER_BATCH, total))
                visit_idx = ends.searchsorted(indices, side="right")
                yield probe.take(visit_idx), offsets.take(visit_idx) + indices
