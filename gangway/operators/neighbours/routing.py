"""Route batches of probes through an index that is small enough to broadcast.

Each batch is compared with all of a cell's branches in one vectorized step, whereas a join would
produce a row per pair. The routing rules match those of ``DonorIndex``. Missing coordinates are
represented as NaN.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Branches holds one cell's branch metadata by column name. Level maps each cell to its Branches.
Branches = Mapping[str, np.ndarray]
Level = Mapping[str, Branches]

# The branches of a last-level cell, with parallel arrays of probe and matched branch indices.
_Visits = tuple[Branches, np.ndarray, np.ndarray]

_PAIRS_PER_BATCH = 1 << 15
_VISITS_PER_BATCH = 1 << 15


def build_level(branches: pa.Table) -> Level:
    """Group a level's branches by parent cell. A branch's ``name`` is its own cell path."""
    pdf = branches.to_pandas()
    pdf["name"] = pdf["cell"] + "/" + pdf["branch"].astype(str)
    columns = {name: pdf[name].to_numpy() for name in pdf.columns.drop("cell")}
    return {
        cell: {name: column[rows] for name, column in columns.items()}
        for cell, rows in pdf.groupby("cell").indices.items()
    }


class Router:
    """Route one batch of probes through the index ``levels``."""

    def __init__(
        self, probes: pa.RecordBatch, levels: Sequence[Level], axes: Sequence[str]
    ):
        self._probes, self._levels = probes, levels
        self._points = {axis: self._column(axis) for axis in axes}
        self._known, self._target = self._column("known_axes"), self._column("target")

    def tightest(self, k: int) -> Iterator[pa.RecordBatch]:
        """Pair each probe with the home ``cell`` of smallest volume per donor, keeping all ties."""
        min_log_volume = np.full(len(self._probes), np.inf)
        for visits in self._descend():
            np.fmin.at(min_log_volume, visits[1], self._room(visits, k))

        def filter_densest(visits: _Visits) -> _Visits:
            branches, probe, branch = visits
            is_densest = ~(self._room(visits, k) > min_log_volume[probe])
            return branches, probe[is_densest], branch[is_densest]

        return self._batches(map(filter_densest, self._descend()))

    def in_reach(self) -> Iterator[pa.RecordBatch]:
        """Pair each probe with every ``cell`` within its ``reach`` (``radius`` for home cells)."""
        return self._batches(
            self._descend(np.stack([*map(self._column, ("radius", "reach"))]))
        )

    def _column(self, name: str) -> np.ndarray:
        return self._probes[name].to_numpy(zero_copy_only=False)

    def _descend(self, limits: np.ndarray | None = None) -> Iterator[_Visits]:
        """Yield visits to cells within the (home, non-home) ``limits``, or home cells if None."""
        blocks = self._probes["block"].to_pandas()
        stack = [
            (0, block, probe, np.ones(len(probe), bool))
            for block, probe in blocks.groupby(blocks).indices.items()
            if block in self._levels[0]
        ]
        while stack:
            depth, cell, probe, is_home = stack.pop()
            branches = self._levels[depth][cell]
            n_batches = 1 + len(probe) * len(branches["name"]) // _PAIRS_PER_BATCH
            batches = zip(
                np.array_split(probe, n_batches), np.array_split(is_home, n_batches)
            )
            matches = (self._enter(branches, *batch, limits) for batch in batches)
            probe, branch, is_home = map(np.concatenate, zip(*matches))
            if depth + 1 == len(self._levels):
                yield branches, probe, branch
                continue
            order = branch.argsort(kind="stable")
            branch_ids, starts = np.unique(branch[order], return_index=True)
            for branch_id, rows in zip(branch_ids, np.split(order, starts[1:])):
                stack.append(
                    (depth + 1, branches["name"][branch_id], probe[rows], is_home[rows])
                )

    def _enter(
        self,
        branches: Branches,
        probe: np.ndarray,
        is_home: np.ndarray,
        limits: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matching (probe, branch) pairs and whether each is a home branch."""
        shared_axes = branches["offered_axes"] & self._known[probe, None]
        matches = (shared_axes != 0) & (
            branches["offered_axes"] >> self._target[probe, None] & 1 == 1
        )
        is_home, sum_sq = is_home[:, None], 0.0
        for axis, points in self._points.items():
            x = points[probe, None]
            is_home = is_home & ~(
                (x <= branches[f"above_{axis}"]) | (x > branches[f"upto_{axis}"])
            )
            if limits is not None:
                gap = np.fmax(
                    np.fmax(branches[f"low_{axis}"] - x, x - branches[f"high_{axis}"]),
                    0,
                )
                sum_sq = sum_sq + gap * gap
        if limits is None:
            matches &= is_home
        else:
            lower_bound = sum_sq / np.maximum(
                _bit_count(shared_axes, len(self._points)), 1
            )
            matches &= ~(lower_bound > np.where(is_home, *limits[:, probe, None]))
        row, branch = np.nonzero(matches)
        return probe[row], branch, is_home[row, branch]

    def _room(self, visits: _Visits, k: int) -> np.ndarray:
        branches, probe, branch = visits
        n_donors = branches["donors"][branch]
        bounded_axes = branches["closed_axes"][branch]
        log_volume = -np.log(n_donors)
        for axis, points in self._points.items():
            low = branches[f"low_{axis}"][branch]
            high = branches[f"high_{axis}"][branch]
            log_volume += np.log1p(
                np.nan_to_num(np.fmax(high - points[probe], points[probe] - low))
            )
        return np.where(
            (n_donors >= k) & (bounded_axes >> self._target[probe] & 1 == 1),
            log_volume,
            np.inf,
        )

    def _batches(self, visits: Iterator[_Visits]) -> Iterator[pa.RecordBatch]:
        def build_batch(
            chunks: Sequence[tuple[np.ndarray, np.ndarray]],
        ) -> pa.RecordBatch:
            probe, cell = map(np.concatenate, zip(*chunks))
            cell_names = pa.array(cell, self._probes["block"].type)
            return self._probes.take(probe).append_column("cell", cell_names)

        chunks, n_rows = [], 0
        for branches, probe, branch in visits:
            chunks.append((probe, branches["name"][branch]))
            n_rows += len(probe)
            if n_rows >= _VISITS_PER_BATCH:
                yield build_batch(chunks)
                chunks, n_rows = [], 0
        if n_rows:
            yield build_batch(chunks)


def _bit_count(masks: np.ndarray, n_bits: int) -> np.ndarray:
    return sum(masks >> bit & 1 for bit in range(n_bits))
