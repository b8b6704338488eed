"""Train multiple random forests and boosters in shared passes over the data."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit

from gangway.learning.binned.ensemble import TreeEnsemble
from gangway.learning.binned.kernels import FOREST, GRADIENT, Tree
from gangway.learning.binned.rows import BinnedRows
from gangway.learning.binned.splits import GrowingTree, TreePlan
from gangway.learning.curve import CurvePoint, should_stop_early
from gangway.learning.training_set import TrainingSet
from gangway.operators.columns import InvalidTableError
from gangway.runtime import get_shared_dir

# Histogram cell budget that limits how many forest trees are grown concurrently.
_MAX_FOREST_CELLS_PER_PASS = 1 << 19

# Above this many total tree levels, MLlib takes minutes to fit a booster even on small data.
_MAX_MLLIB_LEVELS = 500


def exceeds_mllib_limits(plan: TreePlan, training_set: TrainingSet) -> bool:
    has_too_many_levels = (
        plan.method != FOREST and plan.trees * plan.depth > _MAX_MLLIB_LEVELS
    )
    return has_too_many_levels or training_set.is_large


def _normalize_gains(gains: np.ndarray) -> np.ndarray:
    return gains / (gains.sum() or 1)


class _FitState:
    """Training state for one plan: its completed and in-progress trees."""

    def __init__(self, plan: TreePlan, features: int):
        self.plan, self._features = plan, features
        self.boosts = plan.method != FOREST
        self.growing: list[GrowingTree] = []
        self._grown: dict[int, tuple[Tree, np.ndarray]] = {}
        self._curve: list[CurvePoint] = []

    @property
    def awaits_progress(self) -> bool:
        return self.plan.patience is not None and len(self._curve) < len(self._grown)

    @property
    def is_done(self) -> bool:
        stopped_early = bool(self._curve) and should_stop_early(
            self._curve, self.plan.patience
        )
        return stopped_early or (
            len(self._grown) == self.plan.trees and not self.awaits_progress
        )

    def plant(self, max_cells: int) -> None:
        cells_per_tree = (
            self._features * self.plan.bins * 2 ** max(self.plan.depth - 2, 0)
        )
        max_concurrent = 1 if self.boosts else max(1, max_cells // cells_per_tree)
        num_done = len(self._grown)
        tree_ids = range(
            num_done + len(self.growing),
            min(num_done + max_concurrent, self.plan.trees),
        )
        self.growing += [
            GrowingTree(self.plan, tree_id, self._features) for tree_id in tree_ids
        ]

    def keep(self, tree: GrowingTree) -> Tree:
        self.growing.remove(tree)
        self._grown[tree.number] = tree.finish()
        return self._grown[tree.number][0]

    def note_progress(
        self, num_train: float, loss: float, num_val: float, num_correct: float
    ) -> None:
        accuracy = num_correct / num_val if num_val else None
        self._curve.append(
            CurvePoint(len(self._grown), int(num_val), loss / num_train, accuracy)
        )

    def ensemble(self, edges: Sequence[np.ndarray]) -> TreeEnsemble:
        """Build the final model, converting split thresholds from bin indices to bin edges."""
        thresholds = np.array([np.pad(e, (0, self.plan.bins - len(e))) for e in edges])
        trees, gains = zip(*(self._grown[tree_id] for tree_id in sorted(self._grown)))
        importances = _normalize_gains(
            sum(gains if self.plan.method == GRADIENT else map(_normalize_gains, gains))
        )
        trees = [
            tree._replace(cut=thresholds[tree.feature, tree.cut]) for tree in trees
        ]
        return TreeEnsemble(self.plan.method, trees, importances.tolist(), self._curve)


def _grow_one_level(fits: dict[int, _FitState], binned_rows: BinnedRows) -> None:
    """Grow the in-progress trees of all fits by one level, in a single pass over the data."""
    booster_ids = [fit_id for fit_id, fit in fits.items() if fit.boosts]
    eval_ids = [fit_id for fit_id, fit in fits.items() if fit.awaits_progress]
    for fit in fits.values():
        fit.plant(_MAX_FOREST_CELLS_PER_PASS // max(1, len(fits) - len(booster_ids)))
    growing = [(fit_id, tree) for fit_id, fit in fits.items() for tree in fit.growing]
    sums = binned_rows.sums(
        booster_ids, eval_ids, [tree.request(fit_id) for fit_id, tree in growing]
    )
    for fit_id, metrics in zip(eval_ids, sums):
        fits[fit_id].note_progress(*metrics.tolist())
    for (fit_id, tree), histograms in zip(growing, sums[len(eval_ids) :]):
        if fits[fit_id].is_done:
            continue
        tree.split(histograms)
        if tree.is_grown:
            completed_tree = fits[fit_id].keep(tree)
            if fit_id in booster_ids:
                binned_rows.add_tree(fit_id, completed_tree)


def fit_ensembles(
    training_set: TrainingSet,
    plans: Sequence[TreePlan],
    is_validation: Column | None = None,
) -> Iterator[tuple[int, TreeEnsemble]]:
    """Fit all plans, yielding ``(plan index, model)`` as each one completes.

    Rows where ``is_validation`` is true are held out from training. Each model is independent of
    the other plans and of how the rows are partitioned.
    """
    is_train = lit(True) if is_validation is None else ~is_validation
    if training_set.rows.where(is_train).isEmpty():
        raise InvalidTableError("There are no rows to train on")
    get_shared_dir(training_set.rows.sparkSession)
    binned_rows = BinnedRows(training_set, is_train, *(plan.bins for plan in plans))
    fits = {
        fit_id: _FitState(plan, len(training_set.features))
        for fit_id, plan in enumerate(plans)
    }
    try:
        while fits:
            _grow_one_level(fits, binned_rows)
            for fit_id in [fit_id for fit_id, fit in fits.items() if fit.is_done]:
                yield fit_id, fits.pop(fit_id).ensemble(
                    binned_rows.edges[plans[fit_id].bins]
                )
    finally:
        binned_rows.release()


def fit_ensemble(
    training_set: TrainingSet, plan: TreePlan, is_validation: Column | None = None
) -> TreeEnsemble:
    """Fit a single plan. See ``fit_ensembles``."""
    ((_, ensemble),) = fit_ensembles(training_set, [plan], is_validation)
    return ensemble
