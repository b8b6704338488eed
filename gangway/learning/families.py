"""The five model families: their default hyperparameters, search spaces and MLlib estimators.

The four boosters are presets of one algorithm, MLlib's gradient-boosted trees on logistic loss.
MLlib grows trees level-wise and has no leaf regularization, so some settings are translated:

- ``max_leaves`` becomes the maximum depth at which a full tree stays within that many leaves.
- ``min_split_rows`` requires half as many rows in each child.
- ``min_child_weight``, a leaf's minimum sum of p(1 - p), requires four rows per unit, since each
  row contributes at most 0.25.
- ``column_share`` samples features per node rather than per tree.

``early_stopping`` holds out 10% of each class, and fits MLlib trees one at a time until the
validation accuracy has not improved for ten rounds (see the ``early_stopping`` module).

Large tables and boosters with many rounds use the ``binned`` package, with the same translations.

``l1``, ``l2`` and ``min_gain`` have no equivalent and are rejected rather than ignored.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import Column
from pyspark.sql.functions import col, when

from gangway.learning import LABEL, SEED
from gangway.learning.binned.ensemble import TreeEnsemble
from gangway.learning.binned.growth import fit_ensemble, exceeds_mllib_limits
from gangway.learning.binned.kernels import FOREST, GRADIENT
from gangway.learning.binned.splits import TreePlan
from gangway.learning.early_stopping import (
    StoppedBooster,
    EarlyStoppingPlan,
    fit_with_holdout,
)
from gangway.learning.spaces import Choice, FloatRange, SearchSpace, IntRange
from gangway.learning.training_set import TrainingSet

Settings = Mapping[str, Any]

_MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class ModelFamily:
    """A type of classifier, with its default hyperparameters and search space."""

    defaults: Settings
    space: SearchSpace
    boosted: bool = True


MODEL_FAMILIES = {
    "random_forest": ModelFamily(
        boosted=False,
        defaults={"trees": 30, "max_depth": 7, "min_leaf_rows": 5},
        space={
            "trees": IntRange(50, 500),
            "max_depth": IntRange(3, 20),
            "min_split_rows": IntRange(2, 20),
            "min_leaf_rows": IntRange(1, 10),
            "bootstrap": Choice((True, False)),
            "criterion": Choice(("gini", "entropy")),
            "max_leaves": IntRange(10, 100),
        },
    ),
    "boost_leaf_limited": ModelFamily(
        defaults={
            "trees": 15,
            "learning_rate": 0.3,
            "max_leaves": 32,
            "min_leaf_rows": 20,
            "column_share": 0.9,
        },
        space={
            "trees": IntRange(50, 500),
            "max_depth": IntRange(-1, 15),
            "learning_rate": FloatRange(0.01, 0.3),
            "max_leaves": IntRange(2, 256),
            "min_leaf_rows": IntRange(5, 100),
            "row_share": FloatRange(0.5, 1.0),
            "column_share": FloatRange(0.5, 1.0),
        },
    ),
    "boost_weighted": ModelFamily(
        defaults={
            "trees": 18,
            "max_depth": 4,
            "learning_rate": 0.3,
            "row_share": 0.8,
            "column_share": 0.8,
            "positive_weight": 0.9,
        },
        space={
            "trees": IntRange(50, 500),
            "max_depth": IntRange(3, 15),
            "learning_rate": FloatRange(0.01, 0.3),
            "row_share": FloatRange(0.5, 1.0),
            "column_share": FloatRange(0.5, 1.0),
            "positive_weight": FloatRange(0.5, 1.0),
            "min_child_weight": IntRange(1, 10),
        },
    ),
    "boost_histogram": ModelFamily(
        defaults={
            "trees": 18,
            "max_depth": 4,
            "learning_rate": 0.3,
            "min_leaf_rows": 20,
            "max_bins": 128,
        },
        space={
            "learning_rate": FloatRange(0.01, 0.3, log=True),
            "trees": IntRange(100, 1000),
            "max_leaves": IntRange(10, 255),
            "max_depth": IntRange(3, 15),
            "min_leaf_rows": IntRange(10, 200),
            "max_bins": IntRange(50, 255),
            "early_stopping": Choice((True, False)),
        },
    ),
    "boost_classic": ModelFamily(
        defaults={"trees": 22, "max_depth": 3, "learning_rate": 0.3},
        space={
            "trees": IntRange(50, 500, step=50),
            "learning_rate": FloatRange(0.01, 0.3, log=True),
            "max_depth": IntRange(2, 10),
            "row_share": FloatRange(0.5, 1.0),
            "min_split_rows": IntRange(2, 20),
            "min_leaf_rows": IntRange(1, 20),
        },
    ),
}


def get_model_family(name: str) -> ModelFamily:
    if name not in MODEL_FAMILIES:
        raise ValueError(
            f"Unknown model {name!r}; choose from {', '.join(MODEL_FAMILIES)}"
        )
    return MODEL_FAMILIES[name]


@dataclass(frozen=True)
class Learner:
    """An unfitted classifier: an MLlib estimator and its helper columns, or an early stopping plan.

    ``tree_plan`` describes the estimator's trees, if they can also be trained on binned rows.
    """

    name: str
    settings: Settings
    estimator: Estimator | EarlyStoppingPlan
    helper_columns: Mapping[str, Column] = field(default_factory=dict)
    tree_plan: TreePlan | None = None

    def shares_passes(self, training: TrainingSet) -> bool:
        return self.tree_plan is not None and exceeds_mllib_limits(
            self.tree_plan, training
        )

    def fit(self, training: TrainingSet) -> Transformer | StoppedBooster | TreeEnsemble:
        if isinstance(self.estimator, EarlyStoppingPlan):
            return fit_with_holdout(training, self.estimator)
        if self.shares_passes(training):
            return fit_ensemble(training, self.tree_plan)
        if training.is_large:
            training = training.stored()
        # Fitting transfers the estimator's params to the JVM, so concurrent fits each use a copy.
        return self.estimator.copy().fit(
            training.rows.withColumns(dict(self.helper_columns))
        )


def group_learners(
    learners: Sequence[Learner], training: TrainingSet
) -> list[list[int]]:
    """Group the indices of learners that can be fitted in the same passes over the data."""
    groups: dict[tuple[str, int], list[int]] = {}
    for i, learner in enumerate(learners):
        group_key = ("all rows", 0) if learner.shares_passes(training) else ("alone", i)
        plan = learner.estimator
        if isinstance(plan, EarlyStoppingPlan) and exceeds_mllib_limits(
            plan.tree_plan, training
        ):
            group_key = ("rows set aside", plan.seed)
        groups.setdefault(group_key, []).append(i)
    return list(groups.values())


def _resolve_max_depth(settings: Settings) -> int:
    limits = [_MAX_TREE_DEPTH]
    if settings.get("max_depth", 0) >= 1:
        limits.append(settings["max_depth"])
    if "max_leaves" in settings:
        limits.append(int(math.log2(settings["max_leaves"])))
    return min(limits)


def _resolve_min_leaf_rows(settings: Settings) -> int:
    return max(
        settings.get("min_leaf_rows", 1),
        math.ceil(settings.get("min_split_rows", 2) / 2),
        math.ceil(4 * settings.get("min_child_weight", 0)),
    )


def _resolve_settings(
    name: str, settings: Settings | None, max_trees: int | None
) -> Settings:
    family = get_model_family(name)
    if unknown := sorted(set(settings or {}) - set(family.space)):
        raise ValueError(
            f"{name} has no setting {', '.join(unknown)}; choose from {', '.join(family.space)}"
        )
    resolved = {**family.defaults, **(settings or {})}
    if max_trees is not None:
        resolved["trees"] = min(resolved["trees"], max_trees)
    return resolved


def effective_tree_params(
    name: str, settings: Settings, max_trees: int | None = None
) -> dict[str, int]:
    """Translate settings into maximum ``trees``, maximum ``depth`` and minimum ``leaf_rows``."""
    settings = _resolve_settings(name, settings, max_trees)
    depth = _resolve_max_depth(settings)
    leaf_rows = _resolve_min_leaf_rows(settings)
    return {"trees": settings["trees"], "depth": depth, "leaf_rows": leaf_rows}


def estimate_data_passes(name: str, settings: Settings) -> int:
    """Estimate a fit's maximum data passes: one per tree level, shared by all trees in a forest."""
    tree_params = effective_tree_params(name, settings)
    return tree_params["depth"] * (
        tree_params["trees"] if get_model_family(name).boosted else 1
    )


def _build_tree_plan(name: str, settings: Settings, seed: int) -> TreePlan:
    boosted = get_model_family(name).boosted
    optional_keys = ("learning_rate", "row_share", "column_share", "positive_weight")
    return TreePlan(
        GRADIENT if boosted else FOREST,
        **effective_tree_params(name, settings),
        seed=seed,
        bins=settings.get("max_bins", 32),
        bootstrap=settings.get("bootstrap", not boosted),
        criterion=settings.get("criterion", "gini").lower(),
        **{key: settings[key] for key in optional_keys if key in settings},
    )


def build_learner(
    name: str,
    settings: Settings | None = None,
    seed: int = SEED,
    max_trees: int | None = None,
) -> Learner:
    """Build a learner for a model family. ``max_trees`` optionally caps the ``trees`` setting."""
    settings = _resolve_settings(name, settings, max_trees)
    if settings.get("early_stopping"):
        plan = EarlyStoppingPlan(
            max_rounds=settings["trees"],
            learning_rate=settings["learning_rate"],
            max_depth=_resolve_max_depth(settings),
            min_leaf_rows=_resolve_min_leaf_rows(settings),
            max_bins=settings["max_bins"],
            seed=seed,
        )
        return Learner(name, settings, plan)

    tree_options = {
        "labelCol": LABEL,
        "maxDepth": _resolve_max_depth(settings),
        "minInstancesPerNode": _resolve_min_leaf_rows(settings),
        "seed": seed,
    }
    if not get_model_family(name).boosted:
        forest = RandomForestClassifier(
            numTrees=settings["trees"],
            bootstrap=settings.get("bootstrap", True),
            impurity=settings.get("criterion", "gini"),
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            **tree_options,
        )
        return Learner(
            name, settings, forest, tree_plan=_build_tree_plan(name, settings, seed)
        )

    booster = GBTClassifier(
        maxIter=settings["trees"],
        stepSize=settings["learning_rate"],
        subsamplingRate=settings.get("row_share", 1.0),
        featureSubsetStrategy=str(float(settings.get("column_share", 1))),
        maxBins=settings.get("max_bins", 32),
        **tree_options,
    )
    helper_columns = {}
    if "positive_weight" in settings:
        booster.setWeightCol("weight")
        helper_columns["weight"] = when(
            col(LABEL) == 1, settings["positive_weight"]
        ).otherwise(1.0)
    return Learner(
        name, settings, booster, helper_columns, _build_tree_plan(name, settings, seed)
    )
