"""Gradient boosting with early stopping on validation accuracy.

MLlib's booster has no warm start, and can only stop on the first increase in loss. To monitor
accuracy with patience, each round here fits one MLlib regression tree to the Newton step of
the logistic loss (Friedman, Hastie and Tibshirani, "Additive Logistic Regression", 2000).
For large tables or many rounds, the same kind of trees are trained on binned rows instead.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, lit, log1p, when

from gangway.functions import alias_columns
from gangway.functions.voting import is_correct
from gangway.learning import KEY, LABEL, SEED
from gangway.learning.binned.ensemble import TreeEnsemble
from gangway.learning.binned.growth import (
    fit_ensemble,
    fit_ensembles,
    exceeds_mllib_limits,
)
from gangway.learning.binned.kernels import MIN_HESSIAN, NEWTON
from gangway.learning.binned.splits import TreePlan
from gangway.learning.curve import CurvePoint, best_point, should_stop_early
from gangway.learning.folds import IS_VALIDATION, with_validation_flag
from gangway.learning.training_set import TrainingSet
from gangway.operators.columns import InvalidTableError
from gangway.runtime import materialize, run_concurrently
from gangway.sources.files import HadoopDirectory

# Re-evaluating a few trees on every pass is cheaper than materializing all rows after each tree.
_TREES_PER_CHECKPOINT = 5

_METADATA_FILE = "booster.json"
_MAX_CONCURRENT_TREE_FILES = 8


@dataclass(frozen=True)
class EarlyStoppingPlan:
    """Boosting hyperparameters. Training stops after ``patience`` rounds without improvement."""

    max_rounds: int = 100
    patience: int = 10
    learning_rate: float = 0.3
    max_depth: int = 5
    min_leaf_rows: int = 20
    max_bins: int = 64
    seed: int = SEED

    @property
    def tree_plan(self) -> TreePlan:
        tree_params = (
            self.max_rounds,
            self.max_depth,
            self.min_leaf_rows,
            self.seed,
            self.max_bins,
        )
        return TreePlan(
            NEWTON, *tree_params, self.learning_rate, patience=self.patience
        )


def _probability() -> Column:
    return 1 / (1 + exp(-col("margin")))


def _logistic_loss() -> Column:
    margin = col("margin")
    return greatest(margin, lit(0.0)) - margin * col(LABEL) + log1p(exp(-F.abs(margin)))


def _add_tree_prediction(
    df: DataFrame, tree: DecisionTreeRegressionModel, learning_rate: float
) -> DataFrame:
    updated_margin = col("margin") + learning_rate * col("step")
    return tree.transform(df).withColumn("margin", updated_margin).drop("step")


@dataclass(frozen=True)
class StoppedBooster:
    """A booster trained with early stopping: all of its fitted trees and its learning curve."""

    trees: Sequence[DecisionTreeRegressionModel]
    learning_rate: float
    curve: Sequence[CurvePoint]

    @property
    def best(self) -> CurvePoint:
        """The earliest point with the highest validation accuracy."""
        return best_point(self.curve)

    def with_probability(self, features_df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of class 1 to rows that have a feature vector."""
        scored_df = features_df.withColumn("margin", lit(0.0))
        for tree in self.trees:
            scored_df = _add_tree_prediction(scored_df, tree, self.learning_rate)
        return scored_df.select(*features_df.columns, _probability().alias(output_col))

    def feature_shares(self) -> np.ndarray:
        return np.mean(
            [tree.featureImportances.toArray() for tree in self.trees], axis=0
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_tasks = (
            partial(tree.save, f"{path}/{i}") for i, tree in enumerate(self.trees)
        )
        run_concurrently(spark, save_tasks, _MAX_CONCURRENT_TREE_FILES)
        metadata = {
            "learning_rate": self.learning_rate,
            "curve": list(map(asdict, self.curve)),
        }
        HadoopDirectory(spark, path).write_json(_METADATA_FILE, metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StoppedBooster":
        metadata = HadoopDirectory(spark, path).read_json(_METADATA_FILE)
        curve = [CurvePoint(**point) for point in metadata["curve"]]
        tree_paths = (f"{path}/{i}" for i in range(len(curve)))
        load_tasks = (
            partial(DecisionTreeRegressionModel.load, tree_path)
            for tree_path in tree_paths
        )
        trees = run_concurrently(spark, load_tasks, _MAX_CONCURRENT_TREE_FILES)
        return cls(trees, metadata["learning_rate"], curve)


def fit_with_early_stopping(
    training: TrainingSet,
    validates: Column,
    plan: EarlyStoppingPlan = EarlyStoppingPlan(),
) -> StoppedBooster | TreeEnsemble:
    """Fit a booster on the rows where ``validates`` is false, monitoring accuracy on the rest."""
    if exceeds_mllib_limits(plan.tree_plan, training):
        return fit_ensemble(training, plan.tree_plan, validates)
    regressor = DecisionTreeRegressor(
        labelCol="newton_step",
        weightCol="curvature",
        predictionCol="step",
        maxDepth=plan.max_depth,
        minInstancesPerNode=plan.min_leaf_rows,
        maxBins=plan.max_bins,
        seed=plan.seed,
    )
    probability = _probability()
    hessian = greatest(probability * (1 - probability), lit(MIN_HESSIAN))
    targets = {
        "curvature": hessian,
        "newton_step": (col(LABEL) - probability) / hessian,
    }
    correct = is_correct(probability > 0.5, LABEL).cast("int")
    metrics = {
        "validation_rows": count(when(validates, 1)),
        "train_loss": avg(when(~validates, _logistic_loss())),
        "validation_accuracy": avg(when(validates, correct)),
    }

    df = training.rows.withColumn("margin", lit(0.0))
    trees, curve = [], []
    for round_no in range(1, plan.max_rounds + 1):
        trees.append(regressor.fit(df.where(~validates).withColumns(targets)))
        df = _add_tree_prediction(df, trees[-1], plan.learning_rate)
        if round_no % _TREES_PER_CHECKPOINT == 0:
            df = materialize(df)
        curve.append(
            CurvePoint(round_no, **df.agg(*alias_columns(metrics)).first().asDict())
        )
        if should_stop_early(curve, plan.patience):
            break
    return StoppedBooster(trees, plan.learning_rate, curve)


def _with_validation_split(training: TrainingSet, seed: int) -> TrainingSet:
    if training.rows.limit(2).count() < 2:
        raise InvalidTableError(
            "Early stopping needs rows to set aside, and others to train on"
        )
    return replace(training, rows=with_validation_flag(training.rows, KEY, seed))


def fit_with_holdout(
    training: TrainingSet, plan: EarlyStoppingPlan
) -> StoppedBooster | TreeEnsemble:
    """Fit a booster with early stopping on a stratified 10% holdout set."""
    if exceeds_mllib_limits(plan.tree_plan, training):
        ((_, booster),) = fit_boosted_ensembles(training, [plan])
        return booster
    flagged_set = _with_validation_split(training, plan.seed)
    return fit_with_early_stopping(flagged_set.stored(), col(IS_VALIDATION), plan)


def fit_boosted_ensembles(
    training: TrainingSet, plans: Sequence[EarlyStoppingPlan]
) -> Iterator[tuple[int, TreeEnsemble]]:
    """Run ``fit_ensembles`` for plans that share a seed, and therefore a validation split."""
    (seed,) = {plan.seed for plan in plans}
    flagged_set = _with_validation_split(
        replace(training, rows=training.rows.drop("features")), seed
    )
    return fit_ensembles(
        flagged_set, [plan.tree_plan for plan in plans], col(IS_VALIDATION)
    )
