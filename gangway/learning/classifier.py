"""Fitted classifiers: a single model or a weighted soft-voting ensemble."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gangway.functions.numeric import above_flag
from gangway.functions.voting import weighted_mean_probability, member_column
from gangway.learning.binned.ensemble import TreeEnsemble, with_probabilities
from gangway.learning.binned.growth import fit_ensembles
from gangway.learning.early_stopping import (
    StoppedBooster,
    EarlyStoppingPlan,
    fit_boosted_ensembles,
)
from gangway.learning.families import Learner, Settings, group_learners
from gangway.learning.training_set import (
    FEATURE_VALUES,
    TrainingSet,
    with_feature_vector,
)
from gangway.runtime import run_concurrently
from gangway.sources.files import HadoopDirectory
from gangway.sources.store import VersionedOutput

_METADATA_FILE = "classifier.json"


@dataclass(frozen=True)
class Member:
    """A fitted ensemble member, with its name and hyperparameters."""

    name: str
    settings: Settings
    model: Transformer | StoppedBooster | TreeEnsemble

    @classmethod
    def fit(cls, learner: Learner, training: TrainingSet) -> "Member":
        return cls(learner.name, learner.settings, learner.fit(training))

    @classmethod
    def fit_team(
        cls, learners: Sequence[Learner], group: Sequence[int], training: TrainingSet
    ) -> Iterator[tuple[int, "Member"]]:
        """Fit a group from ``group_learners``, yielding (learner index, member) as each ends."""
        if len(group) == 1:
            yield group[0], cls.fit(learners[group[0]], training)
            return
        if isinstance(learners[group[0]].estimator, EarlyStoppingPlan):
            fitted = fit_boosted_ensembles(
                training, [learners[i].estimator for i in group]
            )
        else:
            fitted = fit_ensembles(training, [learners[i].tree_plan for i in group])
        for plan_index, model in fitted:
            learner = learners[group[plan_index]]
            yield group[plan_index], cls(learner.name, learner.settings, model)

    def with_probability(self, features_df: DataFrame) -> DataFrame:
        """Add ``p_<name>``, the probability of class 1, to rows that have a feature vector."""
        output_col = member_column(self.name)
        if isinstance(self.model, StoppedBooster | TreeEnsemble):
            return self.model.with_probability(features_df, output_col)
        columns = {
            "probabilityCol": output_col,
            "rawPredictionCol": "",
            "predictionCol": "",
        }
        param_map = {
            self.model.getParam(name): column for name, column in columns.items()
        }
        scored_df = self.model.transform(features_df, param_map)
        return scored_df.withColumn(output_col, vector_to_array(col(output_col))[1])

    def feature_shares(self) -> np.ndarray:
        if isinstance(self.model, StoppedBooster | TreeEnsemble):
            return self.model.feature_shares()
        return self.model.featureImportances.toArray()

    def save(self, spark: SparkSession, directory: str) -> None:
        if isinstance(self.model, StoppedBooster | TreeEnsemble):
            self.model.save(spark, f"{directory}/{self.name}")
        else:
            PipelineModel([self.model]).save(f"{directory}/{self.name}")

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, name: str, settings: Settings
    ) -> "Member":
        if TreeEnsemble.is_saved_at(spark, f"{directory}/{name}"):
            return cls(name, settings, TreeEnsemble.load(spark, f"{directory}/{name}"))
        if settings.get("early_stopping"):
            return cls(
                name, settings, StoppedBooster.load(spark, f"{directory}/{name}")
            )
        return cls(name, settings, PipelineModel.load(f"{directory}/{name}").stages[0])


def fit_members(
    learners: Sequence[Learner], subsets: Sequence[TrainingSet]
) -> list[list[Member]]:
    """Fit every learner on each subset of one training set, and return one list per subset."""
    fitted: list[dict[int, Member]] = [{} for _ in subsets]
    subsets[0].run_fits(
        partial(members.update, Member.fit_team(learners, group, subset))
        for group in group_learners(learners, subsets[0])
        for members, subset in zip(fitted, subsets)
    )
    return [[members[i] for i in range(len(learners))] for members in fitted]


@dataclass(frozen=True)
class Classifier:
    """A soft-voting ensemble: fitted members, their weights and the feature order.

    ``preparation`` is saved with the model and holds the preprocessing metadata needed to rebuild
    the features at scoring time.
    """

    members: Sequence[Member]
    weights: Mapping[str, float]
    features: Sequence[str]
    preparation: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        learners: Sequence[Learner],
        training: TrainingSet,
        weights: Mapping[str, float] | None = None,
    ) -> "Classifier":
        """Fit every learner on all of ``training``. Members are weighted equally by default."""
        weights = resolve_vote_weights(learners, weights)
        (members,) = fit_members(learners, [training])
        return cls(members, weights, training.features)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add each member's ``p_<name>``, the blended ``probability`` and the 0/1 ``prediction``.

        Features are selected by name, and a missing feature column raises an error. Rows are
        scored independently, so ``df`` may be a streaming DataFrame.
        """
        return self.predict_vectors(with_feature_vector(df, self.features))

    def predict_vectors(self, features_df: DataFrame) -> DataFrame:
        """Like ``predict``, for rows whose feature vector is already assembled."""
        models = {member_column(member.name): member.model for member in self.members}
        if all(isinstance(model, TreeEnsemble) for model in models.values()):
            features_df = with_probabilities(features_df, models)
        else:
            for member in self.members:
                features_df = member.with_probability(features_df)
        return (
            features_df.drop("features", FEATURE_VALUES)
            .withColumn("probability", weighted_mean_probability(self.weights))
            .withColumn("prediction", above_flag("probability", 0.5))
        )

    def feature_importances(self) -> dict[str, float]:
        """Return the weighted average of the members' impurity-based feature importances."""
        total_weight = sum(self.weights.values())
        importances = sum(
            member.feature_shares() * (self.weights[member.name] / total_weight)
            for member in self.members
        )
        return dict(zip(self.features, importances.tolist()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the members, weights and feature order as a new version of ``path``."""
        metadata = {
            "features": list(self.features),
            "weights": dict(self.weights),
            "settings": {member.name: dict(member.settings) for member in self.members},
            "preparation": dict(self.preparation),
        }
        with VersionedOutput(spark, path).writing() as directory:
            run_concurrently(
                spark,
                (partial(member.save, spark, directory) for member in self.members),
            )
            HadoopDirectory(spark, directory).write_json(_METADATA_FILE, metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load the latest version saved at ``path``."""
        directory = VersionedOutput(spark, path).latest()
        metadata = HadoopDirectory(spark, directory).read_json(_METADATA_FILE)
        member_specs = metadata["settings"].items()
        members = run_concurrently(
            spark,
            (partial(Member.load, spark, directory, *spec) for spec in member_specs),
        )
        features = tuple(metadata["features"])
        return cls(members, metadata["weights"], features, metadata["preparation"])


def resolve_vote_weights(
    learners: Sequence[Learner], weights: Mapping[str, float] | None
) -> dict[str, float]:
    """Validate and return one voting weight per learner, defaulting to equal weights."""
    names = [learner.name for learner in learners]
    weights = dict.fromkeys(names, 1.0) if weights is None else dict(weights)
    if sorted(weights) != sorted(names):
        raise ValueError(
            f"Expected distinct members, and one weight for each of {names}"
        )
    if min(weights.values(), default=0) < 0 or not any(weights.values()):
        raise ValueError("No weight may be negative, and at least one must be positive")
    return weights
