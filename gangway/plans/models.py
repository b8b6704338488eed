"""Train and validate classifiers on the training dataset."""

from collections.abc import Mapping
from dataclasses import asdict, astuple, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gangway.learning import KEY, LABEL, SEED
from gangway.learning.classifier import Classifier
from gangway.learning.early_stopping import fit_with_early_stopping
from gangway.learning.families import Learner, Settings, get_model_family, build_learner
from gangway.learning.folds import FOLD, NUM_VALIDATION_BUCKETS, with_stratified_fold
from gangway.learning.training_set import TrainingSet
from gangway.learning.validation import (
    build_cv_training_set,
    out_of_fold_predictions,
    with_fold_accuracy,
)
from gangway.plans.matrices import (
    MatrixLayout,
    open_training_set,
    staged_training_matrix,
)
from gangway.plans.passenger_columns import label
from gangway.plans.voting import MEMBER_COLUMNS
from gangway.runtime import create_small_df
from gangway.schema import MEASURES, ROW_ID, VOTE_WEIGHTS
from gangway.sources.tables import read_table

HOLD_OUT_ONE_IN = 5


def select_labelled_measures(train_df: DataFrame) -> DataFrame:
    """Select the label and the raw age and spending columns, which need no preprocessing."""
    return train_df.select(ROW_ID, *MEASURES, label())


def _read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_labelled_measures(read_table(spark, data_dir, "train_passengers"))


def build_ensemble_learners(
    settings: Mapping[str, Settings] | None = None,
    seed: int = SEED,
    max_trees: int | None = None,
) -> list[Learner]:
    """Build the five ensemble members, each from its entry in ``settings`` or its defaults."""
    settings = settings or {}
    for name in settings:
        get_model_family(name)
    return [
        build_learner(name, settings.get(name), seed, max_trees)
        for name in VOTE_WEIGHTS
    ]


def fit_on_matrix(
    learners: list[Learner],
    matrix_df: DataFrame,
    layout: MatrixLayout,
    weights: Mapping[str, float] | None = None,
    origin: str | None = None,
) -> Classifier:
    """Fit on the full training matrix, recording its layout and source run on the classifier."""
    training_set = TrainingSet.of(matrix_df, ROW_ID, list(layout.features))
    preparation = {"layout": asdict(layout), "origin": origin}
    return replace(
        Classifier.fit(learners, training_set, weights), preparation=preparation
    )


def fit_with_holdout(
    spark: SparkSession,
    data_dir: str,
    model_name: str,
    settings: Settings | None = None,
) -> DataFrame:
    """Fit a model on the numeric columns with a 20% holdout, then score every row."""
    learner = build_learner(model_name, settings)
    is_holdout = col(ROW_ID) % HOLD_OUT_ONE_IN == 0
    df = _read_measures(spark, data_dir)
    classifier = Classifier.fit(
        [learner], TrainingSet.of(df.where(~is_holdout), ROW_ID, MEASURES)
    )
    return classifier.predict(df).select(
        ROW_ID, is_holdout.alias("held_out"), LABEL, "probability", "prediction"
    )


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest, and score it on held-out passengers."""
    return fit_with_holdout(spark, data_dir, "random_forest")


def fit_boost_classic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train depth-limited boosted trees, and score them on held-out passengers."""
    return fit_with_holdout(spark, data_dir, "boost_classic")


def fit_boost_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees with sampling and a class weight, and score them on held-out rows."""
    return fit_with_holdout(spark, data_dir, "boost_weighted")


def fit_boost_leaf_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees with a maximum leaf count, and score them on held-out passengers."""
    return fit_with_holdout(spark, data_dir, "boost_leaf_limited")


def fit_boost_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on finely binned features, and score them on held-out passengers."""
    return fit_with_holdout(spark, data_dir, "boost_histogram")


def boost_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boost until accuracy on a 10% validation split plateaus, and return the learning curve."""
    training_set = TrainingSet.of(_read_measures(spark, data_dir), ROW_ID, MEASURES)
    booster = fit_with_early_stopping(
        training_set, validates=col(KEY) % NUM_VALIDATION_BUCKETS == 0
    )
    return create_small_df(
        spark,
        [(*astuple(point), point == booster.best) for point in booster.curve],
        "round_no int, validation_rows bigint, train_loss double, validation_accuracy double, "
        "is_best boolean",
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every training row to one of five shuffled folds, stratified by label."""
    return with_stratified_fold(
        _read_measures(spark, data_dir).select(ROW_ID, LABEL), ROW_ID
    )


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "random_forest",
    settings: Settings | None = None,
) -> DataFrame:
    """Return out-of-fold predictions from five-fold CV, with per-fold and mean accuracy."""
    learner = build_learner(model_name, settings)
    training_set = build_cv_training_set(
        _read_measures(spark, data_dir), ROW_ID, MEASURES
    )
    predictions_df = out_of_fold_predictions([learner], training_set).withColumnRenamed(
        KEY, ROW_ID
    )
    return with_fold_accuracy(predictions_df.select(ROW_ID, LABEL, FOLD, "prediction"))


def cross_validate_ensemble(
    spark: SparkSession, data_dir: str, settings: Mapping[str, Settings] | None = None
) -> DataFrame:
    """Return out-of-fold probabilities per member and for the soft vote, to evaluate blending."""
    learners = build_ensemble_learners(settings)
    training_set = build_cv_training_set(
        _read_measures(spark, data_dir), ROW_ID, MEASURES
    )
    return out_of_fold_predictions(learners, training_set, VOTE_WEIGHTS).select(
        col(KEY).alias(ROW_ID),
        LABEL,
        FOLD,
        *MEMBER_COLUMNS,
        "probability",
        "prediction"
    )


def fit_voting_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping[str, Settings] | None = None,
) -> DataFrame:
    """Fit the ensemble on the training matrix, save it as one model and score every row."""
    learners = build_ensemble_learners(settings)
    train_df, workspace = open_training_set(spark, data_dir, output_dir)
    layout = MatrixLayout.of(train_df)
    matrix_df = staged_training_matrix(train_df, layout, workspace)
    ensemble = fit_on_matrix(learners, matrix_df, layout, VOTE_WEIGHTS)
    ensemble.save(spark, workspace.result_path("model"))
    scored_df = ensemble.predict(matrix_df)
    return scored_df.select(ROW_ID, LABEL, *MEMBER_COLUMNS, "probability", "prediction")


def feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the training matrix's features by impurity-based random forest importance."""
    train_df, workspace = open_training_set(spark, data_dir, output_dir)
    layout = MatrixLayout.of(train_df)
    matrix_df = staged_training_matrix(train_df, layout, workspace)
    importances = fit_on_matrix(
        [build_learner("random_forest")], matrix_df, layout
    ).feature_importances()
    ranked_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )
    return create_small_df(
        spark,
        [
            (feature, importances[feature], rank)
            for rank, feature in enumerate(ranked_features, start=1)
        ],
        "feature string, importance double, importance_rank int",
    )
