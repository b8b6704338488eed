"""Cross-validation: out-of-fold predictions and accuracy metrics."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from gangway.functions.voting import is_correct
from gangway.learning import LABEL, SEED
from gangway.learning.classifier import (
    Classifier,
    Member,
    fit_members,
    resolve_vote_weights,
)
from gangway.learning.families import Learner
from gangway.learning.folds import FOLD, NUM_FOLDS, with_stratified_fold
from gangway.learning.training_set import TrainingSet
from gangway.runtime import materialize_with_metrics, resolve_output_dir
from gangway.settings import MLLIB_ROWS
from gangway.sources.store import Table


def build_cv_training_set(
    df: DataFrame,
    row_key: str,
    features: Sequence[str],
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    passthrough_cols: Sequence[str] = (),
) -> TrainingSet:
    """Build a training set with a stratified fold column and the ``passthrough_cols`` features."""
    folds_df = with_stratified_fold(
        df.select(row_key, *features, LABEL), row_key, folds, seed
    )
    spark = df.sparkSession
    if df.count() > MLLIB_ROWS.value(spark):
        # Every fold scans a large table several times, which is much cheaper in columnar storage.
        folds_df = Table(spark, resolve_output_dir(spark, None)).replace(folds_df)
    return TrainingSet.of(folds_df, row_key, features, carry=[FOLD, *passthrough_cols])


def exclude_fold(training_set: TrainingSet, fold: int) -> TrainingSet:
    return replace(training_set.where(col(FOLD) != fold), parts=NUM_FOLDS)


def fit_excluding_fold(
    learner: Learner, training_set: TrainingSet, fold: int
) -> Member:
    return Member.fit(learner, exclude_fold(training_set, fold))


def out_of_fold_predictions(
    learners: Sequence[Learner],
    training_set: TrainingSet,
    weights: Mapping[str, float] | None = None,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Predict each row with a voting ensemble fitted on the other folds only."""
    weights = resolve_vote_weights(learners, weights)
    members_by_fold = fit_members(
        learners, [exclude_fold(training_set, fold) for fold in range(folds)]
    )
    prediction_dfs = (
        Classifier(
            members_by_fold[fold], weights, training_set.features
        ).predict_vectors(training_set.rows.where(col(FOLD) == fold))
        for fold in range(folds)
    )
    return reduce(DataFrame.unionByName, prediction_dfs)


def fold_tallies(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count total (``fold_rows``) and ``correct`` predictions per group and fold."""
    return predictions_df.groupBy(*group_cols, FOLD).agg(
        count("*").alias("fold_rows"),
        count_if(is_correct("prediction", LABEL)).alias("correct"),
    )


def accuracy_from_counts() -> Column:
    return col("correct") / col("fold_rows")


def with_cv_scores(fold_counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each fold's ``accuracy``, and the unweighted mean accuracy per group as ``score``."""
    return fold_counts_df.withColumn("accuracy", accuracy_from_counts()).withColumn(
        "score", avg("accuracy").over(Window.partitionBy(*group_cols))
    )


def with_fold_accuracy(predictions_df: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Add ``fold_accuracy`` to each out-of-fold prediction, and the mean over folds as ``score``."""
    correct_flag = is_correct("prediction", LABEL).cast("int")
    accuracy_exprs = {
        f"fold_{fold}": avg(when(col(FOLD) == fold, correct_flag))
        for fold in range(folds)
    }
    materialized_df, metrics = materialize_with_metrics(
        predictions_df, **accuracy_exprs
    )
    accuracies = [metrics[name] for name in accuracy_exprs]
    score = fmean(accuracy for accuracy in accuracies if accuracy is not None)
    fold_accuracy = lit(accuracies)[col(FOLD)]
    return materialized_df.withColumns(
        {"fold_accuracy": fold_accuracy, "score": lit(score)}
    )
