"""Score the out-of-fold predictions logged by past hyperparameter searches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, row_number

from gangway.learning.folds import NUM_FOLDS
from gangway.learning.validation import (
    fold_tallies,
    accuracy_from_counts,
    with_cv_scores,
)
from gangway.plans.passenger_columns import label
from gangway.schema import ROW_ID
from gangway.sources.tables import read_table

# Scores equal to this many decimals are tied; smaller differences are floating-point error.
_SCORE_DECIMALS = 10


def count_trial_predictions(
    predictions_df: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Count total and correct predictions per trial and fold, ignoring unmatched row ids."""
    return fold_tallies(
        predictions_df.join(train_df.select(ROW_ID, label()), ROW_ID), ["trial_id"]
    )


def compute_trial_scores(fold_counts_df: DataFrame) -> DataFrame:
    """Return each trial's prediction count, fold count and unweighted mean fold accuracy."""
    return fold_counts_df.groupBy("trial_id").agg(
        F.sum("fold_rows").alias("predictions"),
        count("*").cast("int").alias("folds"),
        avg(accuracy_from_counts()).alias("score"),
    )


def _count_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per trial and fold, deduplicating identical rows logged by retries."""
    predictions_df = read_table(spark, data_dir, "trial_predictions").distinct()
    return count_trial_predictions(
        predictions_df, read_table(spark, data_dir, "train_passengers")
    )


def fold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy of every logged trial and fold, and each trial's mean."""
    return with_cv_scores(_count_logged_predictions(spark, data_dir), ["trial_id"])


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each study's best trial among those that finished all folds; ties go to the earliest."""
    finished_df = compute_trial_scores(
        _count_logged_predictions(spark, data_dir)
    ).where(col("folds") == NUM_FOLDS)
    study_window = Window.partitionBy("study_id")
    rank_window = study_window.orderBy(
        F.round("score", _SCORE_DECIMALS).desc(), "trial_no", "trial_id"
    )
    return (
        finished_df.join(read_table(spark, data_dir, "tuning_trials"), "trial_id")
        .withColumn("finished_trials", count("*").over(study_window))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") == 1)
        .select(
            "study_id",
            "trial_id",
            "model_name",
            "trial_no",
            "params",
            "score",
            "finished_trials",
        )
    )
