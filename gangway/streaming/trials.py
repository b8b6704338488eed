"""Streaming evaluation of hyperparameter tuning trials."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.plans.trial_logs import compute_trial_scores, count_trial_predictions
from gangway.schema import ROW_ID
from gangway.sources.tables import read_table
from gangway.sources.workspace import Workspace
from gangway.streaming.redeliveries import deduplicate_stream
from gangway.streaming.runner import run_foreach_batch, read_table_stream


def stream_trial_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each known trial's mean fold accuracy incrementally as its predictions arrive.

    Labels are written once to a bucketed table, so each batch reads only the buckets it needs.
    """
    workspace = Workspace.open(spark, output_dir)
    train_df = read_table(spark, data_dir, "train_passengers").select(
        ROW_ID, "transported"
    )
    labels_table = workspace.keyed_result("row_labels", ROW_ID)
    labels_table.upsert(train_df, batch=0)
    counts_table = workspace.keyed_result("fold_tallies", "trial_id", "fold")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = count_trial_predictions(batch_df, labels_table.rows_of(batch_df))
        if counts_table.exists():
            counts_df = (
                counts_df.unionByName(counts_table.rows_of(batch_df))
                .groupBy(*counts_table.keys)
                .agg(
                    F.sum("fold_rows").alias("fold_rows"),
                    F.sum("correct").alias("correct"),
                )
            )
        counts_table.upsert(counts_df, batch_id)

    predictions_df = read_table_stream(spark, data_dir, "trial_predictions")
    deduplicated_df = deduplicate_stream(predictions_df, predictions_df.columns)
    run_foreach_batch(
        deduplicated_df, write_batch, workspace.progress_path("fold_tallies")
    )
    trials_df = read_table(spark, data_dir, "tuning_trials").select(
        "trial_id", "model_name"
    )
    counts_df = counts_table.read(
        count_trial_predictions(predictions_df, train_df).schema
    )
    return trials_df.join(compute_trial_scores(counts_df), "trial_id")
