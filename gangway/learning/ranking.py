"""Exact AUC, log loss and best-threshold metrics for predicted probabilities."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, log, struct, try_divide

from gangway.learning import LABEL
from gangway.operators.columns import unpivot_columns
from gangway.operators.ordering import with_running_totals
from gangway.runtime import create_small_df

# Clip probabilities so that one fully confident wrong prediction cannot make the loss infinite.
_MIN_PROBABILITY = 1e-15


def _negative_log_likelihood(probability: Column) -> Column:
    return -log(greatest(probability, lit(_MIN_PROBABILITY)))


def probability_metrics(
    df: DataFrame, probabilities: Mapping[str, Column]
) -> DataFrame:
    """Return one row of metrics per named class 1 probability, ignoring rows where it is null.

    ``auc`` is the fraction of positive-negative pairs that are ranked correctly, with ties counting
    as half. ``best_threshold`` is the lowest observed probability that maximizes accuracy when
    predicting 1 above it, and ``best_accuracy`` is that accuracy. No pairs are materialized: the
    metrics come from cumulative counts over the distinct probabilities, which are never collected
    into a single partition.
    """
    positives = col("positives")
    negatives = col("negatives")
    value = col("value")
    counts_df = (
        unpivot_columns(df, probabilities, [LABEL])
        .groupBy(col("column_name").alias("model_name"), "value")
        .agg(F.sum(LABEL).alias("positives"), F.sum(1 - col(LABEL)).alias("negatives"))
    )
    cumulative_df = with_running_totals(
        counts_df,
        ["model_name", "value"],
        {"positives_so_far": "positives", "negatives_so_far": "negatives"},
    )
    # The running totals do not reset between models, so each model's offset is subtracted below.
    negatives_below = col("negatives_so_far") - negatives
    relative_errors = col("positives_so_far") - col("negatives_so_far")
    decimal_positives = positives.cast("decimal(18, 0)")
    totals_df = cumulative_df.groupBy("model_name").agg(
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        F.min(col("positives_so_far") - positives).alias("inherited_positives"),
        F.min(negatives_below).alias("inherited_negatives"),
        F.sum(decimal_positives * (2 * negatives_below + negatives)).alias(
            "half_pairs"
        ),
        F.sum(
            positives * _negative_log_likelihood(value)
            + negatives * _negative_log_likelihood(1 - value)
        ).alias("loss"),
        F.min(struct(relative_errors.alias("mistakes"), "value")).alias("best"),
    )
    total = positives + negatives
    half_pairs = col("half_pairs") - decimal_positives * (
        2 * col("inherited_negatives")
    )
    error_offset = col("inherited_positives") - col("inherited_negatives")
    model_names_df = create_small_df(
        df.sparkSession, zip(probabilities), "model_name string"
    )
    return model_names_df.join(totals_df, "model_name", "left").select(
        "model_name",
        coalesce(total, lit(0)).alias("scored_rows"),
        try_divide(half_pairs.cast("double"), 2.0 * positives * negatives).alias("auc"),
        (col("loss") / total).alias("log_loss"),
        col("best.value").alias("best_threshold"),
        ((positives - col("best.mistakes") + error_offset) / total).alias(
            "best_accuracy"
        ),
    )
