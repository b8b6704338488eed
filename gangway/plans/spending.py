"""Spending aggregates per passenger, family and deck, and median-based high-spender flags."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from gangway.functions.aggregates import known_mean
from gangway.functions.numeric import above_flag
from gangway.operators.groups import (
    category_statistics,
    group_aggregate,
    group_statistics,
)
from gangway.operators.sketches import approx_median
from gangway.operators.statistics import exact_medians
from gangway.plans.features import family_statistics, aggregate_per_service
from gangway.plans.passenger_columns import deck, family_id, total_spending
from gangway.runtime import run_concurrently
from gangway.schema import ROW_ID
from gangway.sources.tables import read_table

TOTAL_SPENDING_COLUMN = "total_spending"


def family_figures(passengers_df: DataFrame) -> DataFrame:
    """Return one row per family with its size and its mean and total spending per service."""
    keyed_df = passengers_df.withColumn("family_id", family_id())
    return group_aggregate(keyed_df, "family_id", family_statistics())


def family_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's mean and total spending per family."""
    return family_figures(read_table(spark, data_dir, "train_passengers"))


def passenger_spending_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each service's spending per passenger id, collapsing duplicate ids into one row."""
    aggregates = {
        "records": count("*"),
        **aggregate_per_service("mean_{}_pass", known_mean),
    }
    return group_aggregate(
        read_table(spark, data_dir, "train_passengers"), "passenger_id", aggregates
    )


def deck_spending_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each service's spending per deck. Rows with a null cabin are excluded."""
    train_df = read_table(spark, data_dir, "train_passengers").withColumn(
        "deck", deck()
    )
    aggregates = {
        "passengers": count("*"),
        **aggregate_per_service("mean_{}_deck", known_mean),
    }
    return group_aggregate(train_df, "deck", aggregates)


def _read_spending_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = read_table(spark, data_dir, "train_passengers")
    return train_df.select(ROW_ID, family_id(), deck(), total_spending())


def median_total_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of total spending, and count the rows above it."""
    totals_df = _read_spending_totals(spark, data_dir)
    median = lit(
        exact_medians(totals_df, [TOTAL_SPENDING_COLUMN])[TOTAL_SPENDING_COLUMN]
    ).cast("double")
    return totals_df.agg(
        count("*").alias("passengers"),
        median.alias("median_spending"),
        count_if(col(TOTAL_SPENDING_COLUMN) > median).alias("rows_above"),
    )


def approx_high_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high spenders against an approximate median computed in a single pass."""
    totals_df = _read_spending_totals(spark, data_dir)
    threshold = approx_median(totals_df, TOTAL_SPENDING_COLUMN)
    return totals_df.select(
        ROW_ID,
        TOTAL_SPENDING_COLUMN,
        lit(threshold).cast("double").alias("threshold"),
        above_flag(TOTAL_SPENDING_COLUMN, threshold).alias("is_high_spender"),
    )


def high_spenders_vs_family_and_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passengers who spend above the median, with their family and deck aggregates."""
    totals_df = _read_spending_totals(spark, data_dir)
    family_aggregates = {
        "family_size": count("*"),
        "family_total": F.sum(TOTAL_SPENDING_COLUMN),
        "family_mean": avg(TOTAL_SPENDING_COLUMN),
    }
    with_family_stats, with_deck_stats, medians = run_concurrently(
        spark,
        [
            partial(
                group_statistics, totals_df, {"family_id": family_aggregates}, ROW_ID
            ),
            partial(
                category_statistics,
                totals_df,
                {"deck": {"deck_mean": avg(TOTAL_SPENDING_COLUMN)}},
                ROW_ID,
            ),
            partial(exact_medians, totals_df, [TOTAL_SPENDING_COLUMN]),
        ],
    )
    return with_deck_stats(
        with_family_stats(totals_df).where(
            col(TOTAL_SPENDING_COLUMN) > lit(medians[TOTAL_SPENDING_COLUMN])
        )
    )
