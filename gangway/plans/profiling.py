"""Profile the passenger datasets before imputation and encoding."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from gangway.functions.numeric import null_count, safe_divide
from gangway.operators import statistics
from gangway.operators.columns import unpivot_as_strings, unpivot_columns
from gangway.operators.merge import union_with_origin
from gangway.operators.sketches import (
    frequent_values,
    estimate_cardinality,
    quantile_edges,
)
from gangway.plans.passenger_columns import cabin_part, deck, label, segment_columns
from gangway.runtime import create_small_df
from gangway.schema import ATTRIBUTES, CATEGORIES, MEASURES
from gangway.sources.tables import read_passenger_lists, read_table

HISTOGRAM_BINS = 255
MIN_FREQUENT_SHARE = 0.01


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per dataset for each combination of null attributes."""
    pattern = concat_ws(",", *(when(isnull(column), column) for column in ATTRIBUTES))
    counts_df = (
        union_with_origin(read_passenger_lists(spark, data_dir))
        .groupBy(
            "origin",
            pattern.alias("pattern"),
            null_count(ATTRIBUTES).alias("missing_cells"),
        )
        .agg(count("*").alias("passengers"))
    )
    # Twelve attributes give at most 4,096 patterns, so this window stays small for any input size.
    dataset_row_count = F.sum("passengers").over(Window.partitionBy("origin"))
    return counts_df.withColumn("row_share", col("passengers") / dataset_row_count)


def train_test_level_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each category level in train and test, to find levels present in only one."""
    df = union_with_origin(read_passenger_lists(spark, data_dir)).select(
        "*", deck(), cabin_part()
    )
    unpivoted_df = unpivot_as_strings(
        df, ["home_planet", "destination", "deck", "cabin_part"], ["origin"]
    )
    counts_df = unpivoted_df.groupBy(
        "column_name", col("value").alias("level_value")
    ).agg(
        count_if(col("origin") == "train").alias("train_rows"),
        count_if(col("origin") == "test").alias("test_rows"),
    )
    seen_in = when(col("test_rows") == 0, "train").when(col("train_rows") == 0, "test")
    return counts_df.withColumn("seen_in", seen_in.otherwise("both"))


def label_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive label rate per category level, and its lift over the overall rate."""
    train_df = read_table(spark, data_dir, "train_passengers")
    (overall_rate,) = train_df.agg(avg(label())).first()
    return (
        unpivot_columns(train_df, segment_columns("cryo_sleep", "vip"), ["transported"])
        .groupBy(col("column_name").alias("feature"), col("value").alias("level_value"))
        .agg(
            count("*").alias("passengers"),
            count_if("transported").alias("transported_rows"),
        )
        .withColumn("rate", safe_divide("transported_rows", "passengers"))
        .withColumn("lift", safe_divide("rate", lit(overall_rate)))
    )


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent value of every categorical column."""
    modes = statistics.column_modes(
        read_table(spark, data_dir, "train_passengers"), CATEGORIES
    )
    return create_small_df(
        spark,
        [(column, *astuple(mode)) for column, mode in modes.items()],
        "column_name string, mode_value string, mode_rows bigint, known_rows bigint",
    )


def approx_column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that occur in at least 1% of rows, in bounded memory, to detect skew."""
    train_df = read_table(spark, data_dir, "train_passengers")
    frequent_df = frequent_values(train_df, CATEGORIES, MIN_FREQUENT_SHARE)
    return frequent_df.toDF("column_name", "level_value", "estimated_rows")


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality (one-hot width), per dataset and combined."""
    columns = ["passenger_id", "home_planet", "cabin", "destination", "full_name"]
    return estimate_cardinality(
        read_passenger_lists(spark, data_dir), columns, combined="both"
    )


def approx_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantile bin edges per numeric column for histogram-based boosting."""
    return quantile_edges(
        read_table(spark, data_dir, "train_passengers"), MEASURES, HISTOGRAM_BINS
    )
