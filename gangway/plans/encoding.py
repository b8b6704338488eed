"""Jobs that one-hot encode the categorical passenger columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from gangway.operators.columns import categorical_columns
from gangway.operators.encode import OneHot, sparse_indicators, with_indicator_bits
from gangway.plans.features import CABIN_FEATURES, with_features
from gangway.schema import ROW_ID
from gangway.sources.tables import read_table
from gangway.sources.workspace import Workspace

_BIT_COLUMNS = [f"{column}_bits" for column in CABIN_FEATURES]


def _read_with_cabin_features(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    return with_features(read_table(spark, data_dir, table), CABIN_FEATURES)


def one_hot_observed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the training set with a 0/1 indicator column per observed deck and cabin side.

    Since that schema depends on the data, the returned DataFrame holds the indicators as one bit
    string per source column.
    """
    train_df = _read_with_cabin_features(spark, data_dir, "train_passengers")
    encoder = OneHot.observed(train_df, CABIN_FEATURES)
    Workspace.open(spark, output_dir).result("encoded_passengers").replace(
        encoder.encode(train_df)
    )
    return with_indicator_bits(train_df, train_df, CABIN_FEATURES, ROW_ID).select(
        ROW_ID, *_BIT_COLUMNS
    )


def align_scoring_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test set's deck and cabin side with the training levels, and flag unseen ones."""
    train_df = _read_with_cabin_features(spark, data_dir, "train_passengers")
    test_df = _read_with_cabin_features(spark, data_dir, "test_passengers")
    encoded_df = with_indicator_bits(test_df, train_df, CABIN_FEATURES, ROW_ID)
    has_unseen = lit(False)
    for column in CABIN_FEATURES:
        has_unseen |= isnotnull(column) & ~col(f"{column}_bits").contains("1")
    return encoded_df.select(ROW_ID, *_BIT_COLUMNS, has_unseen.alias("has_unseen"))


def one_hot_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all string and boolean attributes, even high-cardinality names, as a sparse matrix."""
    train_df = read_table(spark, data_dir, "train_passengers")
    columns = categorical_columns(train_df, exclude=["passenger_id", "transported"])
    return sparse_indicators(train_df, columns, ROW_ID)
