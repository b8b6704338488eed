"""Stratified cross-validation folds and validation splits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from gangway.learning import LABEL, SEED
from gangway.operators.ordering import with_row_index

FOLD = "fold"
NUM_FOLDS = 5

IS_VALIDATION = "validates"
NUM_VALIDATION_BUCKETS = 10


def with_stratified_fold(
    df: DataFrame,
    key_col: str,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
    output_col: str = FOLD,
) -> DataFrame:
    """Add ``fold`` by ordering each class by a seeded hash of the key and assigning round-robin.

    Within a class, fold sizes differ by at most one, and the result does not depend on the input
    partitioning. The sort is range-partitioned, so a class is never sent to a single task.
    """
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    indexed_df = with_row_index(
        df, [LABEL, xxhash64(key_col, lit(seed)), key_col], output_col
    )
    return indexed_df.withColumn(output_col, (col(output_col) % num_folds).cast("int"))


def with_validation_flag(df: DataFrame, key_col: str, seed: int = SEED) -> DataFrame:
    """Add ``validates``, true for a random 10% of each class, chosen independently of the folds."""
    bucketed_df = with_stratified_fold(
        df, key_col, NUM_VALIDATION_BUCKETS, seed + 1, IS_VALIDATION
    )
    return bucketed_df.withColumn(IS_VALIDATION, col(IS_VALIDATION) == 0)
