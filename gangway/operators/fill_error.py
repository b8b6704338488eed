"""Evaluation of nearest-neighbour imputation error by masking known values."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    pmod,
    sqrt,
    when,
)

from gangway.functions import alias_columns
from gangway.functions.numeric import known_number
from gangway.operators.neighbours import NeighbourSearch
from gangway.operators.statistics import column_means
from gangway.runtime import run_concurrently


def imputation_error_by_neighbour_count(
    df: DataFrame, search: NeighbourSearch, k_values: Sequence[int], num_folds: int
) -> DataFrame:
    """Return the masked value count (hidden_cells), mae and rmse for each column and ``k``.

    The ``j``-th column is masked where the integer row key modulo ``num_folds`` equals ``j``.
    A value with no donors, which is always the case for ``k`` = 0, is imputed with the column
    mean. The search runs once for the largest ``k``; smaller values reuse its top-ranked donors.
    """
    columns = list(search.columns)
    key = search.row_key
    fold = pmod(key, lit(num_folds)).cast("int")
    masked = df.select(
        key,
        *search.block_by,
        *(when(fold != i, col(name)).alias(name) for i, name in enumerate(columns)),
        get(lit(columns), fold).alias("hidden_column"),
        get(array(*map(known_number, columns)), fold).alias("truth"),
    )
    holdout = masked.dropna(subset="truth")
    max_k_search = replace(search, k=max(k_values))
    donors, means = run_concurrently(
        df.sparkSession,
        [
            lambda: max_k_search.nearest_donors(holdout, masked),
            lambda: column_means(masked, columns),
        ],
    )
    avg_by_k = {
        str(k): avg(when(col("donor_rank") <= k, col("donor_value"))) for k in k_values
    }
    estimates = (
        donors.where("column_name = hidden_column")
        .groupBy(key)
        .agg(*alias_columns(avg_by_k))
    )
    column_mean = get(lit(list(means.values())).cast("array<double>"), fold)
    error = coalesce("estimate", column_mean) - col("truth")
    return (
        holdout.join(estimates, key, "left")
        .unpivot([key, "hidden_column", "truth"], list(avg_by_k), "k", "estimate")
        .groupBy(
            col("hidden_column").alias("column_name"), col("k").cast("int").alias("k")
        )
        .agg(
            count("*").alias("hidden_cells"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )
