"""Missing value imputation from a group, nearest neighbours or a column-level statistic.

Existing values are never overwritten. If ``donors`` is given, imputed values come from that table
instead of ``df``, so a row's result does not depend on the batch it arrives in.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, isnull, lit

from gangway.functions.aggregates import first_non_null
from gangway.operators.columns import InvalidTableError, nan_to_null, require_columns
from gangway.operators.groups import group_aggregate
from gangway.operators.lookup import Lookup
from gangway.operators.neighbours import NeighbourSearch
from gangway.operators.statistics import column_means, exact_medians, mode_values
from gangway.runtime import run_concurrently


def fill_with_values(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill missing values per column. Raise if a fill value is None and ``df`` is not empty."""
    unfillable = [column for column, value in values.items() if value is None]
    if unfillable and not df.isEmpty():
        raise InvalidTableError(
            f"Columns without any known value: {', '.join(unfillable)}"
        )
    filled = {column: coalesce(column, lit(value)) for column, value in values.items()}
    return nan_to_null(df, values).withColumns(filled)


def fill_with_median(
    df: DataFrame, columns: Sequence[str], donors: DataFrame | None = None
) -> DataFrame:
    """Impute missing numeric values with the column's exact median."""
    require_columns(df, columns)
    return fill_with_values(
        df, exact_medians(df if donors is None else donors, columns)
    )


def fill_with_mode(
    df: DataFrame, columns: Sequence[str], donors: DataFrame | None = None
) -> DataFrame:
    """Impute missing string and boolean values with the column's most frequent value."""
    require_columns(df, columns)
    return fill_with_values(df, mode_values(df if donors is None else donors, columns))


def fill_from_neighbours(
    df: DataFrame, search: NeighbourSearch, donors: DataFrame | None = None
) -> DataFrame:
    """Impute numeric values with the nearest donors' mean, falling back to the column mean."""
    donors = df if donors is None else donors
    impute, means = run_concurrently(
        df.sparkSession,
        [
            lambda: search.prepare_fill(df, donors),
            lambda: column_means(donors, search.columns),
        ],
    )
    return fill_with_values(impute(df), means)


def fill_from_group(df: DataFrame, key: str, column: str, row_key: str) -> DataFrame:
    """Fill nulls with the group's first non-null value, ordered by ``row_key``, if there is one.

    The lookup holds only groups with both null and non-null values, and only null rows need it.
    """
    require_columns(df, [key, column, row_key])
    groups = group_aggregate(
        df,
        key,
        {
            "_first_known": first_non_null(column, row_key),
            "_has_gap": bool_or(isnull(column)),
        },
    )
    fillable = groups.where(col("_has_gap") & isnotnull("_first_known")).drop(
        "_has_gap"
    )
    joined = Lookup(fillable, [key]).join_where(df, [row_key], isnull(column))
    return joined.withColumn(column, coalesce(column, "_first_known")).drop(
        "_first_known"
    )
