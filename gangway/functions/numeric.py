"""Row-wise arithmetic, flags and bucketing. Both null and NaN are treated as missing numbers."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnull, lit, nanvl, try_divide, when

from gangway.functions import ColumnOrName, as_column


def known_number(column: ColumnOrName) -> Column:
    """Cast to double and replace NaN with null so that aggregates ignore it."""
    return nanvl(as_column(column).cast("double"), lit(None))


def sum_columns(terms: Iterable[Column]) -> Column:
    """Add expressions from left to right."""
    return reduce(operator.add, terms)


def row_sum(columns: Iterable[ColumnOrName]) -> Column:
    """Sum across columns in double precision, treating missing values as 0."""
    return sum_columns(coalesce(known_number(column), lit(0.0)) for column in columns)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null where the denominator is 0."""
    return try_divide(numerator, denominator)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def below_flag(column: ColumnOrName, threshold: float | None) -> Column:
    """Return 1 where the value is non-missing and strictly below the threshold, else 0."""
    return flag(known_number(column) < lit(threshold))


def above_flag(column: ColumnOrName, threshold: float | None) -> Column:
    """Return 1 where the value is non-missing and strictly above the threshold, else 0."""
    return flag(known_number(column) > lit(threshold))


def null_count(columns: Iterable[ColumnOrName]) -> Column:
    """Count how many of the given columns are null in each row."""
    return sum_columns(isnull(column).cast("int") for column in columns)


def bucketize(
    column: ColumnOrName, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the value's bucket ``(edges[i], edges[i + 1]]``; null if out of range."""
    if len(edges) != len(labels) + 1 or list(edges) != sorted(set(edges)):
        raise ValueError("Bands need rising edges, and one more edge than labels")
    value = known_number(column)
    bucket = when(value <= edges[0], lit(None).cast("string"))
    for upper_bound, label in zip(edges[1:], labels):
        bucket = bucket.when(value <= upper_bound, label)
    return bucket
