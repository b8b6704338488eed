"""Aggregate functions that ignore missing values. Each works in ``agg`` and over a window."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, isnotnull, lit, min_by, when

from gangway.functions import ColumnOrName, as_column
from gangway.functions.numeric import known_number


def known_mean(column: ColumnOrName) -> Column:
    """Return the mean ignoring null and NaN, or null if all values are missing."""
    return avg(known_number(column))


def known_sum(column: ColumnOrName) -> Column:
    """Return the sum ignoring null and NaN, or 0 if all values in the group are missing."""
    return F.sum(coalesce(known_number(column), lit(0.0)))


def first_non_null(column: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the first non-null value ordered by ``order_by``, or null if there is none."""
    return min_by(column, when(isnotnull(column), as_column(order_by)))
