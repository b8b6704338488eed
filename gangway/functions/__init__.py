"""Builders of native ``Column`` expressions. None of them starts a job or runs Python per row."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Accept a column by name or as an expression."""
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Name each expression after its key, ready for ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]
