"""One-hot encoding: 0/1 columns for low cardinality, or a sparse matrix for any cardinality.

No reference level is dropped. Nulls and unseen values set no indicator.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    lit,
    overlay,
    repeat,
)
from pyspark.sql.types import BooleanType

from gangway.functions.text import format_boolean
from gangway.operators.columns import (
    InvalidTableError,
    require_columns,
    unpivot_columns,
)
from gangway.operators.lookup import Lookup
from gangway.operators.ordering import with_row_index
from gangway.runtime import run_concurrently

# More indicators make a table too wide for the query planner; ``sparse_indicators`` has no limit.
MOST_INDICATOR_COLUMNS = 10_000


def _level_as_string(rows: DataFrame, column: str) -> Column:
    if isinstance(rows.schema[column].dataType, BooleanType):
        return format_boolean(column)
    return col(column).cast("string")


def _unpivot_levels(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    require_columns(rows, columns)
    return unpivot_columns(
        rows, {column: _level_as_string(rows, column) for column in columns}, keep
    )


def observed_levels(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values as ``column_name`` and a string ``value``."""
    return _unpivot_levels(rows, columns).distinct()


def _unique_column_name(column: str, level: str, used_names: set[str]) -> str:
    """Reserve a sanitized name that is unique ignoring case, as Spark is case-insensitive."""
    base_name = re.sub(r"\W", "_", f"{column}_{level}", flags=re.ASCII)
    candidates = chain([base_name], (f"{base_name}_{suffix}" for suffix in count(2)))
    name = next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )
    used_names.add(name.lower())
    return name


@dataclass(frozen=True)
class OneHot:
    """A one-hot encoder with a fixed set of indicator columns, so all tables are encoded alike.

    ``indicators`` maps each source column to its levels, and each level to its output column name.
    """

    indicators: Mapping[str, Mapping[str, str]]

    @classmethod
    def declared(
        cls, levels: Mapping[str, Sequence[str]], avoid: Iterable[str] = ()
    ) -> "OneHot":
        """Create an encoder with a ``<column>_<level>`` indicator per level, observed or not."""
        used_names = {name.lower() for name in avoid}
        return cls(
            {
                column: {
                    level: _unique_column_name(column, level, used_names)
                    for level in values
                }
                for column, values in levels.items()
            }
        )

    @classmethod
    def observed(cls, rows: DataFrame, columns: Sequence[str]) -> "OneHot":
        """Fit an encoder with one indicator per level in ``rows``, in code point order."""
        level_rows = observed_levels(rows, columns).take(MOST_INDICATOR_COLUMNS + 1)
        if len(level_rows) > MOST_INDICATOR_COLUMNS:
            raise InvalidTableError(
                f"{', '.join(columns)} have over {MOST_INDICATOR_COLUMNS} levels; "
                "encode them with sparse_indicators"
            )
        levels = {column: [] for column in columns}
        for column, level in sorted(level_rows):
            levels[column].append(level)
        return cls.declared(levels, avoid=rows.columns)

    def encode(self, rows: DataFrame, data_type: str = "int") -> DataFrame:
        """Replace the source columns with their indicators, appended in level order."""
        require_columns(rows, self.indicators)
        encoded = {}
        for column, names in self.indicators.items():
            string_value = _level_as_string(rows, column)
            for level, name in names.items():
                encoded[name] = string_value.eqNullSafe(level).cast(data_type)
        return rows.withColumns(encoded).drop(*self.indicators)


def with_indicator_bits(
    rows: DataFrame, source: DataFrame, columns: Sequence[str], row_key: str
) -> DataFrame:
    """Add ``<column>_bits``, a bit string such as ``0010`` with one bit per level in ``source``.

    Levels are indexed in code point order and joined in, so there is no cardinality limit.
    """

    def build_level_lookup(column: str) -> Lookup:
        levels = with_row_index(
            source.select(column).dropna().distinct(), [column], "_place"
        )
        return Lookup(levels, [column], levels=F.count("*"))

    lookups = run_concurrently(
        rows.sparkSession, (partial(build_level_lookup, c) for c in columns)
    )
    for column, lookup in zip(columns, lookups):
        zeros = repeat(lit("0"), lookup.measured["levels"])
        bits = coalesce(overlay(zeros, lit("1"), col("_place").cast("int") + 1), zeros)
        rows = (
            lookup.join(rows, [row_key])
            .withColumn(f"{column}_bits", bits)
            .drop("_place")
        )
    return rows


def sparse_indicators(
    rows: DataFrame, columns: Sequence[str], row_key: str
) -> DataFrame:
    """Return one row per active indicator: key, column_name, indicator_index and indicator_name.

    Indicators are indexed from 0, ordered by column and then by code point. Levels are never
    collected to the driver, so there can be as many levels as rows. Each column is joined
    separately, so only high-cardinality columns need a shuffle.
    """
    column_order = array_position(lit(list(columns)), col("column_name"))
    indexed_levels = with_row_index(
        observed_levels(rows, columns), [column_order, "value"], "indicator_index"
    )

    def encode_column(column: str) -> DataFrame:
        levels = indexed_levels.where(col("column_name") == column).drop("column_name")
        long_df = _unpivot_levels(rows, [column], keep=[row_key])
        return Lookup(levels, ["value"]).join(long_df, [row_key], "inner")

    encoded = run_concurrently(
        rows.sparkSession, (partial(encode_column, c) for c in columns)
    )
    name = concat_ws("_", "column_name", "value").alias("indicator_name")
    return reduce(DataFrame.union, encoded).select(
        row_key, "column_name", "indicator_index", name
    )
