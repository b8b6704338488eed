"""Lookup joins that choose a broadcast or salted shuffle join from the table's measured size."""

import copy
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, to_json
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from gangway.functions.numeric import sum_columns
from gangway.operators.skew import SALT_COLUMN, salt_hot_keys
from gangway.runtime import materialize_with_metrics
from gangway.settings import BROADCAST_BYTES

_SLOT_BYTES = 8
_ROW_OVERHEAD_BYTES = 32


def _variable_width_bytes(name: str, data_type: DataType) -> Column | None:
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(name), lit(0))
    if isinstance(data_type, ArrayType | StructType):
        return coalesce(octet_length(to_json(name)), lit(0))
    return None


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the size in bytes of one row in a broadcast hash table."""
    fixed_size = lit(_ROW_OVERHEAD_BYTES + _SLOT_BYTES * len(schema))
    variable_sizes = (
        _variable_width_bytes(field.name, field.dataType) for field in schema
    )
    return sum_columns(
        [fixed_size, *(size for size in variable_sizes if size is not None)]
    )


class Lookup:
    """A lookup table that is materialized once, measured, and joined to DataFrames on ``keys``.

    It is broadcast if it fits in ``spark.gangway.broadcastBytes``. Otherwise both sides are
    shuffled and the other side's hot keys are salted. The join is null-safe, so filter null keys
    out of the table if they should not match. Any additional ``metrics`` are computed in the same
    pass and stored in ``measured``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **metrics: Column):
        self.keys = list(keys)
        self.table, self.measured = materialize_with_metrics(
            table, size=F.sum(_estimate_row_bytes(table.schema)), **metrics
        )
        size_bytes = self.measured["size"] or 0
        self.is_empty = size_bytes == 0
        self.is_small = size_bytes <= BROADCAST_BYTES.value(table.sparkSession)

    def with_column(self, name: str, value: Column) -> "Lookup":
        """Derive a column once per key. It is not measured, so it must be small and fixed-width."""
        lookup = copy.copy(self)
        lookup.table = self.table.withColumn(name, value)
        return lookup

    def part(
        self, keys: Sequence[str], condition: Column, *columns: Column | str
    ) -> "Lookup":
        """Return a filtered and projected lookup on new ``keys``, no larger than this one."""
        subset = copy.copy(self)
        subset.keys, subset.table = list(keys), self.table.where(condition).select(
            *columns
        )
        return subset

    def join(
        self, df: DataFrame, spread_by: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join ``df`` (left side) to the table; ``how`` is left, inner, left_semi or left_anti.

        ``spread_by`` names the columns to salt by. They should vary within a key, like a row id.
        """
        table, keys = self.table, self.keys
        if self.is_small:
            table = broadcast(table)
        else:
            df, table = salt_hot_keys(df, table, keys, spread_by)
            keys = [*keys, SALT_COLUMN]
        key_aliases = {key: f"_lookup_{key}" for key in keys}
        conditions = [
            col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
        ]
        joined = df.join(table.withColumnsRenamed(key_aliases), conditions, how)
        return joined.drop(SALT_COLUMN, *key_aliases.values())

    def join_where(
        self, df: DataFrame, spread_by: Sequence[str], condition: Column
    ) -> DataFrame:
        """Left join for columns needed only where ``condition`` holds; other rows skip the shuffle."""
        if self.is_small:
            return self.join(df, spread_by)
        passthrough_df = df.where(~condition.eqNullSafe(True))
        return self.join(df.where(condition), spread_by).unionByName(
            passthrough_df, allowMissingColumns=True
        )


def filter_by_keys(
    source: DataFrame, key: str, spread_by: Sequence[str]
) -> Callable[..., DataFrame]:
    """Return a transform that semi-joins to ``source`` on ``key``; ``how="left_anti"`` inverts it."""
    lookup = Lookup(source.select(key).distinct(), [key])
    return partial(lookup.join, spread_by=spread_by, how="left_semi")
