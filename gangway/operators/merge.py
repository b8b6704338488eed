"""Key-based deduplication, joins, updates and upserts."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, struct, when

from gangway.operators.columns import nan_to_null


def latest_record(columns: Sequence[str], order_by: Sequence[str]) -> Column:
    """Aggregate function: return a struct of ``columns`` from the latest row by ``order_by``."""
    return max_by(struct(*columns), struct(*order_by))


def latest_non_null(column: str, order_by: Sequence[str]) -> Column:
    """Aggregate function: return the column's latest non-null value by ``order_by``."""
    return max_by(column, when(isnotnull(column), struct(*order_by))).alias(column)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, partially aggregating before the shuffle."""
    value_columns = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        latest_record(value_columns, order_by).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*df.columns)


def union_with_origin(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, adding each table's name as ``origin``. Missing columns are null."""
    tagged_dfs = (df.withColumn("origin", lit(origin)) for origin, df in tables.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def full_outer_join(
    left: DataFrame, right: DataFrame, key: str, match_column: str
) -> DataFrame:
    """Full outer join two tables on ``key``, keeping unmatched rows from both sides.

    The boolean column named by ``match_column`` indicates whether the key exists in ``right``.
    """
    joined = left.join(right.withColumn(match_column, lit(True)), key, "full")
    return joined.withColumn(match_column, isnotnull(match_column))


def update_non_null(
    df: DataFrame, updates: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Update ``columns`` with the non-null values in ``updates``, which must be unique by key.

    Null and NaN never overwrite an existing value, and updates for unmatched keys are ignored.
    Any additional columns in ``updates`` are appended.
    """
    aliases = {column: f"_new_{column}" for column in columns}
    joined = df.join(nan_to_null(updates).withColumnsRenamed(aliases), key, "left")
    updated_columns = {
        column: coalesce(alias, column) for column, alias in aliases.items()
    }
    return joined.withColumns(updated_columns).drop(*aliases.values())


def upsert_non_null(
    existing: DataFrame, incoming: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, preferring incoming values unless null or NaN.

    Both tables must be unique by key. ``outcome`` is "inserted" for a new key, "updated" if any
    value changed, and "unchanged" otherwise.
    """

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return nan_to_null(df).select(key, struct(*columns).alias(name))

    old, new = col("_old"), col("_new")
    merged = [coalesce(new[column], old[column]).alias(column) for column in columns]
    outcome = (
        when(old.isNull(), "inserted")
        .when(struct(*merged) == old, "unchanged")
        .otherwise("updated")
    )
    joined = pack_as_struct(existing, "_old").join(
        pack_as_struct(incoming, "_new"), key, "full"
    )
    return joined.select(key, *merged, outcome.alias("outcome"))
