"""Per-group statistics, returned as an aggregated table or joined back onto every row.

Null keys do not form a group: they produce no aggregate row, and their rows get null statistics.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from gangway.functions import alias_columns
from gangway.operators import Transform
from gangway.operators.lookup import Lookup
from gangway.operators.skew import MAX_HOT_KEYS, find_hot_keys, key_hash
from gangway.settings import HOT_KEY_ROWS

Statistics = Mapping[str, Column]


def group_aggregate(rows: DataFrame, key: str, statistics: Statistics) -> DataFrame:
    """Return one row per non-null key, with the named aggregates."""
    return rows.where(isnotnull(key)).groupBy(key).agg(*alias_columns(statistics))


def collect_distinct_ordered(
    rows: DataFrame, key: str, column: str, order_by: str
) -> DataFrame:
    """Collect each group's distinct non-null ``values`` in first-seen order and count ``nulls``.

    Rows are pre-aggregated by group and value, so the size of each list depends on the group's
    number of distinct values rather than its row count.
    """
    value_counts = (
        rows.where(isnotnull(key))
        .groupBy(key, col(column).alias("value"))
        .agg(F.min(order_by).alias("first_seen"), count("*").alias("rows"))
    )
    has_value = isnotnull("value")
    sorted_values = sort_array(
        collect_list(when(has_value, struct("first_seen", "value")))
    )
    return value_counts.groupBy(key).agg(
        sorted_values["value"].alias("values"),
        F.sum(when(has_value, 0).otherwise(col("rows"))).alias("nulls"),
    )


def _aggregate_grouping_sets(
    rows: DataFrame, keys: Sequence[str], statistics: Statistics
) -> DataFrame:
    """Aggregate by each key separately in one pass. Only a row's own grouping key is non-null."""
    groups = rows.groupingSets([[key] for key in keys], *keys).agg(
        *alias_columns(statistics)
    )
    return groups.dropna("all", subset=list(keys))


def category_statistics(
    rows: DataFrame, by_key: Mapping[str, Statistics], row_key: str
) -> Transform:
    """Prepare statistics in one pass for low-cardinality keys with large groups, such as a planet.

    The returned transform joins the aggregated table, so it works on any DataFrame with the key
    columns. That DataFrame is shuffled only if the aggregated table is too large to broadcast.
    """
    all_stats = {
        name: expr
        for statistics in by_key.values()
        for name, expr in statistics.items()
    }
    groups = Lookup(
        _aggregate_grouping_sets(rows, list(by_key), all_stats), list(by_key)
    )
    lookups = [
        groups.part([key], isnotnull(key), key, *names) for key, names in by_key.items()
    ]
    return lambda df: reduce(
        lambda acc, lookup: lookup.join(acc, [row_key]), lookups, df
    )


class GroupSizeHistogram:
    """Computes group sizes for several keys in one pass, and totals ``sums`` per group size.

    N rows have fewer than sqrt(2N) distinct group sizes, so the result is small. It is used both
    to pool statistics across groups of the same size and to detect hot keys.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], sums: Statistics):
        size = col("size")
        hot_threshold = HOT_KEY_ROWS.value(rows.sparkSession)
        key_name = coalesce(*(when(isnotnull(key), key) for key in keys)).alias("key")
        # Hashing skips nulls, so the hash of all keys equals the hash of the row's grouping key.
        hot_key_hash = when(size > hot_threshold, key_hash(keys)).alias("hot")
        totals = [F.sum(name).alias(name) for name in sums]
        self._sizes = Lookup(
            _aggregate_grouping_sets(rows, keys, {"size": count("*"), **sums})
            # Spark sorts the input to collect_list, so pre-aggregate the groups first.
            .groupBy(key_name, size, hot_key_hash)
            .agg(count("*"), *totals)
            .groupBy("key", size)
            .agg(collect_list("hot").alias("hot"), *totals),
            ["key", "size"],
            hot_groups=F.sum(F.size("hot")),
        )
        self.hot: dict[str, list[int]] = {key: [] for key in keys}
        if self._sizes.measured["hot_groups"]:
            hot_df = self._sizes.table.select("key", size, explode("hot")).orderBy(
                size.desc()
            )
            for key, _, hash_value in hot_df.take(MAX_HOT_KEYS * len(keys)):
                self.hot[key].append(hash_value)

    def pooled(
        self, key: str, size_column: str, statistics: Statistics, row_key: str
    ) -> Transform:
        """Return a transform that joins statistics derived from the sums on ``size_column``."""
        size = col("size").alias(size_column)
        lookup = self._sizes.part(
            [size_column], col("key") == key, size, *alias_columns(statistics)
        )
        return lambda df: lookup.join(df, [row_key])


def group_statistics(
    rows: DataFrame,
    by_key: Mapping[str, Statistics],
    row_key: str,
    known_hot: Mapping[str, Collection[int]] | None = None,
) -> Transform:
    """Prepare statistics for high-cardinality keys with mostly small groups, such as a family.

    The returned transform must be applied to the same rows, though they may have extra columns.
    Small groups use a window function. Hot groups are aggregated separately and the results
    broadcast, while their rows, like those with a null key, are spread across all partitions.

    Multiple keys share one shuffle, provided each key's groups are nested in the previous key's.
    ``known_hot`` skips hot key detection for keys already counted by a ``GroupSizeHistogram``.
    """
    hot_stats = _aggregate_hot_groups(rows, by_key, known_hot or {})

    def add_statistics(df: DataFrame) -> DataFrame:
        columns = df.columns
        for key, stats_df in hot_stats.items():
            df = df.join(broadcast(stats_df), key, "left")
        is_hot = {
            key: isnotnull(f"_hot_{key}") if key in hot_stats else lit(False)
            for key in by_key
        }
        partition_key = coalesce(
            *(when(isnotnull(key) & ~is_hot[key], key_hash([key])) for key in by_key),
            key_hash([row_key]),
        )
        df = df.withColumn("_slot", partition_key).repartition("_slot")
        # The groups are nested, so a single sort satisfies the windows of all keys.
        df = df.sortWithinPartitions("_slot", *by_key)
        results = {}
        for depth, (key, statistics) in enumerate(by_key.items(), start=1):
            window = Window.partitionBy("_slot", *list(by_key)[:depth])
            for name, statistic in statistics.items():
                value = when(isnotnull(key), statistic.over(window))
                if key in hot_stats:
                    value = when(is_hot[key], col(f"_hot_{key}")[name]).otherwise(value)
                results[name] = value
        return df.select(*columns, *alias_columns(results))

    return add_statistics


def _aggregate_hot_groups(
    rows: DataFrame,
    by_key: Mapping[str, Statistics],
    known_hot: Mapping[str, Collection[int]],
) -> dict[str, DataFrame]:
    """Compute statistics for the hot groups. There are at most ``MAX_HOT_KEYS`` per key."""
    hot_stats = {}
    for key, statistics in by_key.items():
        rows = rows.where(isnotnull(key))
        hot_hashes = known_hot[key] if key in known_hot else find_hot_keys(rows, [key])
        if not hot_hashes:
            break
        rows = rows.where(key_hash([key]).isin(*hot_hashes))
        struct_agg = {f"_hot_{key}": struct(*alias_columns(statistics))}
        hot_stats[key] = group_aggregate(rows, key, struct_agg)
    return hot_stats
