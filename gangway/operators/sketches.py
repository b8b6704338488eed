"""Bounded-memory column statistics, for tables where exact computation is too expensive."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gangway.functions.numeric import known_number
from gangway.operators.columns import unpivot_as_strings
from gangway.runtime import run_concurrently, create_small_df

# Maximum rank error of an approximate quantile, as a fraction of the number of values.
RANK_ERROR = 0.0002

# 2 ** 14 HyperLogLog registers estimate distinct counts with a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14


def approx_median(
    df: DataFrame, column: str, rank_error: float = RANK_ERROR
) -> float | None:
    """Return the approximate median in one pass, or ``None`` if all values are missing."""
    return next(iter(df.approxQuantile(column, [0.5], rank_error)), None)


def quantile_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Return the ``num_bins - 1`` edges of approximately equal-frequency bins for each column.

    Duplicate edges are kept. A column whose values are all missing produces no rows.
    """
    probabilities = [edge_no / num_bins for edge_no in range(1, num_bins)]
    edges, non_null_counts = run_concurrently(
        df.sparkSession,
        [
            lambda: df.approxQuantile(list(columns), probabilities, rank_error),
            df.agg(*(count(known_number(column)) for column in columns)).first,
        ],
    )
    return create_small_df(
        df.sparkSession,
        [
            (column, edge_no, non_null_count, edge)
            for column, non_null_count, column_edges in zip(
                columns, non_null_counts, edges
            )
            for edge_no, edge in enumerate(column_edges, start=1)
        ],
        "column_name string, edge_no int, known_rows bigint, edge double",
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return column_name, value and count for values in at least ``min_support`` of all rows.

    A heavy-hitters sketch with ``2 / min_support`` counters per column finds every such value,
    along with some false positives. Only these candidates are broadcast and counted, so the rare
    values of a high-cardinality column are never shuffled.
    """
    strings_df = df.select(*(col(column).cast("string") for column in columns))
    candidates_df = (
        strings_df.freqItems(list(columns), min_support / 2)
        .toDF(*columns)
        .unpivot([], list(columns), "column_name", "values")
        .select("column_name", explode("values").alias("value"))
    )
    return (
        unpivot_as_strings(df, columns)
        .join(broadcast(candidates_df), ["column_name", "value"], "left_semi")
        .groupBy("column_name", "value")
        .count()
        .where(try_divide("count", lit(df.count())) >= min_support)
    )


def estimate_cardinality(
    tables: Mapping[str, DataFrame], columns: Sequence[str], combined: str
) -> DataFrame:
    """Return the non-null count and estimated distinct count per table and column.

    The origin named by ``combined`` covers all tables together. It is computed by merging their
    sketches, which avoids a second scan.
    """
    # Hash the values first because the sketch would ignore empty strings.
    summary_exprs = [
        struct(
            count(column).alias("known_rows"),
            hll_sketch_agg(
                when(isnotnull(column), xxhash64(column)), _HLL_LOG_REGISTERS
            ).alias("sketch"),
        ).alias(column)
        for column in columns
    ]
    sketches_df = reduce(
        DataFrame.unionByName,
        (
            df.agg(*summary_exprs).withColumn(
                "origin", explode(lit([origin, combined]))
            )
            for origin, df in tables.items()
        ),
    )
    return (
        sketches_df.unpivot("origin", list(columns), "column_name", "summary")
        .groupBy("origin", "column_name")
        .agg(
            F.sum("summary.known_rows").alias("known_rows"),
            hll_sketch_estimate(hll_union_agg("summary.sketch")).alias(
                "estimated_levels"
            ),
        )
    )
