"""Exact column means, medians and modes, computed without collecting a column on one node."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    log2,
    rint,
    signum,
    struct,
    when,
)
from pyspark.sql.types import BooleanType

from gangway.functions.aggregates import known_mean
from gangway.functions.numeric import known_number
from gangway.operators.columns import unpivot_columns
from gangway.runtime import run_concurrently

_BUCKETS_PER_OCTAVE = 16
_OCTAVES_BELOW_ONE = 1075
_BUCKETS_PER_REFINEMENT = 4096


def column_means(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column's non-missing values, or ``None`` if it has none."""
    return dict(zip(columns, rows.agg(*map(known_mean, columns)).first()))


@dataclass(frozen=True, order=True)
class _Bucket:
    low: float
    high: float
    rows: int


def _log_bucket(value: Column) -> Column:
    """Return an order-preserving log-scale bucket ID that is independent of the column's range."""
    shifted_log = log2(F.abs(value)) + _OCTAVES_BELOW_ONE
    return signum(value) * coalesce(rint(shifted_log * _BUCKETS_PER_OCTAVE), lit(0.0))


def _sub_bucket(value: Column, bucket: _Bucket) -> Column:
    """Return an order-preserving sub-bucket ID within ``bucket``, or null for values outside it."""
    fraction = (value - bucket.low) / (bucket.high - bucket.low)
    return when(
        value.between(bucket.low, bucket.high), rint(fraction * _BUCKETS_PER_REFINEMENT)
    )


def _compute_histograms(
    rows: DataFrame, bucket_exprs: dict[str, Column]
) -> dict[str, list[_Bucket]]:
    bucketed_values = {
        column: when(
            bucket.isNotNull(),
            struct(bucket.alias("bucket"), known_number(column).alias("number")),
        )
        for column, bucket in bucket_exprs.items()
    }
    bucket_stats_df = (
        unpivot_columns(rows, bucketed_values)
        .groupBy("column_name", "value.bucket")
        .agg(F.min("value.number"), F.max("value.number"), F.count("*"))
    )
    histograms = defaultdict(list)
    for column, _, *stats in bucket_stats_df.collect():
        histograms[column].append(_Bucket(*stats))
    return {column: sorted(buckets) for column, buckets in histograms.items()}


def _locate_rank(buckets: list[_Bucket], rank: int) -> tuple[_Bucket, int]:
    """Return the bucket containing the zero-based ``rank``, and the rank within that bucket."""
    for bucket in buckets:
        if rank < bucket.rows:
            return bucket, rank
        rank -= bucket.rows
    raise RuntimeError("The table changed while its median was being computed")


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's median, ignoring missing values and averaging two middle values.

    Spark's built-in ``median`` collects all distinct values in one task. Here each pass builds a
    fixed-size histogram and refines the bucket that contains the median. Two passes are typical,
    and since each refinement resolves twelve bits, no double needs more than six.
    """
    medians: dict[str, float | None] = dict.fromkeys(columns)
    median_ranks: dict[str, tuple[int, int]] = {}
    bucket_exprs = {column: _log_bucket(known_number(column)) for column in columns}
    while bucket_exprs:
        histograms = _compute_histograms(rows, bucket_exprs)
        bucket_exprs = {}
        for column, buckets in histograms.items():
            total = sum(bucket.rows for bucket in buckets)
            ranks = median_ranks.get(column, ((total - 1) // 2, total // 2))
            (lower, lower_rank), (upper, upper_rank) = (
                _locate_rank(buckets, rank) for rank in ranks
            )
            if lower != upper:
                medians[column] = lower.high / 2 + upper.low / 2
            elif lower.low == lower.high:
                medians[column] = lower.low
            else:
                median_ranks[column] = (lower_rank, upper_rank)
                bucket_exprs[column] = _sub_bucket(known_number(column), lower)
    return medians


@dataclass(frozen=True)
class Mode:
    """A column's most frequent value as a string, its count, and the column's non-null count."""

    text: str | None = None
    rows: int = 0
    known_rows: int = 0


def _find_most_frequent(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[str, int]]:
    """Return each column's mode as a string with its count, omitting all-null columns."""

    def compute_mode(column: str) -> DataFrame:
        counts_df = (
            rows.where(isnotnull(column)).groupBy(col(column).alias("value")).count()
        )
        strings_df = counts_df.select(
            lit(column).alias("name"), col("value").cast("string"), "count"
        )
        return strings_df.orderBy(desc("count"), "value").limit(1)

    modes_df = reduce(DataFrame.union, map(compute_mode, columns))
    return {column: (value, count) for column, value, count in modes_df.collect()}


def column_modes(rows: DataFrame, columns: Sequence[str]) -> dict[str, Mode]:
    """Return the non-null mode of each string or boolean column; ties go to the smallest value.

    Values are counted with a regular shuffle, and each task then keeps only its top value. A
    high-cardinality column is therefore never sorted, and needs no more memory than a boolean one.
    """
    non_null_counts = dict(zip(columns, rows.agg(*map(F.count, columns)).first()))
    most_frequent = _find_most_frequent(rows, columns)
    modes = {
        column: Mode(*value_count, non_null_counts[column])
        for column, value_count in most_frequent.items()
    }
    return {column: modes.get(column, Mode()) for column in columns}


def mode_values(rows: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return the same modes as ``column_modes``, converted to each column's data type."""
    modes = dict.fromkeys(columns)
    for column, (value, _) in _find_most_frequent(rows, columns).items():
        is_boolean = isinstance(rows.schema[column].dataType, BooleanType)
        modes[column] = value == "true" if is_boolean else value
    return modes
