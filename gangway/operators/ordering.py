"""Global row indices and running totals that avoid a single-partition window."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from gangway.functions import ColumnOrName
from gangway.runtime import materialize, create_small_df


def with_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    """Add a consecutive, zero-based row index ordered by ``order_by``, which should have no ties.

    The table is range-partitioned, sorted and materialized, which fixes each row's partition and
    position. Only one summary row per partition is collected, to compute the partition offsets.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    )
    start_indices = accumulate((size for _, size, _ in partition_stats), initial=0)
    offsets_df = create_small_df(
        df.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, _, min_id), start in zip(partition_stats, start_indices)
        ],
        "_range int, _shift bigint",
    )
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_column)
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Add cumulative sums of integer columns, up to and including the current row.

    ``totals`` maps each output name to its input column. As in ``with_row_index``, each range
    partition sums its own rows, offset by the totals of the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    offsets, cumulative_sums = [], [0] * len(totals)
    for partition_id, *sums in sorted(
        partitioned_df.groupBy("_range").sum(*totals.values()).collect()
    ):
        offsets.append((partition_id, cumulative_sums))
        cumulative_sums = [
            acc + partition_sum for acc, partition_sum in zip(cumulative_sums, sums)
        ]
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    running_totals = (
        (col("_starts")[i] + F.sum(column).over(partition_window)).alias(name)
        for i, (name, column) in enumerate(totals.items())
    )
    offsets_df = create_small_df(
        df.sparkSession, offsets, "_range int, _starts array<bigint>"
    )
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, *running_totals
    )
