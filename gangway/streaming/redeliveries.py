"""Deduplication of streams with at-least-once delivery."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle or state."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {**{key: batch[key] for key in keys}, "_row": np.arange(len(batch))}
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key across all micro-batches.

    Unlike an aggregation, Spark's streaming deduplication has no map-side combine, so a burst of
    redeliveries would all be shuffled to one task unless deduplicated locally first. Select the
    required columns beforehand, as Spark cannot prune columns through ``mapInArrow``.
    """
    return deduplicate_within_batches(stream_df, keys).dropDuplicates(list(keys))
