"""Helpers for reading tables as streams and running checkpointed streaming queries."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gangway.operators.columns import nan_to_null
from gangway.runtime import materialize
from gangway.schema import TABLE_SCHEMAS
from gangway.settings import MICRO_BATCH_BYTES, TRIGGER_SECONDS
from gangway.sources.tables import table_path

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, divisible: bool = True
) -> DataFrame:
    """Read a table as a file stream with its declared schema, converting NaN to null.

    If ``divisible`` is true, a backlog is split into size-limited micro-batches.
    """
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", "36500d")
    if divisible:
        reader = reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES.value(spark))
    # A plain path must be a directory, whereas a glob pattern also matches a single file.
    return nan_to_null(
        reader.parquet(re.sub(r"([^/]+)$", r"{\1}", table_path(data_dir, name)))
    )


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> None:
    """Process all available files and stop, or run indefinitely if a trigger interval is set."""
    interval_seconds = TRIGGER_SECONDS.value(spark)
    trigger = (
        {"processingTime": f"{interval_seconds} seconds"}
        if interval_seconds
        else {"availableNow": True}
    )
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    # A query copies the session config when it starts, so the defaults can be unset right after.
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
) -> None:
    """Call ``write_batch`` with each micro-batch's new or updated rows and its batch ID.

    The last batch may be replayed after a restart, so ``write_batch`` must be idempotent. Each
    batch is materialized first, which advances the streaming state even if the write is skipped.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: write_batch(materialize(batch_df), batch_id)
    )
    run_stream(stream_df.sparkSession, writer, checkpoint_path)
