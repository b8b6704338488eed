"""Session helpers for the shared directory, reliable checkpoints and concurrent jobs."""

import gc
import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gangway.settings import ROWS_PER_CORE

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")

_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint dir if unset.

    On a cluster, ``spark.checkpoint.dir`` must be configured. Only local mode, where everything
    runs on one machine, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _shared_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="gangway-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/job-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate global aggregates in the same pass."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *aliased_metrics)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, rows=count("*"))
    return materialized_df, metrics["rows"]


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in order.

    The jobs inherit the caller's job group, scheduler pool and tags. After a failure, pending
    jobs are cancelled.
    """
    jobs = list(jobs)
    if len(jobs) <= 1:
        return [job() for job in jobs]
    pool = ThreadPoolExecutor(max_workers or len(jobs))
    try:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Force a driver GC so that Spark removes unreferenced shuffle files and checkpoints.

    Spark's ContextCleaner relies on the driver's garbage collector, which may not run for 30
    minutes while the executors do the work.
    """
    gc.collect()
    spark._jvm.System.gc()


def run_variants(
    spark: SparkSession, variants: Iterable[Callable[[], Result]], rows: int
) -> list[Result]:
    """Run variants of a job that each process ``rows`` rows; return the results in order.

    Small variants run concurrently. Those that saturate the cluster run in sequential batches,
    with intermediate files cleaned up between batches to limit peak disk usage.
    """
    variants = list(variants)
    row_capacity = ROWS_PER_CORE.value(spark) * spark.sparkContext.defaultParallelism
    batch_size = max(1, row_capacity // max(rows, 1))
    results = []
    for start in range(0, len(variants), batch_size):
        if start:
            trigger_context_cleanup(spark)
        results += run_concurrently(spark, variants[start : start + batch_size])
    return results


def choose_task_count(
    spark: SparkSession, rows: int, min_task_rows: int, max_task_rows: int
) -> int:
    """Choose a task count that keeps all cores busy, within the bounds on rows per task."""
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(rows / (max_task_rows * num_cores))
    return max(1, min(num_waves * num_cores, rows // min_task_rows))


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few summary records without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
