"""Helpers for running vectorized code in Spark's Python workers on bounded Arrow batch slices."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

import gangway
from gangway.llm.ragged import slices_by_size
from gangway.runtime import resolve_output_dir
from gangway.sources.files import HadoopDirectory

# Vectorized code needs tens of bytes per character, so a slice uses tens of megabytes of memory.
SLICE_SIZE = 1 << 20

# Each batch is buffered several times, on both sides of the socket and outside the JVM heap.
_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

_ship_lock = threading.Lock()
_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def _ship_library(spark: SparkSession) -> None:
    """Zip this library and ship it to the executors, unless it was loaded from an archive."""
    package_dir = Path(gangway.__file__).parent
    with _ship_lock:
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        staging_dir = HadoopDirectory(spark, resolve_output_dir(spark, None))
        staging_dir.create("gangway-workers.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{staging_dir.path}/gangway-workers.zip")
        _contexts_with_library.add(spark.sparkContext)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size if it is not already set."""
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES[0], None) is None:
        spark.conf.set(*_BATCH_BYTES)


def sanitize_text(column: str) -> Column:
    """Return the column as valid UTF-8 text, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def _slices(values: pa.Array, slice_size: int) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slices_by_size(length_func(values).fill_null(0).to_numpy() + 1, slice_size)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_size`` bytes in ``column``."""
    for batch in batches:
        for row_slice in _slices(batch[column], slice_size):
            yield batch[row_slice]


def sliced_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to whole strings or lists, one slice at a time."""
    prepare_workers(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in _slices(values, slice_size):
                yield func(values[row_slice])

    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``mapInArrow`` after preparing the workers to run this library's code."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)
