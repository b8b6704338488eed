"""Unpack a table that stores one whole file per row into files on disk."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract

from gangway.sources.files import HadoopDirectory


def unpack_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` unchanged as UTF-8, under names that sort by ``file_id``.

    Spark's text writer would append a newline, so the executors write the files through Arrow.
    """
    uri = HadoopDirectory(files_df.sparkSession, output_dir).uri

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, dir_path = fs.FileSystem.from_uri(uri)
        file_system.create_dir(dir_path)
        for batch in batches:
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                # Readers skip the hidden temp file, so executor loss never exposes a partial file.
                temp_path = f"{dir_path}/.draft-{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(
                    temp_path, f"{dir_path}/{file_id + 2**63:016x}_{file_id}.csv"
                )
            yield batch.select(["file_id"])

    files_df.select("file_id", "content").mapInArrow(
        write_batches, "file_id bigint"
    ).count()


def file_id_from_path(path_column: str) -> Column:
    """Extract the file id from the path of a file written by ``unpack_files``."""
    return (
        regexp_extract(path_column, r"_(-?\d+)\.csv$", 1)
        .cast("bigint")
        .alias("file_id")
    )
