"""Storage layout for a job's results and the completed stages it can reuse after a restart."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from gangway.runtime import resolve_output_dir
from gangway.sources.keyed_table import KeyedTable
from gangway.sources.store import StagingTable, Table


def _summarize_file_metadata(spark: SparkSession, path: str) -> tuple:
    """Return the file count and a hash of paths, sizes and mtimes, without reading contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return tuple(files_df.agg(count("*"), digest).first())


def compute_digest(*values: Any) -> str:
    """Return a short hash of the given values."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Workspace:
    """A job's output directory.

    Stages are keyed by a fingerprint of the input files and settings, so a restart reuses them
    while a run on changed input recomputes them.
    """

    spark: SparkSession
    root: str
    fingerprint: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        output_dir: str | None,
        inputs: Sequence[str] = (),
        *settings: Any,
    ) -> "Workspace":
        """Open a workspace in ``output_dir``, or by default in a new single-use directory."""
        file_metadata = (
            [_summarize_file_metadata(spark, path) for path in inputs]
            if output_dir
            else None
        )
        return cls(
            spark,
            resolve_output_dir(spark, output_dir),
            compute_digest(file_metadata, settings),
        )

    def variant(self, *settings: Any) -> "Workspace":
        """Return a workspace with the same root but separate stages for the given settings."""
        return replace(self, fingerprint=compute_digest(self.fingerprint, settings))

    def result_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stage_path(self, name: str) -> str:
        return f"{self.root}/stages/{self.fingerprint}/{name}"

    def progress_path(self, stream_name: str) -> str:
        return f"{self.root}/progress/{stream_name}"

    def result(self, name: str) -> Table:
        return Table(self.spark, self.result_path(name))

    def keyed_result(
        self, name: str, *keys: str, bucket_by: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.result_path(name), keys, bucket_by)

    def stage(self, name: str) -> Table:
        return StagingTable(self.spark, self.stage_path(name))
