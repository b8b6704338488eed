"""Versioned outputs with atomic commits.

Every write goes to a new numbered directory and commits by creating a marker file in it. Readers
ignore directories without the marker, so an interrupted job leaves the previous state intact.
Nothing is renamed, overwritten or deleted, which also makes this safe on object stores. Each
output supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gangway.runtime import create_small_df
from gangway.sources.files import HadoopDirectory

_COMMIT_MARKER = "_COMMITTED"
_VERSION_DIR_PATTERN = re.compile(r"(\d+)-(full|part)-[0-9a-f]+")


def _version_prefix(number: int) -> str:
    return f"{number:08d}-"


@dataclass(frozen=True, order=True)
class Version:
    """A committed write. A full version supersedes earlier ones; a partial one appends to them."""

    number: int
    path: str
    is_full: bool


class VersionedOutput:
    """A directory of numbered versions of any artifact that can be written to a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)

    def versions(self) -> list[Version]:
        """Return the committed versions that make up the current state, oldest first."""
        matches = filter(None, map(_VERSION_DIR_PATTERN.fullmatch, self.folder.names()))
        committed: dict[int, Version] = {}
        for match in sorted(
            matches, key=lambda match: (int(match[1]), match[0]), reverse=True
        ):
            version = Version(
                int(match[1]), f"{self.folder.path}/{match[0]}", match[2] == "full"
            )
            if version.number not in committed and self.folder.has(
                f"{match[0]}/{_COMMIT_MARKER}"
            ):
                committed[version.number] = version
                if version.is_full:
                    break
        return sorted(committed.values())

    def next_number(self) -> int:
        return max((version.number + 1 for version in self.versions()), default=0)

    def exists(self) -> bool:
        return bool(self.versions())

    def paths(self) -> list[str]:
        """Return the directories that hold the current state."""
        if versions := self.versions():
            return [version.path for version in versions]
        raise FileNotFoundError(f"Nothing has been stored in {self.folder.path}")

    def latest(self) -> str:
        """Return the directory of the latest committed version."""
        return self.paths()[-1]

    @contextmanager
    def writing(self, number: int | None = None, full: bool = True) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block exits without error."""
        number = self.next_number() if number is None else number
        name = f"{_version_prefix(number)}{'full' if full else 'part'}-{uuid.uuid4().hex[:8]}"
        yield f"{self.folder.path}/{name}"
        self.folder.create(f"{name}/{_COMMIT_MARKER}")


class Table(VersionedOutput):
    """A Parquet table that supports full overwrites and idempotent batch appends."""

    _write_options: Mapping[str, str] = {}

    def read(self, if_unwritten: StructType | None = None) -> DataFrame:
        """Return the committed rows.

        Before the first write, return an empty DataFrame with schema ``if_unwritten``, if given.
        """
        if if_unwritten is not None and not self.exists():
            return create_small_df(self.spark, [], if_unwritten)
        return self.spark.read.parquet(*self.paths())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them, read back from storage."""
        with self.writing() as path:
            rows.write.options(**self._write_options).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def read_or_build(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, building and writing it first if no committed version exists."""
        return self.read() if self.exists() else self.replace(build_fn())

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch, unless ``batch_id`` has already been committed."""
        attempt_dirs = self.folder.names(_version_prefix(batch_id))
        if not any(
            self.folder.has(f"{name}/{_COMMIT_MARKER}") for name in attempt_dirs
        ):
            with self.writing(batch_id, full=False) as path:
                rows.write.options(**self._write_options).parquet(path)


class StagingTable(Table):
    """An intermediate table, optimized for write speed because it is read only a few times.

    Dictionary encoding is disabled because it is slower than letting zstd compress repeated values.
    """

    _write_options = {
        "parquet.enable.dictionary": "false",
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
    }
