"""Small-file I/O, directory listing and publish-by-rename on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API, as Spark's own readers do."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries that do not use Hadoop's defaults."""
        qualified_path = self._file_system.makeQualified(self._hadoop_path(self.path))
        return qualified_path.toUri().toASCIIString()

    def names(self, prefix: str = "") -> list[str]:
        """List entry names starting with ``prefix``; empty if the directory does not exist."""
        statuses = self._file_system.globStatus(self._entry(f"{prefix}*"))
        return [status.getPath().getName() for status in statuses or ()]

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._entry(name))

    def create(self, name: str, content: bytes = b"") -> None:
        """Write a new file. An existing one is never overwritten."""
        stream = self._file_system.create(self._entry(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._file_system.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}")

    def write_json(self, name: str, document: Any) -> None:
        self.create(name, json.dumps(document, indent=2).encode())

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


@contextmanager
def publishing(
    spark: SparkSession, path: str, single_file: bool = False
) -> Iterator[str]:
    """Yield a hidden staging directory, then rename it, or its single part file, to ``path``.

    Readers of ``path`` never see partial or mixed output. Any previous output is kept alongside
    it as ``.<name>.previous-<id>``. Raises ``FileExistsError`` if ``path`` is a directory that
    contains anything other than Spark output files.
    """
    parent_path, separator, name = path.rstrip("/").rpartition("/")
    parent_dir = HadoopDirectory(spark, parent_path if separator else ".")
    run_id = uuid.uuid4().hex[:8]
    if any(
        not entry.startswith(("part-", "_SUCCESS"))
        for entry in HadoopDirectory(spark, path).names()
    ):
        raise FileExistsError(f"{path} is a folder with other files in it")
    staging_name = f".{name}.draft-{run_id}"
    yield f"{parent_dir.path}/{staging_name}"
    if single_file:
        (part_file,) = HadoopDirectory(
            spark, f"{parent_dir.path}/{staging_name}"
        ).names("part-")
        staging_name = f"{staging_name}/{part_file}"
    if parent_dir.has(name):
        parent_dir.rename(name, f".{name}.previous-{run_id}")
    parent_dir.rename(staging_name, name)
