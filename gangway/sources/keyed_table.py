"""A Parquet table with one row per key, where upsert cost is proportional to the changed rows.

Rows are partitioned into a fixed number of hash buckets. An upsert adds one run of files to each
affected bucket, and a lookup reads only the buckets of the requested keys. A bucket's newest runs
are compacted when they reach half the size of the preceding run, so both the number of runs per
bucket and the write amplification are logarithmic.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod
from pyspark.sql.types import StructType

from gangway.operators.lookup import Lookup
from gangway.operators.merge import get_latest_per_key
from gangway.runtime import create_small_df
from gangway.settings import TABLE_BUCKETS
from gangway.sources.files import HadoopDirectory
from gangway.sources.store import VersionedOutput

_SNAPSHOT_FILE = "contents.json"

# A directory of data files, relative to the table root, and its row count.
Run = tuple[str, int]


@dataclass(frozen=True)
class _TableSnapshot:
    """Metadata for one table version: the schema and each bucket's runs, oldest first."""

    schema: dict
    runs: list[list[Run]]


def _count_runs_to_merge(runs: Sequence[Run]) -> int:
    """Return how many of a bucket's newest runs should be compacted into one."""
    sizes = [row_count for _, row_count in reversed(runs)]
    stop_flags = (
        2 * newer < older for newer, older in zip(accumulate(sizes), sizes[1:])
    )
    return [*stop_flags, True].index(True) + 1


class KeyedTable(VersionedOutput):
    """An upsertable table, bucketed by ``bucket_by``, whose value must never change for a key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        bucket_by: str | None = None,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.bucket_by = bucket_by or keys[0]

    def has_batch(self, batch: int) -> bool:
        return batch < self.next_number()

    def read(self, if_unwritten: StructType | None = None) -> DataFrame:
        """Return the latest row per key.

        Before the first upsert, return an empty DataFrame with schema ``if_unwritten``, if given.
        """
        if if_unwritten is not None and not self.exists():
            return create_small_df(self.spark, [], if_unwritten)
        snapshot = self._contents()
        return self._current(self._scan(snapshot, snapshot.runs), snapshot.runs)

    def rows_of(self, lookup_df: DataFrame) -> DataFrame:
        """Return the latest rows whose ``bucket_by`` value appears in ``lookup_df``."""
        snapshot = self._contents()
        keys_df = lookup_df.select(self.bucket_by).distinct()
        lookup = Lookup(
            keys_df, [self.bucket_by], buckets=collect_set(self._bucket(snapshot))
        )
        buckets = [snapshot.runs[bucket] for bucket in lookup.measured["buckets"]]
        matched_df = lookup.join(self._scan(snapshot, buckets), self.keys, "left_semi")
        return self._current(matched_df, buckets)

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert one row per changed key. Batch IDs must increase; a replayed batch is skipped."""
        if batch is None:
            batch = self.next_number()
        elif self.has_batch(batch):
            return
        df = df.withColumn("_batch", lit(batch).cast("long"))
        snapshot = self._contents() if self.exists() else self._no_contents(df.schema)
        with self.writing(batch) as version_path:
            updated_buckets = self._add_runs(snapshot, df, f"{version_path}/changes")
            runs_to_merge = []
            for runs in (snapshot.runs[bucket] for bucket in updated_buckets):
                if (count := _count_runs_to_merge(runs)) > 1:
                    runs_to_merge.append(runs[-count:])
                    del runs[-count:]
            if runs_to_merge:
                merged_df = get_latest_per_key(
                    self._scan(snapshot, runs_to_merge), self.keys, ["_batch"]
                )
                self._add_runs(snapshot, merged_df, f"{version_path}/merged")
            HadoopDirectory(self.spark, version_path).write_json(
                _SNAPSHOT_FILE, asdict(snapshot)
            )

    def _contents(self) -> _TableSnapshot:
        return _TableSnapshot(
            **HadoopDirectory(self.spark, self.latest()).read_json(_SNAPSHOT_FILE)
        )

    def _no_contents(self, schema: StructType) -> _TableSnapshot:
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = TABLE_BUCKETS.value(self.spark) or shuffle_partitions
        return _TableSnapshot(schema.jsonValue(), [[] for _ in range(num_buckets)])

    def _bucket(self, snapshot: _TableSnapshot) -> Column:
        return pmod(F.hash(self.bucket_by), lit(len(snapshot.runs)))

    def _scan(
        self, snapshot: _TableSnapshot, buckets: Iterable[Sequence[Run]]
    ) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema).toNullable()
        if paths := [
            f"{self.folder.path}/{name}" for runs in buckets for name, _ in runs
        ]:
            return self.spark.read.schema(schema).parquet(*paths)
        return create_small_df(self.spark, [], schema)

    def _current(self, df: DataFrame, buckets: Iterable[Sequence[Run]]) -> DataFrame:
        if any(len(runs) > 1 for runs in buckets):
            df = get_latest_per_key(df, self.keys, ["_batch"])
        return df.drop("_batch")

    def _add_runs(
        self, snapshot: _TableSnapshot, df: DataFrame, path: str
    ) -> list[int]:
        """Write a run per non-empty bucket, add it to ``snapshot`` and return the bucket IDs."""
        bucketed_df = df.withColumn("bucket_no", self._bucket(snapshot))
        bucketed_df.hint("rebalance", "bucket_no").write.partitionBy(
            "bucket_no"
        ).parquet(path)
        written_df = self.spark.read.schema(bucketed_df.schema).parquet(path)
        row_counts = dict(written_df.groupBy("bucket_no").count().collect())
        relative_path = path.removeprefix(f"{self.folder.path}/")
        for bucket, row_count in row_counts.items():
            snapshot.runs[bucket].append(
                (f"{relative_path}/bucket_no={bucket}", row_count)
            )
        return list(row_counts)
