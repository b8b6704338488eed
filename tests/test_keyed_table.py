"""Tests that a keyed table reads and rewrites only the buckets affected by a batch."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gangway.runtime import create_small_df
from gangway.settings import TABLE_BUCKETS
from gangway.sources.keyed_table import KeyedTable
from tests.helpers import Interrupted, stopping_before_publishing, values


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, rows, "key long, value long")


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, f"{tmp_path}/table", ["key"])


def test_small_upserts_touch_only_affected_bucket(spark, table, pairs, configure):
    configure(TABLE_BUCKETS, 4)
    table.upsert(spark.range(4000).selectExpr("id AS key", "0L AS value"))
    configure(TABLE_BUCKETS, 9)
    table_dir = Path(table.folder.path)
    initial_files = set(table_dir.rglob("*.parquet"))
    (target_file,) = (
        file for file in initial_files if file.parent.name == "bucket_no=2"
    )
    keys = pq.read_table(target_file)["key"].to_pylist()[:24]
    # Corrupt the other buckets' files so that any attempt to read them fails.
    backups = {file: file.read_bytes() for file in initial_files - {target_file}}
    for file in backups:
        file.write_bytes(b"spoilt on purpose")

    for key in keys:
        table.upsert(pairs((key, 1)))
    matched_df = table.rows_of(pairs(*((key, None) for key in keys)))
    assert values(matched_df, "key", "value") == [(key, 1) for key in sorted(keys)]

    new_files = set(table_dir.rglob("*.parquet")) - initial_files
    assert {file.parent.name for file in new_files} == {"bucket_no=2"}
    assert sum(pq.read_metadata(file).num_rows for file in new_files) < 6 * len(keys)
    assert len(matched_df.inputFiles()) <= 5
    for file, content in backups.items():
        file.write_bytes(content)
    assert values(table.read(), "value") == [int(key in keys) for key in range(4000)]


def test_bucket_is_compacted_when_deltas_reach_half_its_size(table, pairs, configure):
    configure(TABLE_BUCKETS, 1)
    table.upsert(pairs(*((key, 0) for key in range(8))))
    table.upsert(pairs((0, 1), (1, None), (9, 1)))
    assert len(table.read().inputFiles()) == 2
    table.upsert(pairs((0, 2), (2, 2)))
    assert len(table.read().inputFiles()) == 1
    assert values(table.read(), "value") == [2, None, 2, 0, 0, 0, 0, 0, 1]


def test_replayed_empty_and_interrupted_batches_leave_data_unchanged(
    table, pairs, monkeypatch
):
    assert table.read(if_unwritten=pairs().schema).dtypes == pairs().dtypes
    table.upsert(pairs(), 0)
    assert table.read().dtypes == pairs().dtypes
    table.upsert(pairs((1, 1)), 1)
    table.upsert(pairs((1, 99)), 1)
    with stopping_before_publishing(monkeypatch, "table"), pytest.raises(Interrupted):
        table.upsert(pairs((1, 2)), 2)
    assert values(table.read(), "value") == [1]
