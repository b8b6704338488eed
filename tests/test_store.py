"""Tests for versioned output tables and the shared checkpoint directory for intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from gangway.runtime import (
    materialize,
    run_concurrently,
    get_shared_dir,
    create_small_df,
)
from gangway.sources.store import Table
from tests.helpers import Interrupted, stopping_before_publishing, values


@pytest.fixture
def pairs(spark):
    return lambda **rows: create_small_df(spark, rows.items(), "key string, value long")


def test_replace_is_atomic(spark, tmp_path, pairs, monkeypatch):
    table = Table(spark, f"{tmp_path}/table")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(a=1))
    with stopping_before_publishing(monkeypatch, "table"), pytest.raises(Interrupted):
        table.replace(pairs(b=2))
    assert values(table.read(), "key") == ["a"]
    table.replace(pairs(c=3))
    assert values(table.read(), "key") == ["c"]


def test_replace_preserves_unrelated_files(spark, tmp_path, pairs):
    (tmp_path / "notes.txt").write_text("mine")
    for value in (1, 2):
        Table(spark, str(tmp_path)).replace(pairs(a=value))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_append_is_idempotent_per_batch_id(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    for batch_id in (1, 0, 1):
        table.append(pairs(a=batch_id), batch_id)
    assert sorted(values(table.read(), "value")) == [0, 1]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5


def test_cluster_requires_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_concurrent_jobs_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "voyages")
    try:
        results = run_concurrently(spark, [lambda: sc.getLocalProperty("team")] * 2)
    finally:
        sc.setLocalProperty("team", None)
    assert results == ["voyages", "voyages"]
