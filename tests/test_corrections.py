"""Tests that stored tables converge however corrections are batched, replayed or interrupted."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from gangway.plans import corrections, corrections_sql
from gangway.plans.corrections import PatchedTable
from gangway.sources.store import Table
from gangway.sources.tables import read_table
from gangway.sources.workspace import Workspace
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.helpers import Interrupted, stopping_before_publishing, values
from tests.odd_tables import make_edge_case_tables, write_rows, write_tables


@pytest.fixture
def train(spark, odd_dir):
    return read_table(spark, odd_dir, "train_passengers")


@pytest.fixture
def patches(spark, odd_dir):
    return read_table(spark, odd_dir, "passenger_patches")


def test_applies_overlapping_and_out_of_order_patch_batches(
    spark, odd_dir, tmp_path, train, patches
):
    table = PatchedTable(Workspace.open(spark, str(tmp_path)))
    for batch_filter in ("patch_id > 60", "patch_id < 100", "patch_id > 60"):
        table.start_from(train)
        table.apply(patches.where(batch_filter))
    assert_matches_sql(table.passengers.read(), corrections_sql.PATCHED_TABLE, odd_dir)
    unmatched_df = (
        patches.join(train, "row_id", "left_anti").select("patch_id").distinct()
    )
    assert (
        values(table.quarantine.read(), "patch_id")
        == values(unmatched_df, "patch_id")
        != []
    )


def test_incremental_refresh_rewrites_only_patched_family(spark, tmp_path):
    tables = make_edge_case_tables()
    output_dir = tmp_path / "out"
    patches_dir = tmp_path / "data" / "passenger_patches.parquet"
    write_rows(
        patches_dir / "0.parquet", "passenger_patches", tables.pop("passenger_patches")
    )
    data_dir = write_tables(tmp_path / "data", tables)
    corrections.refresh_family_spending(spark, data_dir, str(output_dir))
    existing_files = set(output_dir.glob("family_figures/**/*.parquet"))

    row = tables["train_passengers"][7]
    patch = {
        "patch_id": -1,
        "row_id": row["row_id"],
        "patched_at": datetime(2030, 1, 1),
        "spa": 7,
    }
    write_rows(patches_dir / "1.parquet", "passenger_patches", [patch])
    result_df = corrections.refresh_family_spending(spark, data_dir, str(output_dir))
    assert_matches_sql(result_df, corrections_sql.PATCHED_FAMILY_SPENDING, data_dir)
    new_files = set(output_dir.glob("family_figures/**/*.parquet")) - existing_files
    (changes_file,) = (file for file in new_files if "changes" in file.parts)
    assert values(spark.read.parquet(str(changes_file)), "family_id") == [
        row["passenger_id"][:10]
    ]
    assert {file.parent.name for file in new_files} == {changes_file.parent.name}


def test_interrupted_refresh_recovers_on_restart(spark, odd_dir, tmp_path, monkeypatch):
    with stopping_before_publishing(monkeypatch, "family_figures", after=2):
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            corrections.refresh_family_spending(spark, odd_dir, str(tmp_path))
    result_df = corrections.refresh_family_spending(spark, odd_dir, str(tmp_path))
    assert_matches_sql(result_df, corrections_sql.PATCHED_FAMILY_SPENDING, odd_dir)


def test_feed_merge_is_idempotent(spark, odd_dir, tmp_path, monkeypatch):
    first_run = corrections.merge_feed_into_test(
        spark, odd_dir, str(tmp_path)
    ).toArrow()
    with stopping_before_publishing(monkeypatch, "current_passengers"), pytest.raises(
        Interrupted
    ):
        corrections.merge_feed_into_test(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        Table(spark, f"{tmp_path}/current_passengers").read().toArrow(), first_run
    )
    second_run = corrections.merge_feed_into_test(
        spark, odd_dir, str(tmp_path)
    ).toArrow()
    assert_same_rows(
        second_run.drop_columns("outcome"), first_run.drop_columns("outcome")
    )
    assert set(second_run["outcome"].to_pylist()) == {"unchanged"}
