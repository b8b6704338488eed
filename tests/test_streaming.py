"""Tests that streaming jobs produce the same final result regardless of batching or restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gangway.plans.manifests_sql import VALIDATED_LINES
from gangway.schema import MEASURES
from gangway.settings import MICRO_BATCH_BYTES, TRIGGER_SECONDS
from gangway.sources.keyed_table import KeyedTable
from gangway.sources.store import Table
from gangway.sources.tables import read_table
from gangway.streaming import arrivals, feed, scoring, trials
from gangway.streaming import final_results_sql as final
from gangway.streaming.redeliveries import deduplicate_within_batches
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.helpers import assert_predictions_follow_spending, stopping_before_publishing
from tests.odd_tables import make_edge_case_tables, write_rows, write_tables

FEED_TABLE = "passenger_feed"
SENT_AT = datetime(2024, 3, 1)

# Job -> (SQL for the expected final result, source table, last output each micro-batch commits).
JOBS = {
    arrivals.stream_load_manifest: (
        VALIDATED_LINES,
        "manifest_lines",
        "arrived_quarantine",
    ),
    feed.stream_upsert_passengers: (
        final.CURRENT_RECORDS,
        FEED_TABLE,
        "passenger_records",
    ),
    feed.stream_family_spending: (
        final.CURRENT_FAMILY_SPENDING,
        FEED_TABLE,
        "family_spending",
    ),
    feed.stream_impute_from_family: (
        final.MESSAGE_PLANETS_FROM_FAMILY,
        FEED_TABLE,
        "filled_planets",
    ),
    feed.stream_missing_by_hour: (
        final.FEED_QUALITY_PER_HOUR,
        FEED_TABLE,
        "feed_quality",
    ),
    scoring.stream_training_features: (
        final.ENRICHED_MESSAGES,
        FEED_TABLE,
        "enriched_messages",
    ),
    trials.stream_trial_scores: (
        final.SCORE_PER_TRIAL,
        "trial_predictions",
        "fold_tallies",
    ),
}

parametrize_jobs = pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


class IncrementalSource:
    """File source that delivers one edge-case table as three files with mtimes a year apart."""

    def __init__(self, base_dir: Path, table: str):
        tables = make_edge_case_tables()
        self._table, self._rows = table, tables.pop(table)
        self.data_dir = write_tables(base_dir / "data", tables)

    def deliver(self, part: int) -> None:
        rows = [
            row
            for index, row in enumerate(self._rows)
            if (len(row["file_name"]) if "file_name" in row else index) % 3 == part
        ]
        staging_path = Path(self.data_dir, f"{self._table}.parquet", f".{part}.parquet")
        write_rows(staging_path, self._table, rows)
        mtime = datetime(2020 + part, 1, 1).timestamp()
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(staging_path.with_name(f"{part}.parquet"))


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), JOBS[job][0], small_dir)


@parametrize_jobs
def test_recovers_from_mid_batch_failure(spark, tmp_path, configure, monkeypatch, job):
    configure(MICRO_BATCH_BYTES, 1)
    expected_sql, table, last_output = JOBS[job]
    source = IncrementalSource(tmp_path, table)
    output_dir = f"{tmp_path}/out"
    source.deliver(2)
    job(spark, source.data_dir, output_dir)
    source.deliver(0)
    with stopping_before_publishing(monkeypatch, last_output):
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            job(spark, source.data_dir, output_dir)
    source.deliver(1)
    assert_matches_sql(
        job(spark, source.data_dir, output_dir), expected_sql, source.data_dir
    )


def test_backlog_of_complete_manifests_loads_in_bounded_batches(
    spark, tmp_path, configure
):
    configure(MICRO_BATCH_BYTES, 1)
    source = IncrementalSource(tmp_path, "manifest_lines")
    output_dir = f"{tmp_path}/out"
    for part in range(3):
        source.deliver(part)
    loaded_df = arrivals.stream_load_manifest(
        spark, source.data_dir, output_dir, spans_files=False
    )
    assert len(Table(spark, f"{output_dir}/arrived_passengers").versions()) == 3
    assert_matches_sql(loaded_df, VALIDATED_LINES, source.data_dir)


@parametrize_jobs
def test_empty_source_returns_empty_result_with_schema(spark, odd_dir, tmp_path, job):
    expected_sql, table, _ = JOBS[job]
    data_dir = IncrementalSource(tmp_path, table).data_dir
    Path(data_dir, f"{table}.parquet").mkdir()
    assert_same_rows(
        job(spark, data_dir).toArrow(), run_sql(expected_sql, odd_dir).slice(0, 0)
    )


@pytest.mark.parametrize(
    "job", [feed.stream_family_spending, feed.stream_impute_from_family]
)
def test_batch_of_new_families_does_not_read_existing_rows(spark, tmp_path, job):
    def write_and_process(file_name, message_ids):
        rows = [
            {
                "message_id": n,
                "passenger_id": f"{n // 2:010}_0{n % 2}",
                "sent_at": SENT_AT,
            }
            | {"home_planet": "Arda" if n % 2 else None}
            for n in message_ids
        ]
        write_rows(tmp_path / f"{FEED_TABLE}.parquet" / file_name, FEED_TABLE, rows)
        job(spark, data_dir, output_dir)

    data_dir = str(tmp_path)
    output_dir = f"{tmp_path}/out"
    write_and_process("0.parquet", range(1000))
    backups = {file: file.read_bytes() for file in tmp_path.glob("out/**/*.parquet")}
    for file in backups:
        file.write_bytes(b"spoilt on purpose")
    write_and_process("1.parquet", range(1000, 1010))
    for file, content in backups.items():
        file.write_bytes(content)
    assert_matches_sql(job(spark, data_dir, output_dir), JOBS[job][0], data_dir)


def test_restarted_stream_scores_each_message_once_with_same_model(spark, tmp_path):
    source = IncrementalSource(tmp_path, "passenger_feed")
    output_dir = f"{tmp_path}/out"
    assert scoring.stream_score_passengers(spark, source.data_dir, output_dir).isEmpty()
    source.deliver(0)
    scoring.stream_score_passengers(spark, source.data_dir, output_dir)
    relabelled = [
        {**row, "transported": True}
        for row in make_edge_case_tables()["train_passengers"]
    ]
    write_tables(Path(source.data_dir), {"train_passengers": relabelled})
    source.deliver(1)
    source.deliver(2)
    scored = scoring.stream_score_passengers(
        spark, source.data_dir, output_dir
    ).toPandas()

    messages = (
        read_table(spark, source.data_dir, "passenger_feed").distinct().toPandas()
    )
    assert sorted(scored.message_id) == sorted(messages.message_id)
    by_measures = scored.merge(messages).groupby(list(MEASURES), dropna=False)
    assert by_measures.size().max() > 3
    assert by_measures.probability.nunique().max() == 1


def test_streaming_predictions_correlate_with_spending(spark, medium_dir):
    scored_df = scoring.stream_score_passengers(spark, medium_dir)
    assert_predictions_follow_spending(
        scored_df, read_table(spark, medium_dir, "passenger_feed").distinct()
    )


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path, configure):
    configure(TRIGGER_SECONDS, 1)
    source = IncrementalSource(tmp_path, FEED_TABLE)
    output_dir = f"{tmp_path}/out"
    table = KeyedTable(spark, f"{output_dir}/feed_quality", ["hour_start"])
    source.deliver(0)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            feed.stream_missing_by_hour, spark, source.data_dir, output_dir
        )
        try:
            wait_until(lambda: table.has_batch(0))
            source.deliver(1)
            wait_until(lambda: table.has_batch(1))
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(future.result(), final.FEED_QUALITY_PER_HOUR, source.data_dir)


def test_removes_most_duplicates_before_shuffle(spark):
    duplicates_df = spark.range(50_000, numPartitions=2).selectExpr(
        "least(id, 99) AS id", "NULL + 1 AS v"
    )
    deduplicated_df = deduplicate_within_batches(duplicates_df, duplicates_df.columns)
    assert deduplicated_df.distinct().count() == 100
    assert deduplicated_df.count() < 110


def test_stream_restores_session_config(spark, small_dir):
    feed.stream_missing_by_hour(spark, small_dir)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert not spark.streams.active
