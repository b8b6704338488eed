"""Test the corpus pipeline on synthetic data with cases for each filter. Toxic words are made up."""

import pytest

import corpus_pipeline
from gangway.runtime import create_small_df
from tests.helpers import Interrupted, stopping_before_publishing
from tests.llm.texts import (
    long_text,
    generate_text,
    tiktoken_of,
    add_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(40, seed=-1)
CLEAN_DOCS = [(i, generate_text(80, seed=10 + i)) for i in range(200)]
TOXIC_DOCS = [
    (300 + i, f"grue {generate_text(80, 300 + i)} vorp snark") for i in range(40)
]
EDGE_CASE_DOCS = [(400, None), (401, long_text()), (None, generate_text(80, seed=402))]
DUPLICATE_DOCS = [
    (500, ""),
    (501, f"{long_text()} more"),
    (502, CLEAN_DOCS[7][1].upper()),
    CLEAN_DOCS[9],
]
CONTAMINATED_DOCS = [
    (600, f"{generate_text(90, seed=600)} {BENCHMARK_ITEM}"),
    (601, f"{BENCHMARK_ITEM[:50]}?x {BENCHMARK_ITEM[55:]} {generate_text(9, 1)}"),
]
CONFLICTING_COLUMNS = ("score", "fingerprint", "row", "decoded", "token_ids")


def write_corpus(spark, output_dir, documents_df, labels):
    tables = {
        "documents": add_conflicting_columns(documents_df, *CONFLICTING_COLUMNS),
        "labels": create_small_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_small_df(
            spark, [(0, BENCHMARK_ITEM), (1, None)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, documents_of, tmp_path_factory):
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_DOCS[:150]] + [
        (doc_id, 1) for doc_id, _ in TOXIC_DOCS[:30]
    ]
    documents_df = documents_of(
        CLEAN_DOCS + TOXIC_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), documents_df, labels)


def test_each_filter_drops_only_its_target_rows(spark, corpus_dir):
    input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_per_stage = [
        CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + EDGE_CASE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + EDGE_CASE_DOCS,
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_per_stage):
        filtered_df = stage(spark, input_df, corpus_dir).checkpoint()
        assert filtered_df.dtypes == input_df.dtypes
        actual = sorted(map(tuple, filtered_df.collect()), key=str)
        assert actual == sorted(
            (row + CONFLICTING_COLUMNS for row in expected), key=str
        )
        input_df = filtered_df


def test_interrupted_run_resumes_and_encodes_remaining_documents(
    spark, corpus_dir, tmp_path, monkeypatch
):
    with stopping_before_publishing(monkeypatch, "decontamination"), pytest.raises(
        Interrupted
    ):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    monkeypatch.delattr(corpus_pipeline, "drop_toxic")
    monkeypatch.delattr(corpus_pipeline, "drop_near_duplicates")
    rows = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    expected = {
        doc_id: tiktoken_of().encode_ordinary(text or "")
        for doc_id, text in CLEAN_DOCS + EDGE_CASE_DOCS
    }
    assert {row.doc_id: row.token_ids for row in rows} == expected
    assert len(rows) == len(expected)
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
    assert {row.decoded for row in rows} == {"decoded"}


def test_empty_corpus_returns_no_rows(spark, documents_of, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents_of([]), [])
    ).isEmpty()
