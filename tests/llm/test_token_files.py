"""Test that token files round-trip exactly and can be read without Spark."""

import zlib
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from gangway.llm.queries import export_token_files
from gangway.llm.tables import TOKENIZER_FILE, vocabulary_path
from gangway.llm.token_files import (
    TokenizersEncoder,
    SequenceFile,
    SequenceLayout,
    read_token_files,
    shard_path,
    write_token_files,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    library_ids,
    long_text,
    edge_case_text_strategy,
    add_conflicting_columns,
)

LAYOUT = SequenceLayout(end_id=2, sequence_length=100)


@pytest.fixture(scope="module")
def encoder():
    return TokenizersEncoder(vocabulary_path(TOKENIZER_FILE))


@settings(deadline=None)
@given(st.lists(edge_case_text_strategy, min_size=1, max_size=8))
def test_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == list(
        map(library_ids, texts)
    )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = vocabulary_path("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    ids = TokenizersEncoder(path).encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == [encoding.ids for encoding in expected]


def test_edge_case_rows_round_trip_across_multiple_shards(
    spark, documents_of, encoder, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    duplicate_id_df = documents_of([(-1, "a"), (-1, "a"), (-1, "b ###")]).orderBy(
        xxhash64("text")
    )
    sorted_rows = [
        (None, "no id"),
        *duplicate_id_df.collect(),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    sorted_rows += [(50, long_text()), (2**40, "last")]
    df = add_conflicting_columns(
        documents_of(sorted_rows[::-1]), "shard", "start", "token_ids"
    )
    output_dir = f"{tmp_path}/tokens"
    manifest = write_token_files(df, output_dir, encoder, LAYOUT).collect()

    ids = [[*library_ids(text), 2] for _, text in sorted_rows]
    expected = list(
        zip(
            (doc_id for doc_id, _ in sorted_rows),
            accumulate(map(len, ids), initial=0),
            ids,
        )
    )
    assert (
        sorted(read_token_files(spark, output_dir).collect(), key=lambda row: row.start)
        == expected
    )

    token_stream = list(chain.from_iterable(ids))
    assert len(manifest) > 1
    for shard in manifest:
        table = pa.ipc.open_stream(shard_path(output_dir, shard.shard)).read_all()
        assert table.schema.types == [
            pa.list_(pa.uint16(), 100),
            pa.list_(pa.bool_(), 100),
        ]
        tokens, mask = (np.array(column.to_pylist()) for column in table)
        assert (
            tokens[mask].tolist() == token_stream[shard.first_token :][: shard.n_tokens]
        )
        assert len(table) == shard.n_sequences and mask[:-1].all()
        with SequenceFile(shard_path(output_dir, shard.shard)) as file:
            for index in (len(table) - 1, 0, len(table) // 2):
                allocated_before = pa.total_allocated_bytes()
                sequence = file.sequence(index)
                assert pa.total_allocated_bytes() <= allocated_before
                np.testing.assert_array_equal(sequence, [tokens[index], mask[index]])


def test_rows_with_same_id_are_distributed_across_shards(
    documents_of, encoder, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = documents_of([(None, f"text {i}") for i in range(400)])
    manifest = write_token_files(df, str(tmp_path), encoder, LAYOUT).toPandas()
    assert manifest.n_documents.sum() == 400 and manifest.n_documents.max() < 100


def test_preserves_token_ids_above_uint16_range(spark, documents_of, encoder, tmp_path):
    write_token_files(
        documents_of(["a"]), f"{tmp_path}/a b", encoder, SequenceLayout(70_000, 1)
    )
    assert read_token_files(spark, f"{tmp_path}/a b").collect() == [
        (0, 0, [64, 70_000])
    ]


def test_empty_input_round_trips_and_overwrite_is_rejected(
    spark, documents_of, encoder, tmp_path
):
    write_token_files(documents_of([]), str(tmp_path), encoder, LAYOUT)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents_of(["a"]), str(tmp_path), encoder, LAYOUT)


def test_job_lists_every_exported_document(spark, small_dir):
    expected, offset = set(), 0
    for row in (
        pd.read_parquet(f"{small_dir}/documents.parquet")
        .sort_values("doc_id")
        .itertuples()
    ):
        ids = np.array([*library_ids(row.text), 2], "<u4")
        expected.add((row.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert set(export_token_files(spark, small_dir).collect()) == expected
