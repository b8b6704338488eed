"""Test pre-tokenisation against the split regex and encoding against tiktoken."""

import hashlib

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, pre_tokenizers

from gangway.llm.byte_bpe import BytePairCodec, with_decoded_bytes, with_token_ids
from gangway.llm.pretokens import SPLIT_PATTERN, PieceCache, pretokenize
from gangway.llm.queries import encode_and_decode
from gangway.llm.ragged import Ragged
from gangway.llm.tables import RANK_FILE, vocabulary_path
from gangway.runtime import create_small_df
from tests.helpers import get_query_plan, values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    long_text,
    tiktoken_encoding,
    tiktoken_of,
    edge_case_text_strategy,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(vocabulary_path(RANK_FILE))


@settings(deadline=None, max_examples=200)
@given(st.lists(edge_case_text_strategy, min_size=1, max_size=8))
def test_pretokenize_matches_split_pattern(texts):
    pretokenized = pretokenize(pa.array(texts))
    pieces = [piece.decode() for piece in pretokenized.pieces.to_binary().to_pylist()]
    splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
    for text, start, end in zip(
        texts, pretokenized.text_offsets, pretokenized.text_offsets[1:]
    ):
        assert pieces[start:end] == [
            match for match, _ in splitter.pre_tokenize_str(text)
        ]


@settings(deadline=None)
@given(st.lists(edge_case_text_strategy, min_size=1, max_size=8))
def test_encoding_matches_tiktoken_and_round_trips(codec, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == list(map(tiktoken_of().encode_ordinary, texts))
    assert codec.decode(ids).to_binary().to_pylist() == list(map(str.encode, texts))


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab", max_size=30),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, text):
    vocabulary = [bytes([byte]) for byte in range(256)] + list(map(str.encode, tokens))
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    ids = BytePairCodec(ranks).encode(pa.array([text]))
    assert ids.values.tolist() == tiktoken_encoding(ranks).encode_ordinary(text)


def test_piece_cache_reuses_encodings_and_stays_correct_when_full(monkeypatch):
    monkeypatch.setattr(PieceCache, "_CAPACITY", 4)
    cache_misses = []

    def encode_piece(piece):
        cache_misses.append(piece)
        return list(piece)

    cache = PieceCache()
    for batch in (b"abab", b"bc", b"cdefg", b"ag"):
        ids = cache.encode(
            Ragged.of_buffers([bytes([byte]) for byte in batch]), encode_piece
        )
        assert ids.values.tolist() == list(batch)
    assert b"".join(cache_misses) == b"abcdefgg"


@pytest.mark.parametrize("file_name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_rows_round_trip_with_correct_offsets(documents_of, file_name):
    texts = [*EDGE_CASE_TEXTS, long_text(), "a" * 20_001]
    codec = BytePairCodec.load(vocabulary_path(file_name))
    reference = tiktoken_of(file_name)
    df = add_conflicting_columns(documents_of(texts), "token_ids", "decoded", "other")
    result = with_decoded_bytes(with_token_ids(df, codec, offsets=True), codec)
    assert result.columns == [*df.columns, "token_offsets"]
    for text, row in zip(
        texts, result.toArrow().sort_by("doc_id").to_pylist(), strict=True
    ):
        assert row["token_ids"] == reference.encode_ordinary(text or "")
        assert (row["decoded"], row["other"]) == ((text or "").encode(), "other")
        spans = zip(row["token_offsets"], [*row["token_offsets"][1:], None])
        tokens = [row["decoded"][start:end] for start, end in spans]
        assert tokens == reference.decode_tokens_bytes(row["token_ids"])


def test_unknown_ids_and_invalid_utf8_decode_to_replacement_character(spark, codec):
    df = create_small_df(
        spark, enumerate([None, [], [64, -1, None, 10**6]]), "n int, ids array<int>"
    )
    assert values(with_decoded_bytes(df, codec, "ids"), "decoded") == [
        b"",
        b"",
        "a���".encode(),
    ]
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    decoded_df = with_decoded_bytes(with_token_ids(invalid_utf8_df, codec), codec)
    assert values(decoded_df, "decoded") == ["a�".encode()]


def test_empty_input_returns_no_rows(documents_of, codec):
    assert (
        with_decoded_bytes(with_token_ids(documents_of([]), codec), codec).collect()
        == []
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


def test_job_hashes_every_document_without_shuffle(spark, small_dir):
    result = encode_and_decode(spark, small_dir)
    expected = set()
    for document in pd.read_parquet(f"{small_dir}/documents.parquet").itertuples():
        ids = tiktoken_of().encode_ordinary(document.text)
        hash_inputs = (" ".join(map(str, ids)), document.text)
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.add((document.doc_id, len(ids), *digests))
    assert set(result.collect()) == expected
    assert "Exchange" not in get_query_plan(result)
