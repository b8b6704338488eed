"""Test token counts against the Hugging Face tokenizers library."""

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gangway.llm.queries import count_tokens
from gangway.llm.tables import TOKENIZER_FILE, vocabulary_path
from gangway.llm.token_counts import MergeTable, with_token_count
from tests.helpers import get_query_plan, values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    library_ids,
    long_text,
    generate_text,
    edge_case_text_strategy,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def merges():
    return MergeTable.load(vocabulary_path(TOKENIZER_FILE))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        edge_case_text_strategy | st.text("ab=- ", max_size=40), min_size=1, max_size=8
    )
)
def test_counts_match_tokenizers_library(merges, texts):
    assert merges.count(pa.array(texts)).tolist() == [
        len(library_ids(text)) for text in texts
    ]


def test_edge_case_rows_and_very_long_pieces(documents_of, merges):
    texts = [
        *EDGE_CASE_TEXTS,
        long_text(),
        "a" * 100_001,
        generate_text(5000, seed=1).replace(" ", ""),
    ]
    df = documents_of([(None, "no id"), *enumerate(texts)])
    result = with_token_count(add_conflicting_columns(df, "n_tokens"), merges)
    assert result.columns == ["doc_id", "text", "n_tokens"]
    assert values(result, "n_tokens") == [
        len(library_ids(text)) for text in ["no id", *texts]
    ]


def test_empty_input_returns_no_rows(documents_of, merges):
    assert with_token_count(documents_of([]), merges).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        MergeTable.load(vocabulary_path("word_bpe_49k.json"))


def test_job_counts_tokens_per_document_without_shuffle(spark, small_dir):
    result = count_tokens(spark, small_dir)
    expected = set()
    for document in pd.read_parquet(f"{small_dir}/documents.parquet").itertuples():
        n_tokens = len(library_ids(document.text))
        expected.add(
            (document.doc_id, len(document.text.encode()), n_tokens, n_tokens > 512)
        )
    assert set(result.collect()) == expected
    assert "Exchange" not in get_query_plan(result)
