"""Test backoff scores against a recursive reference implementation based on n-gram counters."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gangway.llm.backoff import BLOCK_WORDS, backoff_scores
from gangway.llm.count_tables import BLOCK_CHUNKS, shards_per_level
from gangway.llm.packing import pack_sorted, unpack_sorted
from gangway.llm.queries import score_with_backoff
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    long_text,
    generate_text,
    add_conflicting_columns,
    words_of,
)


def reference_ngram_counts(texts, order):
    """Count n-grams of length 1 to `order`. The empty tuple maps to the total word count."""
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*(words[start:] for start in range(n))))
    return counts


def reference_scores(texts, corpus=None, order=3, discount=0.4):
    counts = reference_ngram_counts(texts if corpus is None else corpus, order)

    def score_ngram(ngram, held_out):
        if count := counts[ngram] - held_out[ngram]:
            return count / (counts[ngram[:-1]] - held_out[ngram[:-1]])
        return discount * (
            score_ngram(ngram[1:], held_out)
            if ngram[1:]
            else 1 / (counts[()] - held_out[()] + 1)
        )

    for text in texts:
        words, held_out = words_of(text), reference_ngram_counts(
            [text] if corpus is None else [], order
        )
        ngrams = [
            tuple(words[max(0, end - order) : end]) for end in range(1, len(words) + 1)
        ]
        log_score = math.fsum(
            math.log10(score_ngram(ngram, held_out)) for ngram in ngrams
        )
        backoff_count = sum(counts[ngram] == held_out[ngram] for ngram in ngrams)
        yield len(words), backoff_count, log_score, (
            10 ** (-log_score / len(words)) if words else math.nan
        )


def assert_scores(scores_df, expected):
    actual = scores_df.toPandas().sort_values("doc_id").drop(columns="doc_id")
    np.testing.assert_allclose(actual.to_numpy(float), list(expected), rtol=1e-9)


@given(st.sets(st.integers(0, 2**64 - 1)))
def test_packed_keys_round_trip(keys):
    assert unpack_sorted(
        pack_sorted(np.array(sorted(keys), np.uint64))
    ).tolist() == sorted(keys)


@pytest.mark.parametrize("order", [1, 4])
def test_scores_across_blocks_and_shards_with_duplicates(
    documents_of, configure, order
):
    configure(BLOCK_WORDS, 300)
    texts = [generate_text(seed, seed, vocabulary=25) for seed in range(60)] + [
        generate_text(30, 1)
    ] * 30
    scores_df = backoff_scores(documents_of(texts), order=order, discount=0.3)
    assert_scores(scores_df, reference_scores(texts, order=order, discount=0.3))


@pytest.mark.parametrize(("chunks", "by_others"), [(3, True), (5, False)])
def test_scores_with_multilevel_count_aggregation(
    documents_of, configure, chunks, by_others
):
    configure(BLOCK_WORDS, 200)
    configure(BLOCK_CHUNKS, chunks)
    texts = [generate_text(seed, seed, vocabulary=40) for seed in range(60)] + [
        generate_text(30, 1)
    ] * 30
    corpus = None if by_others else texts[::2]
    scores_df = backoff_scores(
        documents_of(texts), corpus and documents_of(corpus), order=2
    )
    assert_scores(scores_df, reference_scores(texts, corpus, order=2))


@pytest.mark.parametrize(
    ("blocks", "levels"), [(0, 1), (4096, 1), (4097, 2), (10**7, 2)]
)
def test_chunks_per_block_stay_bounded_as_corpus_grows(spark, blocks, levels):
    shard_counts = shards_per_level(spark, blocks)
    assert len(shard_counts) == levels and shard_counts[-1] >= blocks
    for parent_shards, child_shards in pairwise([1, *shard_counts]):
        assert (
            child_shards % parent_shards == 0
            and child_shards // parent_shards <= BLOCK_CHUNKS.default
        )


def test_scores_edge_case_rows(documents_of):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text()]),
        (99, "ba be"),
        (99, "ba be"),
        (None, "one ba"),
    ]
    scores_df = backoff_scores(
        add_conflicting_columns(documents_of(rows), "block", "n", "perplexity")
    )
    assert_scores(scores_df, reference_scores([text for _, text in rows]))


@pytest.mark.parametrize(
    "corpus", [[], ["The cat sat.", "the cat ran", None, "a cat sat down"]]
)
def test_scores_against_separate_corpus(documents_of, corpus):
    texts = ["the cat sat down", "down sat cat the", "unheard of", None]
    scores_df = backoff_scores(documents_of(texts), documents_of(corpus).select("text"))
    assert_scores(scores_df, reference_scores(texts, corpus))


def test_empty_input_returns_no_scores(documents_of):
    assert backoff_scores(documents_of([])).collect() == []


def test_job_computes_leave_one_out_scores(spark, small_dir):
    texts = list(
        pd.read_parquet(f"{small_dir}/documents.parquet").sort_values("doc_id").text
    )
    assert_scores(score_with_backoff(spark, small_dir), reference_scores(texts))
