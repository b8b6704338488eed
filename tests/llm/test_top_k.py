"""Tests for the threshold algorithm (top-k search) against a brute-force reference."""

import math
from operator import mul

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gangway.llm.queries import search_embeddings
from gangway.llm.top_k import (
    BLOCK_VALUES,
    SortedLists,
    quantize_vector,
    top_inner_products,
)
from gangway.runtime import create_small_df
from tests.helpers import get_query_plan
from tests.llm.texts import add_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(queries, candidates, k):
    rows = []
    for query_id, query in sorted(queries.items()):
        scores = {
            key: sum(map(mul, query, v))
            for key, v in candidates.items()
            if key != query_id
        }
        top_ids = sorted(scores, key=lambda key: (-scores[key], key))[:k]
        rows += [
            (query_id, rank, key, scores[key]) for rank, key in enumerate(top_ids, 1)
        ]
    return rows


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(*[st.integers(-2, 2)] * 3), min_size=1, max_size=40),
    st.integers(1, 6),
)
def test_search_matches_reference_with_ties_and_negative_values(vectors, k):
    candidates = dict(zip(range(len(vectors), 0, -1), vectors))
    index = SortedLists(np.array(list(candidates)), np.array(vectors))
    for query_ids in ([1], list(candidates)):
        results = index.search(
            np.array([candidates[key] for key in query_ids]), k, np.array(query_ids)
        )
        for key, result in zip(query_ids, results, strict=True):
            expected = reference_top_k({key: candidates[key]}, candidates, k)
            assert list(zip(result.ids, result.scores)) == [row[2:] for row in expected]


def test_search_terminates_early_on_upper_bound():
    vectors = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    query = np.array([900, -200, 100])
    (result,) = SortedLists(np.arange(len(vectors)), vectors).search(query[None], k=10)
    assert (
        result.ids.tolist()
        == np.argsort(-(vectors @ query), kind="stable")[:10].tolist()
    )
    assert result.scored < len(vectors) / 20


def test_batched_queries_terminate_independently():
    vectors = np.random.default_rng(2).normal(0, 1000, (20_000, 3)).astype(np.int64)
    queries = np.vstack([[0, 0, 0], vectors[:500]])
    tied_result, *other_results = SortedLists(np.arange(len(vectors)), vectors).search(
        queries, k=10
    )
    assert (tied_result.ids.tolist(), tied_result.scored) == (
        list(range(10)),
        len(vectors),
    )
    for query, result in zip(queries[1:], other_results, strict=True):
        assert (
            result.ids.tolist()
            == np.argsort(-(vectors @ query), kind="stable")[:10].tolist()
        )
        assert result.scored < len(vectors) / 3


@pytest.mark.parametrize("large", [2**25, 2**53, 2**62])
def test_large_scores_keep_integer_precision(large):
    vectors = np.array([[large, 0], [large, 1], [large, -1]])
    (result,) = SortedLists(np.arange(3), vectors).search(np.array([[1, 1]]), k=2)
    assert list(zip(result.ids, result.scores)) == [(1, large + 1), (0, large)]


def test_top_k_across_many_blocks_with_duplicate_vectors(spark, configure):
    configure(BLOCK_VALUES, 100)
    random_vectors = np.random.default_rng(1).integers(-9, 9, (200, 5)).tolist()
    vectors = dict(enumerate(random_vectors + [[8, 8, -8, 0, 8]] * 100))
    df = create_small_df(spark, vectors.items(), VECTOR_SCHEMA)
    result_df = top_inner_products(df.where("vec_id % 4 = 0"), df, 7)
    queries = {key: vector for key, vector in vectors.items() if key % 4 == 0}
    assert sorted(result_df.collect()) == reference_top_k(queries, vectors, 7)
    assert "Cartesian" not in get_query_plan(
        result_df
    ) and "Broadcast" not in get_query_plan(result_df)
    assert "hashpartitioning(task" not in get_query_plan(result_df)


def test_top_k_handles_edge_case_inputs(spark):
    valid_vectors = {0: [1, 2], -5: [3], 2: [], 3: [1, 1, 7], 4: [0, 0]}
    ignored_rows = [(None, [9, 9]), (8, None), (9, [9, None]), (0, [1, 2]), (3, [0, 9])]
    df = create_small_df(spark, [*valid_vectors.items(), *ignored_rows], VECTOR_SCHEMA)
    df = add_conflicting_columns(df, "id", "rank", "score", "query_block")
    assert sorted(top_inner_products(df, df, 10).collect()) == reference_top_k(
        valid_vectors, valid_vectors, 10
    )
    assert top_inner_products(df, df.limit(0), 10).collect() == []
    assert top_inner_products(df.limit(0), df, 10).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        top_inner_products(df, df, 0)


def test_scores_saturate_on_int64_overflow():
    vectors = np.array([[2**62, -(2**62) + 1], [2**62, 0], [-(2**62), 0], [1, 1]])
    (result,) = SortedLists(np.arange(4), vectors).search(np.array([[8, 8]]), k=4)
    assert list(zip(result.ids, result.scores)) == [
        (1, 2**63 - 1),
        (3, 16),
        (0, 8),
        (2, -(2**63)),
    ]


def test_quantize_vector_rounds_down_and_nulls_non_finite_values(spark):
    components = [0.5, -0.0001, math.nan, math.inf, -math.inf, None]
    df = create_small_df(spark, [(components,)], "embedding array<float>")
    assert (
        df.select(quantize_vector("embedding", 1024)).first()[0]
        == [512, -1] + [None] * 4
    )


def test_search_embeddings_queries_every_hundredth_vector(spark, small_dir):
    embeddings = pd.read_parquet(f"{small_dir}/embeddings.parquet")
    quantized = (
        [math.floor(1024 * float(x)) for x in vector] for vector in embeddings.embedding
    )
    vectors = dict(zip(embeddings.vec_id, quantized))
    queries = {key: vector for key, vector in vectors.items() if key % 100 == 0}
    result_df = search_embeddings(spark, small_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(result_df.collect()) == reference_top_k(queries, vectors, 10)
