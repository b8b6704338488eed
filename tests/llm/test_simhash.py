"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash

from gangway.llm.components import connected_components
from gangway.llm.gray_index import PAGE_SIZE, GrayIndex, spanning_edges, with_gray_rank
from gangway.llm.queries import group_near_duplicates
from gangway.llm.simhash import SimHash, drop_near_duplicates, near_duplicate_components
from gangway.runtime import create_small_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    long_text,
    generate_text,
    add_conflicting_columns,
)


def reference_fingerprint(text, shingle_size=3):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    shingles = (
        " ".join(words[start : start + shingle_size]).encode() for start in starts
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_roots(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def reference_edges(fingerprints, max_distance):
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    return fingerprints[np.argwhere(np.triu(distances <= max_distance, 1))].tolist()


def reference_components(rows, simhash=SimHash()):
    fingerprints = [
        reference_fingerprint(text, simhash.shingle_words) for _, text in rows
    ]
    roots = reference_roots(
        fingerprints,
        reference_edges(np.array(fingerprints, np.uint64), simhash.max_distance),
    )
    id_root_pairs = sorted(
        (doc_id, roots[fp])
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    )
    min_id_by_root = {root: doc_id for doc_id, root in reversed(id_root_pairs)}
    return Counter(
        (doc_id, f"{fp:016x}", min_id_by_root.get(roots[fp]))
        for (doc_id, _), fp in zip(rows, fingerprints)
    )


def make_clustered_fingerprints(count):
    """Generate equal parts random fingerprints, near-duplicate chains and a cluster varying in ten bits."""
    rng = random.Random(1)
    fingerprints, cluster_mask = [0, 2**64 - 1], sum(
        1 << bit for bit in rng.sample(range(64), 10)
    )
    for _ in range(count // 3):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints += [rng.getrandbits(64), rng.choice(fingerprints) ^ flip_mask]
    fingerprints += [
        fingerprints[2] ^ rng.getrandbits(64) & cluster_mask for _ in range(count // 3)
    ]
    return np.unique(np.array(fingerprints, np.uint64))


def test_gray_rank_inverts_gray_code(spark):
    codes_df = spark.range(-300, 300).selectExpr(
        "id", "id ^ shiftrightunsigned(id, 1) AS code"
    )
    assert with_gray_rank(codes_df, "code").where("gray_rank <> id").isEmpty()


@pytest.mark.parametrize("max_distance", [0, 3, 7])
def test_index_close_pairs_match_brute_force(max_distance):
    fingerprints = make_clustered_fingerprints(1000)
    index = GrayIndex(fingerprints)
    pairs = np.hstack(list(index.close_pairs(index, max_distance)))
    assert sorted(fingerprints[pairs.T].tolist()) == reference_edges(
        fingerprints, max_distance
    )


@pytest.mark.parametrize("max_distance", [0, 3, 5])
def test_small_page_size_preserves_connectivity(spark, configure, max_distance):
    configure(PAGE_SIZE, 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    fingerprints = make_clustered_fingerprints(900).view(np.int64)
    fingerprints_df = create_small_df(
        spark, zip(fingerprints.tolist()), "fingerprint bigint"
    )
    actual = reference_roots(
        fingerprints.tolist(), spanning_edges(fingerprints_df, max_distance).collect()
    )
    assert actual == reference_roots(
        fingerprints.tolist(), reference_edges(fingerprints, max_distance)
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
    ]
    components_df = connected_components(
        create_small_df(spark, edges * 2, "left bigint, right bigint")
    )
    roots = reference_roots({node for edge in edges for node in edge}, edges)
    assert sorted(components_df.collect()) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


@pytest.fixture(scope="module")
def odd_rows():
    original = generate_text(1500, seed=3)
    near_duplicates = [
        f"{original} {generate_text(length, seed=length)}"
        for length in range(0, 120, 6)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "Été",
        "été",
        *near_duplicates,
        original.upper(),
    ]
    texts += [long_text(), f"{long_text()} more"]
    return [
        *enumerate(texts),
        (3, "one"),
        (3, "other"),
        (None, "one"),
        (None, "x"),
        (None, "x"),
    ]


def test_assigns_components_to_edge_case_rows(documents_of, odd_rows):
    df = add_conflicting_columns(
        documents_of(odd_rows), "fingerprint", "component_id", "leader"
    )
    simhash = SimHash(shingle_words=2, max_distance=4)
    actual = near_duplicate_components(df, simhash).collect()
    assert Counter(actual) == reference_components(odd_rows, simhash)


def test_deduplication_keeps_one_row_per_component(
    documents_of, odd_rows, large_table_paths
):
    hot_key_rows = [(1000 + i, "a text with many copies") for i in range(100)]
    df = add_conflicting_columns(
        documents_of(odd_rows + hot_key_rows), "row", "text_hash", "leads"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = {
        (doc_id, fp)
        for doc_id, fp, component_id in reference_components(odd_rows + hot_key_rows)
        if doc_id == component_id
    }
    actual = [
        (row.doc_id, f"{reference_fingerprint(row.text):016x}")
        for row in deduplicated_df.collect()
    ]
    assert Counter(actual) == Counter(expected)


def test_empty_input_returns_no_components(documents_of):
    assert near_duplicate_components(documents_of([])).collect() == []


def test_job_assigns_every_document_to_a_component(spark, medium_dir):
    documents = pd.read_parquet(f"{medium_dir}/documents.parquet")
    expected = reference_components(list(zip(documents.doc_id, documents.text)))
    assert Counter(group_near_duplicates(spark, medium_dir).collect()) == expected
