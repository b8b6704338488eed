"""Test leak detection against a reference edit distance, using synthetic items and injected typos."""

import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gangway.llm import decontamination
from gangway.llm.decontamination import (
    BLOCK_CHARACTERS,
    BenchmarkBlock,
    LeakSearchConfig,
    drop_contaminated,
    with_leaked_items,
)
from gangway.llm.edit_distance import substring_distance, lower_bound_exceeds
from gangway.llm.queries import find_benchmark_leaks
from gangway.runtime import create_small_df
from tests.helpers import values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    long_text,
    generate_text,
    add_conflicting_columns,
    words_of,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [
    generate_text(n_words, seed=1000 + n_words) for n_words in range(6, 66)
]


def reference_edit_distance(pattern, text):
    """Return the minimum edit distance to any substring of `text`, using row-wise dynamic programming."""
    columns = np.arange(len(text) + 1)
    characters = np.array(list(text))
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (characters != character))
        )
        row = np.minimum.accumulate(row - columns) + columns
    return row.min()


def folded(text):
    return " ".join(words_of(text))


def add_typos(text, typo_rate, rng):
    characters = list(text)
    for position in rng.sample(range(len(text)), int(typo_rate * len(text))):
        characters[position] = rng.choice(["x", "", f"{text[position]}q"])
    return "".join(characters)


@pytest.fixture(scope="module")
def block():
    return BenchmarkBlock(list(enumerate(BENCHMARK_ITEMS)), LeakSearchConfig())


@settings(max_examples=300, deadline=None)
@given(
    st.text("abé", min_size=1, max_size=80), st.text("abéc", min_size=1, max_size=100)
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


@settings(max_examples=500, deadline=None)
@given(
    st.text("abcdé", min_size=1, max_size=30), st.text("abcdé", min_size=1, max_size=40)
)
def test_lower_bound_never_rejects_true_match(pattern, text):
    assert not lower_bound_exceeds(
        pattern, text, reference_edit_distance(pattern, text)
    )


def test_common_phrase_does_not_trigger_verification(monkeypatch):
    phrase = "which of the following statements is true of all these"
    verified_patterns = []

    def spy_substring_distance(pattern, text):
        verified_patterns.append(pattern)
        return substring_distance(pattern, text)

    monkeypatch.setattr(decontamination, "substring_distance", spy_substring_distance)
    items = [f"{phrase} {item}" for item in BENCHMARK_ITEMS[40:]]
    texts = [f"Question {i}: {phrase} birds?" for i in range(50)]
    matches = BenchmarkBlock(list(enumerate(items)), LeakSearchConfig()).matches(
        pa.array(texts)
    )
    assert (matches.to_pylist(), verified_patterns) == ([[]] * len(texts), [])


def test_finds_exact_copies_at_any_offset(block):
    for prefix_words, suffix_words in (
        (0, 0),
        (1, 0),
        (0, 9),
        (7, 3),
        (33, 50),
        (211, 0),
    ):
        texts = [
            f"{generate_text(prefix_words, n)} {item} {generate_text(suffix_words, n)}"
            for n, item in enumerate(BENCHMARK_ITEMS)
        ]
        matches = block.matches(pa.array(texts)).to_pylist()
        assert matches == [
            [{"item_id": n, "edit_distance": 0}] for n in range(len(BENCHMARK_ITEMS))
        ]


def test_fuzzy_matching_meets_target_recall_without_false_positives(block):
    rng, recalled = random.Random(5), []
    for typo_rate in (0.1, 0.14, 0.14, 0.14, 0.15, 0.15, 0.2, 0.4):
        edited_items = [add_typos(item, typo_rate, rng) for item in BENCHMARK_ITEMS]
        texts = [
            f"{generate_text(rng.randrange(60), 1)} {edited_item} {generate_text(9, 2)}"
            for edited_item in edited_items
        ]
        for item_id, matches in enumerate(block.matches(pa.array(texts)).to_pylist()):
            distance = reference_edit_distance(
                BENCHMARK_ITEMS[item_id], folded(texts[item_id])
            )
            if distance <= 0.15 * len(BENCHMARK_ITEMS[item_id]):
                recalled.append(
                    matches == [{"item_id": item_id, "edit_distance": distance}]
                )
            else:
                assert matches == []
    assert len(recalled) > 300 and np.mean(recalled) >= 0.96


def test_higher_target_recall_requires_more_repetitions():
    def count_repetitions(target_recall):
        config = LeakSearchConfig(max_edit_share=0.2, target_recall=target_recall)
        (size_class,) = BenchmarkBlock(
            list(enumerate(BENCHMARK_ITEMS[12:])), config
        ).size_classes
        assert size_class.index.recall >= target_recall
        return size_class.index.walks

    assert count_repetitions(0.5) < count_repetitions(0.99)


def test_item_split_across_adjacent_texts_does_not_match(block):
    item = BENCHMARK_ITEMS[40]
    halves = [item[: len(item) // 2], item[len(item) // 2 :]]
    assert block.matches(pa.array(halves)).to_pylist() == [[], []]


def test_handles_highly_repetitive_texts_and_items():
    block = BenchmarkBlock(
        [(1, "a" * 400), (2, "ha " * 50 + BENCHMARK_ITEMS[20])], LeakSearchConfig()
    )
    matches = block.matches(pa.array(["a" * 100_000, "ha " * 30_000])).to_pylist()
    assert matches == [[{"item_id": 1, "edit_distance": 0}], []]


def test_matches_very_long_item_in_full_with_bounded_memory():
    item = generate_text(20_000, seed=3)
    texts = pa.array(
        [f"{generate_text(50, 777)} {item} end", item[:5000], *["short"] * 5000]
    )
    tracemalloc.start()
    try:
        matches = (
            BenchmarkBlock([(7, item)], LeakSearchConfig()).matches(texts).to_pylist()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches == [[{"item_id": 7, "edit_distance": 0}], *[[]] * 5001]
    assert peak_bytes < 150 << 20


def test_finds_edited_item_spanning_multiple_windows():
    item = generate_text(1000, seed=4)
    edited_item = add_typos(item, 0.14, random.Random(6))
    matches = (
        BenchmarkBlock([(7, item)], LeakSearchConfig())
        .matches(pa.array([edited_item]))
        .to_pylist()
    )
    assert matches == [
        [
            {
                "item_id": 7,
                "edit_distance": reference_edit_distance(item, folded(edited_item)),
            }
        ]
    ]


def test_edge_case_rows_with_multiple_benchmark_blocks(spark, documents_of, configure):
    configure(BLOCK_CHARACTERS, 200)
    first = BENCHMARK_ITEMS[10]
    second = BENCHMARK_ITEMS[30]
    third = BENCHMARK_ITEMS[50]
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, third),
        (4, None),
        (5, ""),
        (6, "one"),
    ]
    reformatted = second.upper().replace(" ", "!!\n")
    contaminated_rows = [
        (20, f"{long_text()} {first}"),
        (21, f"{reformatted} {first[:9]}x{first[9:]}"),
    ]
    contaminated_rows += [(22, third), (22, third)]
    clean_rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS)]
    df = add_conflicting_columns(
        documents_of(clean_rows + contaminated_rows),
        "leaks",
        "row",
        "text_hash",
        "item_id",
    )
    benchmark_df = create_small_df(spark, items, BENCHMARK_SCHEMA)

    actual = values(with_leaked_items(df, benchmark_df), "contaminated", "leaks", "row")
    expected_leaks = [[]] * len(clean_rows) + [
        [(1, 0)],
        [(1, 1), (2, 0)],
        [(None, 0)],
        [(None, 0)],
    ]
    assert actual == [(bool(leaks), leaks, "row") for leaks in expected_leaks]


def test_drops_rows_by_text_regardless_of_id(spark, documents_of, large_table_paths):
    rows = [
        (1, BENCHMARK_ITEMS[9]),
        (1, "clean"),
        (None, BENCHMARK_ITEMS[9]),
        (None, None),
        *[(2, BENCHMARK_ITEMS[9])] * 50,
    ]
    benchmark_df = create_small_df(spark, [(9, BENCHMARK_ITEMS[9])], BENCHMARK_SCHEMA)
    clean_df = drop_contaminated(
        add_conflicting_columns(documents_of(rows), "row"), benchmark_df
    )
    assert values(clean_df, *clean_df.columns) == [
        (None, None, "row"),
        (1, "clean", "row"),
    ]


def test_handles_empty_inputs(spark, documents_of):
    benchmark_df = create_small_df(spark, [(9, BENCHMARK_ITEMS[9])], BENCHMARK_SCHEMA)
    assert with_leaked_items(documents_of([]), benchmark_df).collect() == []
    assert drop_contaminated(documents_of([None, "", "?"]), benchmark_df).count() == 3
    assert drop_contaminated(
        documents_of(BENCHMARK_ITEMS), benchmark_df.limit(0)
    ).count() == len(BENCHMARK_ITEMS)


def test_job_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = (
        pd.read_parquet(f"{medium_dir}/benchmark.parquet")
        .set_index("item_id")
        .text.map(folded)
    )
    documents = pd.read_parquet(f"{medium_dir}/documents.parquet").sort_values("doc_id")
    expected = [
        [item_id for item_id, item in sorted(items.items()) if item in text]
        for text in map(folded, documents.text)
    ]
    assert any(expected)
    assert values(find_benchmark_leaks(spark, medium_dir), "item_ids") == expected
