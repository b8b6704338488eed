import pytest

from gangway.operators import encode
from gangway.operators.columns import (
    InvalidTableError,
    categorical_columns,
    select_features_and_target,
)
from gangway.operators.encode import OneHot, sparse_indicators, with_indicator_bits
from gangway.plans.encoding import align_scoring_levels, one_hot_observed
from gangway.runtime import create_small_df
from gangway.sources.store import Table
from tests.helpers import values
from tests.odd_tables import write_tables


@pytest.fixture
def rows(spark):
    records = [
        (1, "f", True, 1),
        (2, "F", False, 2),
        (3, None, None, 3),
        (4, "a.b", True, 4),
    ]
    return create_small_df(
        spark, records, "id long, deck string, vip boolean, age double"
    )


def test_one_hot_encodes_all_categorical_columns_with_requested_dtype(rows):
    encoded_df = OneHot.observed(rows, categorical_columns(rows)).encode(rows, "double")
    indicator_columns = ["deck_F", "deck_a_b", "deck_f_2", "vip_False", "vip_True"]
    assert encoded_df.dtypes[1:] == [
        (name, "double") for name in ["age", *indicator_columns]
    ]
    expected = [(0, 0, 1, 0, 1), (1, 0, 0, 1, 0), (0, 0, 0, 0, 0), (0, 1, 0, 0, 1)]
    assert values(encoded_df, *indicator_columns) == expected


def test_declared_levels_get_columns_and_unknown_levels_encode_as_zeros(rows):
    encoded_df = OneHot.declared({"deck": ["Z", "F"]}).encode(rows)
    assert values(encoded_df, "deck_Z", "deck_F") == [(0, 0), (0, 1), (0, 0), (0, 0)]


def test_high_cardinality_column_requires_sparse_encoding(rows, monkeypatch):
    monkeypatch.setattr(encode, "MOST_INDICATOR_COLUMNS", 2)
    with pytest.raises(InvalidTableError, match="sparse_indicators"):
        OneHot.observed(rows, ["deck"])
    assert values(sparse_indicators(rows, ["deck"], "id"), "indicator_index") == [
        2,
        0,
        1,
    ]


def test_stored_table_has_one_indicator_column_per_level(spark, odd_dir, tmp_path):
    bits_df = one_hot_observed(spark, odd_dir, str(tmp_path))
    stored_df = Table(spark, f"{tmp_path}/encoded_passengers").read()
    for source_column in ("deck", "cabin_part"):
        assert source_column not in stored_df.columns
        indicator_columns = [
            name for name in stored_df.columns if name.startswith(f"{source_column}_")
        ]
        bit_strings = [
            "".join(map(str, row)) for row in values(stored_df, *indicator_columns)
        ]
        assert bit_strings == values(bits_df, f"{source_column}_bits")


def test_column_without_levels_encodes_as_empty_string(rows):
    encoded_df = with_indicator_bits(rows, rows.limit(0), ["deck"], rows.columns[0])
    assert values(encoded_df, "deck_bits") == [""] * 4


def test_align_scoring_levels_handles_high_cardinality(spark, tmp_path):
    tables = {
        "train_passengers": [
            {"row_id": n, "cabin": f"{n:05}/1/P"} for n in range(15_000)
        ],
        "test_passengers": [
            {"row_id": 0, "cabin": "12345/2/P"},
            {"row_id": 1, "cabin": "X"},
        ],
    }
    aligned_df = align_scoring_levels(spark, write_tables(tmp_path, tables))
    assert values(aligned_df, "deck_bits", "cabin_part_bits", "has_unseen") == [
        ("0" * 12_345 + "1" + "0" * 2654, "1", False),
        ("0" * 15_000, "0", True),
    ]


def test_target_cannot_leak_into_features(rows):
    assert select_features_and_target(rows, "id", ["age"], "vip").columns == [
        "id",
        "age",
        "vip",
    ]
    with pytest.raises(InvalidTableError, match="target vip"):
        select_features_and_target(rows, "id", ["age", "vip"], "vip")
