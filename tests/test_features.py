"""Tests for feature values against hand-computed results, and for matrix persistence and reuse."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gangway.operators.columns import InvalidTableError
from gangway.plans import features, matrices, spending
from gangway.plans.matrices import MatrixLayout
from gangway.runtime import create_small_df
from gangway.schema import SERVICES
from gangway.sources.store import Table
from gangway.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.helpers import (
    Interrupted,
    get_query_plan,
    stopping_before_publishing,
    values,
)
from tests.odd_tables import make_edge_case_tables, write_tables

PASSENGERS = [
    (1, "0001_01", "H1", False, "B/0/P", "D1", 40, 100, 0, 0, 0, 0),
    (2, "0001_02", "H1", True, "B/0/P", "D1", 0, 0, 0, 0, 0, 0),
    (3, "0002_01", "H2", False, "F/1/S", "D1", 12, 10, 20, 30, 40, 100),
    (4, "0002_02", "H2", False, "F/2/S", "D2", 17, 0, 50, 0, 0, 0),
    (5, "0003_01", "H1", False, "E/3/P", "D2", 17.5, 0, 0, 0, 300, 0),
    (6, "0004_01", "H2", True, "F/4/S", "D1", 64, 0, 0, 0, 0, 0),
    (7, "0005_01", "H3", False, "G/5/P", "D3", 65, 0, 0, 400, 0, 0),
]
PASSENGER_SCHEMA = (
    "row_id long, passenger_id string, home_planet string, cryo_sleep boolean, cabin string, "
    f"destination string, age double, {', '.join(f'{name} double' for name in SERVICES)}"
)
EXPECTED_FEATURES = {
    "passengers_per_cabin": [2, 2, 1, 1, 1, 1, 1],
    "passengers_per_group": [2, 2, 2, 2, 1, 1, 1],
    "family_size": [2, 2, 2, 2, 1, 1, 1],
    "avg_age_per_group": [17.25] * 4 + [48.8333] * 3,
    "cryo_count": [3, 3, 3, 3, 3, 3, 1],
    "destination_count_by_home_planet": [4, 4, 4, 2, 2, 4, 1],
    "is_minor": [0, 1, 1, 1, 1, 0, 0],
    "age_cat_child": [0, 0, 1, 0, 0, 0, 0],
    "age_cat_adult": [1, 0, 0, 0, 1, 1, 0],
    "total_spending": [100, 0, 200, 50, 300, 0, 400],
    "mean_spending_home_planet": [
        133.3333,
        133.3333,
        83.3333,
        83.3333,
        133.3333,
        83.3333,
        400,
    ],
    "mean_spending_destination": [75, 75, 75, 175, 175, 75, 400],
    "total_spending_family": [350] * 4 + [700] * 3,
    "spend_per_family": [50, 0, 100, 25, 300, 0, 400],
    "is_high_spender": [0, 0, 1, 0, 1, 0, 1],
    "mean_room_service_fam": [50, 50, 5, 5, 0, 0, 0],
    "sum_room_service_fam": [100, 100, 10, 10, 0, 0, 0],
    "mean_room_service_deck": [50, 50, 3.3333, 3.3333, 0, 3.3333, 0],
}


def test_features_match_expected_values(spark):
    result = features.with_features(
        create_small_df(spark, PASSENGERS, PASSENGER_SCHEMA), family_width=4
    )
    for (name, expected), actual in zip(
        EXPECTED_FEATURES.items(), zip(*values(result, *EXPECTED_FEATURES))
    ):
        assert actual == pytest.approx(expected, abs=1e-4), name


def test_feature_can_be_selected_without_its_dependencies(spark):
    passengers = create_small_df(spark, PASSENGERS, PASSENGER_SCHEMA)
    result = features.with_features(passengers, ["spend_per_family"], family_width=4)
    assert result.columns == [*passengers.columns, "spend_per_family"]
    assert values(result, "spend_per_family") == EXPECTED_FEATURES["spend_per_family"]
    with pytest.raises(ValueError, match="Unknown features: height"):
        features.with_features(passengers, ["height"])


def test_feature_plan_has_three_shuffles_and_no_python_udfs(spark, small_dir):
    plan = get_query_plan(
        features.with_features(read_table(spark, small_dir, "train_passengers"))
    )
    assert plan.count("Arguments: hashpartitioning") == 3
    for forbidden in (
        "SinglePartition",
        "NestedLoop",
        "Cartesian",
        "SortMergeJoin",
        "Python",
    ):
        assert forbidden not in plan


def test_scans_prune_unused_columns(spark, small_dir):
    cabin_plan = get_query_plan(features.cabin_features(spark, small_dir))
    assert "struct<row_id:bigint,cabin:string>" in cabin_plan
    assert "full_name" not in get_query_plan(spending.family_spending(spark, small_dir))
    assert "full_name" not in get_query_plan(
        features.spending_features(spark, small_dir)
    )


def test_scoring_matrix_matches_training_matrix_for_same_rows(spark, tmp_path):
    rows = make_edge_case_tables()["train_passengers"]
    data_dir = write_tables(
        tmp_path, {"train_passengers": rows, "test_passengers": rows[::-1]}
    )
    training_df = matrices.build_training_matrix(spark, data_dir, f"{tmp_path}/out")
    scoring_df = matrices.build_scoring_matrix(spark, data_dir)
    assert_same_rows(scoring_df.toArrow(), training_df.drop("label").toArrow())

    layout = MatrixLayout.load(spark, f"{tmp_path}/out/matrix_layout")
    assert list(layout.features.items()) == scoring_df.dtypes[1:]
    assert len(layout.features) == 44
    levels = Table(spark, f"{tmp_path}/out/observed_levels").read().collect()
    assert {("deck", "f"), ("deck", ""), ("cabin_part", "P ")} < set(map(tuple, levels))


def test_scoring_enforces_training_layout(spark, odd_dir, tmp_path):
    passengers = read_table(spark, odd_dir, "test_passengers")
    layout = MatrixLayout.of(passengers.where(~col("cabin").startswith("E")))
    features_df = matrices.feature_table(passengers, Table(spark, str(tmp_path)))
    assert tuple(
        layout.matrix(features_df).agg(F.max("deck_e"), F.max("deck_f")).first()
    ) == (0, 1)
    with pytest.raises(InvalidTableError, match="unlike in training: age, cryo_count"):
        layout.matrix(features_df.drop("cryo_count").withColumn("age", lit("old")))


def test_restart_reuses_imputed_table_until_input_changes(spark, tmp_path, monkeypatch):
    rows = make_edge_case_tables()["train_passengers"]
    data_dir = write_tables(tmp_path, {"train_passengers": rows})
    output_dir = f"{tmp_path}/out"
    with stopping_before_publishing(monkeypatch, "feature_table"), pytest.raises(
        Interrupted
    ):
        matrices.build_feature_table(spark, data_dir, output_dir)

    def raise_interrupted(*_):
        raise Interrupted("filling")

    monkeypatch.setattr(matrices, "fill_gaps", raise_interrupted)
    assert matrices.build_feature_table(spark, data_dir, output_dir).count() == len(
        rows
    )
    write_tables(tmp_path, {"train_passengers": rows[:50]})
    with pytest.raises(Interrupted, match="filling"):
        matrices.build_feature_table(spark, data_dir, output_dir)


def test_type_mismatch_error_names_the_column(spark, odd_dir, tmp_path):
    train_df = read_table(spark, odd_dir, "train_passengers")
    train_df.withColumn("age", lit("old")).write.parquet(
        f"{tmp_path}/train_passengers.parquet"
    )
    with pytest.raises(InvalidTableError, match="age is string, not double"):
        matrices.build_feature_table(spark, str(tmp_path))
