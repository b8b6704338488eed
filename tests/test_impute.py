import numpy as np
import pytest
from pyspark.sql.functions import lit

from gangway.operators.columns import InvalidTableError
from gangway.operators.impute import (
    fill_from_group,
    fill_from_neighbours,
    fill_with_median,
    fill_with_mode,
)
from gangway.operators.neighbours import NeighbourSearch
from gangway.plans.imputation import fill_gaps
from gangway.runtime import create_small_df
from gangway.sources.tables import read_table
from tests.helpers import values
from tests.odd_tables import NAN

NUMBERS = "id long, a double, b double, c double"
TWO_NEIGHBOUR_SEARCH = NeighbourSearch(["a", "b", "c"], "id", k=2)


def test_group_imputation_uses_first_non_null_value_and_affects_mode(spark):
    rows = [(1, "f1", None), (2, "f1", "Z"), (3, "f1", "A"), (4, "f2", None)]
    raw_df = create_small_df(spark, rows, "id long, family string, planet string")
    imputed_df = fill_from_group(raw_df, "family", "planet", "id")
    assert values(imputed_df, "planet") == ["Z", "Z", "A", None]
    assert values(fill_with_mode(imputed_df, ["planet"]), "planet") == [
        "Z",
        "Z",
        "A",
        "Z",
    ]
    assert values(fill_with_mode(raw_df, ["planet"]), "planet") == ["A", "Z", "A", "A"]


def test_group_imputation_skips_null_keys(spark):
    raw_df = create_small_df(
        spark, [(1, None, "Z"), (2, None, None)], "id long, family string, v string"
    )
    assert values(fill_from_group(raw_df, "family", "v", "id"), "v") == ["Z", None]


def test_knn_imputation_uses_incomplete_donors_and_falls_back_to_means(spark):
    rows = [
        (1, 0, 0, None),
        (2, 3, 3, 10),
        (3, NAN, 1, 20),
        (4, 4, None, 90),
        (5, None, NAN, None),
    ]
    imputed_df = fill_from_neighbours(
        create_small_df(spark, rows, NUMBERS), TWO_NEIGHBOUR_SEARCH
    )
    expected = [(0, 0, 15), (3, 3, 10), (1.5, 1, 20), (4, 1.5, 90), (7 / 3, 4 / 3, 40)]
    np.testing.assert_allclose(values(imputed_df, "a", "b", "c"), expected)


def test_knn_imputation_leaves_complete_table_unchanged(spark):
    rows = [(1, 1, 2, 3), (2, 4, 5, 6)]
    imputed_df = fill_from_neighbours(
        create_small_df(spark, rows, NUMBERS), TWO_NEIGHBOUR_SEARCH
    )
    assert values(imputed_df, "id", "a", "b", "c") == rows


def test_median_imputation_accepts_reference_table(spark):
    df = create_small_df(spark, [(1, NAN, 0, 0), (2, 50, 0, 0)], NUMBERS)
    reference_df = create_small_df(spark, [(i, i, 0, 0) for i in (1, 2, 3, 4)], NUMBERS)
    assert values(fill_with_median(df, ["a"], reference_df), "a") == [2.5, 50]


@pytest.mark.parametrize("column", ["spa", "vip"])
def test_error_names_all_null_or_missing_column(spark, odd_dir, column):
    train_df = read_table(spark, odd_dir, "train_passengers")
    null_column_df = train_df.withColumn(
        column, lit(None).cast(train_df.schema[column].dataType)
    )
    with pytest.raises(InvalidTableError, match=f"without any known value: {column}$"):
        fill_gaps(null_column_df)
    with pytest.raises(InvalidTableError, match=f"Absent columns: {column}$"):
        fill_gaps(train_df.drop(column))


def test_empty_input_returns_empty_output(spark, odd_dir):
    assert fill_gaps(
        read_table(spark, odd_dir, "test_passengers").where("row_id = 0.5")
    ).isEmpty()
