"""Tests for exact medians and modes, and for the error bounds of approximate statistics."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from gangway.operators.statistics import Mode, column_modes, exact_medians, mode_values
from gangway.plans import profiling, spending
from gangway.runtime import create_small_df
from gangway.schema import CATEGORIES, MEASURES, SERVICES


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read(data_dir, split="train"):
    return pd.read_parquet(f"{data_dir}/{split}_passengers.parquet")


@pytest.mark.parametrize("rows", [20_000, 20_001])
def test_medians_are_exact_across_distributions(spark, rows):
    rng = np.random.default_rng(0)
    columns = {
        "continuous": rng.normal(size=rows),
        "adjacent_doubles": 1 + rng.permutation(rows) * np.finfo(float).eps,
        "nested_clusters": 1 + 2.0 ** -rng.integers(5, 52, rows),
        "all_magnitudes": rng.choice([-1, 1], rows)
        * 10.0 ** rng.uniform(-300, 300, rows),
        "mostly_zero": rng.choice([-0.0, 0.0, 0.0, 9.0], rows),
        "two_camps": np.resize([-1e300, 3e300], rows),
        "with_gaps": np.where(
            rng.random(rows) < 0.3, np.nan, rng.integers(0, 10**6, rows)
        ),
    }
    df = spark.createDataFrame(pa.table({**columns, "empty": np.full(rows, np.nan)}))
    expected = {name: np.nanmedian(column) for name, column in columns.items()}
    assert exact_medians(df, df.columns) == {**expected, "empty": None}


def test_mode_breaks_ties_by_smallest_code_point(spark):
    rows = [("\U0001f30d", True, None), ("\uff5e", False, None), (None, None, None)]
    df = create_small_df(spark, rows, "text string, flag boolean, empty boolean")
    assert mode_values(df, df.columns) == {
        "text": "\uff5e",
        "flag": False,
        "empty": None,
    }
    assert column_modes(df, ["flag", "empty"]) == {
        "flag": Mode("false", 1, 2),
        "empty": Mode(),
    }


def test_approx_median_is_within_rank_error(spark, data_dir):
    flagged = (
        spending.approx_high_spenders(spark, data_dir).toPandas().set_index("row_id")
    )
    totals = read(data_dir).set_index("row_id")[list(SERVICES)].sum(axis=1)
    (threshold,) = flagged.threshold.unique()
    assert (
        max((totals < threshold).sum(), (totals > threshold).sum())
        <= 0.501 * len(totals) + 1
    )
    assert flagged.is_high_spender.to_dict() == (totals > threshold).to_dict()


def test_approx_bin_edges_are_within_rank_error(spark, data_dir):
    edges = (
        profiling.approx_bin_edges(spark, data_dir).toPandas().sort_values("edge_no")
    )
    quantiles = np.arange(1, 255) / 255
    for column in MEASURES:
        values = np.sort(read(data_dir)[column].dropna())
        actual = edges[edges.column_name == column]
        assert actual.edge.is_monotonic_increasing
        assert set(actual.known_rows) == {len(values)}
        assert all(
            np.searchsorted(values, actual.edge, "left")
            <= (quantiles + 0.001) * len(values) + 1
        )
        assert all(
            np.searchsorted(values, actual.edge, "right")
            >= (quantiles - 0.001) * len(values) - 1
        )


def test_approx_modes_return_exactly_the_frequent_values(spark, data_dir):
    train = read(data_dir)
    expected = {
        (column, str(value).lower() if isinstance(value, bool) else value, count)
        for column in CATEGORIES
        for value, count in train[column].value_counts().items()
        if 100 * count >= len(train)
    }
    assert (
        set(map(tuple, profiling.approx_column_modes(spark, data_dir).collect()))
        == expected
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    datasets = {split: read(data_dir, split) for split in ("train", "test")}
    datasets["both"] = pd.concat(datasets.values())
    estimates = profiling.approx_level_counts(spark, data_dir).collect()
    assert len(estimates) == 15
    for split, column, non_null_count, distinct_count in estimates:
        assert non_null_count == datasets[split][column].count()
        assert distinct_count == pytest.approx(
            datasets[split][column].nunique(), rel=0.05
        )
