"""Tests for hyperparameter search candidates, scores and restarts."""

import inspect
import json

import numpy as np
import pandas as pd
import pytest
from gangway.learning.families import MODEL_FAMILIES
from gangway.learning.spaces import FloatRange, IntRange
from gangway.sources.store import Table

RATE = (0.01, 0.3)
SHARE = (0.5, 1.0)
EITHER = (False, True)

# Expected (min, max) of each hyperparameter, defined independently of the code under test.
PARAM_RANGES = {
    "random_forest": {
        "trees": (50, 500),
        "max_depth": (3, 20),
        "min_split_rows": (2, 20),
        "min_leaf_rows": (1, 10),
        "bootstrap": EITHER,
        "criterion": ("entropy", "gini"),
        "max_leaves": (10, 100),
    },
    "boost_leaf_limited": {
        "trees": (50, 500),
        "max_depth": (-1, 15),
        "learning_rate": RATE,
        "max_leaves": (2, 256),
        "min_leaf_rows": (5, 100),
        "row_share": SHARE,
        "column_share": SHARE,
    },
    "boost_weighted": {
        "trees": (50, 500),
        "max_depth": (3, 15),
        "learning_rate": RATE,
        "row_share": SHARE,
        "column_share": SHARE,
        "positive_weight": SHARE,
        "min_child_weight": (1, 10),
    },
    "boost_histogram": {
        "learning_rate": RATE,
        "trees": (100, 1000),
        "max_leaves": (10, 255),
        "max_depth": (3, 15),
        "min_leaf_rows": (10, 200),
        "max_bins": (50, 255),
        "early_stopping": EITHER,
    },
    "boost_classic": {
        "trees": (50, 500),
        "learning_rate": RATE,
        "max_depth": (2, 10),
        "row_share": SHARE,
        "min_split_rows": (2, 20),
        "min_leaf_rows": (1, 20),
    },
}


def assert_in_search_space(params, model_name):
    for name, (low, high) in PARAM_RANGES[model_name].items():
        assert low <= params[name] <= high, name


def assert_valid_trial_scores(report, data_dir):
    row_count = len(pd.read_parquet(f"{data_dir}/train_passengers.parquet"))
    assert set(report.groupby("trial_no").fold_rows.sum()) == {row_count}
    assert report.groupby("fold").fold_rows.nunique().to_dict() == dict.fromkeys(
        range(5), 1
    )
    accuracy = report.correct / report.fold_rows
    np.testing.assert_allclose(
        report.score, accuracy.groupby(report.trial_no).transform("mean")
    )
    assert set(report.trial_no[report.is_best]) == {
        report.groupby("trial_no").score.max().idxmax()
    }


def test_param_ranges_include_both_bounds():
    for model_name, family in MODEL_FAMILIES.items():
        bounds = {
            name: sorted(map(param.value_at, (0, 1)))
            for name, param in family.space.items()
        }
        assert bounds == {
            name: pytest.approx(list(r)) for name, r in PARAM_RANGES[model_name].items()
        }
    assert [IntRange(50, 500, 50).value_at(fraction) for fraction in (0, 1)] == [
        50,
        500,
    ]
    rates = [
        FloatRange(0.01, 1, log=True).value_at(fraction) for fraction in (0, 0.5, 1)
    ]
    assert rates == pytest.approx([0.01, 0.1, 1])
