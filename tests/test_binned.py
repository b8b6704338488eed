"""Tests for binned tree training: MLlib parity and invariance to batched fits and partitioning."""

import gc
from dataclasses import astuple, replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from gangway.learning.binned import ensemble, splits
from gangway.learning.binned import rows as binned_rows
from gangway.learning.binned.ensemble import TreeEnsemble
from gangway.learning.binned.growth import fit_ensemble, fit_ensembles
from gangway.learning.binned.kernels import to_feature_matrix
from gangway.learning.classifier import Classifier, fit_members
from gangway.learning.early_stopping import EarlyStoppingPlan, fit_with_early_stopping
from gangway.learning.families import build_learner
from gangway.learning.training_set import (
    MISSING_FEATURE,
    TrainingSet,
    with_feature_vector,
)
from gangway.learning.validation import build_cv_training_set, out_of_fold_predictions
from gangway.plans.models import build_ensemble_learners
from gangway.settings import MLLIB_ROWS
from tests.helpers import get_query_plan, values

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Labeled rows with fewer distinct values per feature than bins, so all binning methods agree."""
    features_df = spark.range(4000).selectExpr(
        "id",
        "pmod(hash(id), 30) AS a",
        "nullif(pmod(hash(id, 1), 20), 0) AS b",
        "pmod(hash(id, 2), 7) AS c",
    )
    positive_pct_expr = "10 + a + 2 * coalesce(b, 15) + c"
    return features_df.selectExpr(
        "*", f"CAST(pmod(hash(id, 3), 100) < {positive_pct_expr} AS INT) AS label"
    )


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet.of(rows, "id", FEATURES)


@pytest.mark.parametrize(
    ("name", "settings", "features"),
    [
        ("boost_classic", {"trees": 2, "max_depth": 9, "min_leaf_rows": 40}, FEATURES),
        (
            "boost_weighted",
            {"trees": 3, "row_share": 1.0, "column_share": 1.0},
            FEATURES,
        ),
        ("random_forest", {"trees": 2, "max_depth": 4, "bootstrap": False}, ["a", "b"]),
        (
            "random_forest",
            {"trees": 2, "max_depth": 4, "bootstrap": False, "criterion": "entropy"},
            ["a", "b"],
        ),
    ],
)
def test_model_matches_mllib_without_subsampling(
    rows, configure, name, settings, features
):
    learners = [build_learner(name, settings)]
    expected = Classifier.fit(learners, TrainingSet.of(rows, "id", features))
    configure(MLLIB_ROWS, 0)
    actual = Classifier.fit(learners, TrainingSet.of(rows, "id", features))
    assert isinstance(actual.members[0].model, TreeEnsemble)
    actual_probs, expected_probs = (
        values(model.predict(rows), "probability") for model in (actual, expected)
    )
    np.testing.assert_allclose(actual_probs, expected_probs, atol=1e-6)
    assert actual.feature_importances() == pytest.approx(
        expected.feature_importances(), abs=1e-6
    )


def test_model_is_independent_of_other_fits_and_partitioning(training, monkeypatch):
    names = ("random_forest", "boost_weighted")
    plans = [
        build_learner(name, {"trees": 3, "max_depth": 2}).tree_plan for name in names
    ]
    standalone_models = [fit_ensemble(training, plan) for plan in plans]
    monkeypatch.setattr(TrainingSet, "block_tasks", 6)
    for limit_name, value in {
        "_TREES_PER_CACHE": 1,
        "_CACHES_PER_CHECKPOINT": 2,
    }.items():
        monkeypatch.setattr(binned_rows, limit_name, value)
    monkeypatch.setattr(binned_rows, "_SUMS_PER_TASK", 3)
    repartitioned = replace(training, rows=training.rows.repartition(7))
    for index, model in fit_ensembles(repartitioned, plans):
        np.testing.assert_equal(model.trees, standalone_models[index].trees)
    assert len({tuple(tree.value) for tree in standalone_models[0].trees}) == 3


def test_wide_tree_level_is_fully_grown_in_multiple_passes(training, monkeypatch):
    plan = build_learner("boost_classic", {"trees": 1, "max_depth": 4}).tree_plan
    (single_pass_tree,) = fit_ensemble(training, plan).trees
    monkeypatch.setattr(splits, "_CELLS_PER_REQUEST", 1)
    (multi_pass_tree,) = fit_ensemble(training, plan).trees
    assert len(single_pass_tree.value) == 31 and sorted(
        multi_pass_tree.value
    ) == sorted(single_pass_tree.value)


def test_fold_labels_do_not_leak_into_out_of_fold_predictions(rows, configure):
    configure(MLLIB_ROWS, 0)
    cv_set = build_cv_training_set(rows, "id", FEATURES, folds=2)
    flipped_label = when(col("fold") == 0, 1 - col("label")).otherwise(col("label"))
    flipped_cv_set = replace(
        cv_set, rows=cv_set.rows.withColumn("label", flipped_label)
    )
    before, after = (
        out_of_fold_predictions(
            build_ensemble_learners(max_trees=1), training_set, folds=2
        )
        .toPandas()
        .sort_values("key", ignore_index=True)
        for training_set in (cv_set, flipped_cv_set)
    )
    assert list(before.probability == after.probability) == list(before.fold == 0)


def test_binned_members_save_load_round_trip(
    spark, rows, training, configure, tmp_path
):
    configure(MLLIB_ROWS, 0)
    learners = [
        build_learner(name, {"trees": 2}) for name in ("random_forest", "boost_classic")
    ]
    fitted = Classifier.fit(learners, training)
    fitted.save(spark, str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    assert all(isinstance(member.model, TreeEnsemble) for member in loaded.members)
    before, after = (
        values(model.predict(rows), "probability") for model in (fitted, loaded)
    )
    assert (
        after == before and loaded.feature_importances() == fitted.feature_importances()
    )


def test_learning_curve_matches_mllib(training, configure):
    fit_args = (
        training,
        col("key") % 10 == 0,
        EarlyStoppingPlan(patience=2, max_depth=2),
    )
    expected = fit_with_early_stopping(*fit_args)
    configure(MLLIB_ROWS, 0)
    actual = fit_with_early_stopping(*fit_args)
    assert isinstance(actual, TreeEnsemble) and len(actual.trees) == len(expected.trees)
    actual_curve, expected_curve = (
        list(map(astuple, model.curve)) for model in (actual, expected)
    )
    np.testing.assert_allclose(actual_curve, expected_curve, atol=1e-6)
    scored_df = actual.with_probability(training.rows.where(fit_args[1]), "p")
    is_correct = [
        (probability > 0.5) == label
        for probability, label in values(scored_df, "p", "label")
    ]
    assert actual.curve[-1].validation_accuracy == np.mean(is_correct)


def test_training_pass_excludes_worker_modules_from_gc(training, monkeypatch):
    def is_numpy_scanned_by_gc(*_):
        return [np.array(any(obj is vars(np) for obj in gc.get_objects()))]

    monkeypatch.setattr(binned_rows, "progress", is_numpy_scanned_by_gc)
    blocks = binned_rows.BinnedRows(training, lit(True), 32)
    assert not np.any(blocks.sums([0], [0], []))
    blocks.release()


def track_binning_calls(monkeypatch):
    calls, original = [], binned_rows._sampled_edges
    monkeypatch.setattr(
        binned_rows,
        "_sampled_edges",
        lambda *args: calls.append(args) or original(*args),
    )
    return calls


def test_members_with_different_bin_counts_share_one_binning_pass(
    training, configure, monkeypatch
):
    configure(MLLIB_ROWS, 0)
    learners = [
        build_learner("boost_classic", {"trees": 5, "max_depth": 2}),
        build_learner("boost_histogram", {"trees": 2, "max_depth": 2, "max_bins": 5}),
        build_learner("random_forest", {"trees": 2, "max_depth": 2}),
    ]
    monkeypatch.setattr(binned_rows, "_EDGE_SAMPLE_ROWS", 100)
    standalone_models = [learner.fit(training) for learner in learners]
    monkeypatch.setattr(binned_rows, "_TREES_PER_CACHE", 2)
    binning_calls = track_binning_calls(monkeypatch)
    members = Classifier.fit(learners, training).members
    np.testing.assert_equal(
        [member.model.trees for member in members],
        [model.trees for model in standalone_models],
    )
    assert len(binning_calls) == 1


def test_boosters_with_same_validation_split_share_one_binning_pass(
    training, configure, monkeypatch
):
    configure(MLLIB_ROWS, 0)
    stump_params = {"early_stopping": True, "max_depth": 1}
    learners = [
        build_learner(
            "boost_histogram",
            {**stump_params, "trees": num_trees, "max_bins": max_bins},
        )
        for num_trees, max_bins in ((3, 40), (40, 2))
    ]
    standalone_models = [learner.fit(training) for learner in learners]
    binning_calls = track_binning_calls(monkeypatch)
    (members,) = fit_members(learners, [training])
    for member, expected in zip(members, standalone_models, strict=True):
        np.testing.assert_equal(member.model.trees, expected.trees)
        assert member.model.curve == expected.curve
    assert (
        len(binning_calls) == 1
        and 3 == len(standalone_models[0].trees) < len(standalone_models[1].trees) < 40
    )


def test_binned_members_are_scored_by_single_udf(rows, training, configure):
    configure(MLLIB_ROWS, 0)
    classifier = Classifier.fit(build_ensemble_learners(max_trees=1), training)
    scored_df = classifier.predict(rows)
    assert get_query_plan(scored_df).count("predict(") == 1
    for member in classifier.members:
        column = f"p_{member.name}"
        assert values(scored_df, column) == values(
            member.with_probability(training.rows), column
        )


def test_small_arrow_batches_are_combined_for_scoring(training, configure, monkeypatch):
    forest = fit_ensemble(
        training, build_learner("random_forest", {"trees": 2, "max_depth": 3}).tree_plan
    )
    expected = values(forest.with_probability(training.rows, "p"), "p")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    assert values(forest.with_probability(training.rows, "p"), "p") == expected
    assert (
        values(forest.with_probability(training.rows.where("key < 0"), "p"), "p") == []
    )
    monkeypatch.setattr(
        ensemble, "probabilities", lambda rows, *_: np.ones(len(rows)) * len(rows)
    )
    assert set(values(forest.with_probability(training.rows, "p"), "p")) == {
        len(expected)
    }


def test_large_cv_training_set_is_materialized_as_parquet(rows, configure):
    columns = ("key", "label", "fold", "feature_values")
    expected = values(build_cv_training_set(rows, "id", FEATURES).rows, *columns)
    configure(MLLIB_ROWS, 0)
    cv_df = build_cv_training_set(rows, "id", FEATURES).rows
    assert values(cv_df, *columns) == expected
    assert "Scan parquet" in get_query_plan(cv_df) and "Join" not in get_query_plan(
        cv_df
    )


def test_features_are_passed_to_python_as_single_array_column(spark):
    df = spark.sql("SELECT 1 AS a, CAST(NULL AS BIGINT) AS b, FLOAT('NaN') AS c")
    features_df = with_feature_vector(df, FEATURES).select("feature_values")
    assert features_df.dtypes == [("feature_values", "array<double>")]
    arrays = features_df.toArrow()[0].combine_chunks()
    assert to_feature_matrix(arrays, 3).tolist() == [
        [1],
        [MISSING_FEATURE],
        [MISSING_FEATURE],
    ]
    assert to_feature_matrix(arrays[:0], 3).shape == (3, 0)
