"""Tests for classifier holdout accuracy, data leakage and model persistence."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import avg, col, lit

from gangway.learning.classifier import Classifier
from gangway.learning.early_stopping import EarlyStoppingPlan, fit_with_early_stopping
from gangway.learning.families import MODEL_FAMILIES, Learner, build_learner
from gangway.learning.folds import with_stratified_fold, with_validation_flag
from gangway.learning.training_set import TrainingSet
from gangway.learning.validation import build_cv_training_set, out_of_fold_predictions
from gangway.plans import models
from gangway.plans.matrices import MATRIX_FEATURES
from tests.helpers import values
from tests.odd_tables import make_edge_case_tables, write_tables

TWO_TREE_PARAMS = dict.fromkeys(MODEL_FAMILIES, {"trees": 2})


@pytest.fixture(scope="module")
def threshold_rows(spark):
    """Return rows labelled by thresholding ``signal``, with 10% flipped; ``noise`` is often null."""
    return spark.range(2000).selectExpr(
        "id",
        "pmod(hash(id), 100) AS signal",
        "nullif(pmod(hash(id, 1), 5), 0) AS noise",
        "CAST((pmod(hash(id), 100) < 50) <> (pmod(hash(id, 2), 10) = 0) AS INT) AS label",
    )


@pytest.fixture(scope="module")
def training(threshold_rows):
    return TrainingSet.of(threshold_rows, "id", ["signal", "noise"])


@pytest.mark.parametrize(
    "job",
    [
        models.fit_random_forest,
        models.fit_boost_classic,
        models.fit_boost_weighted,
        models.fit_boost_leaf_limited,
        models.fit_boost_histogram,
    ],
)
def test_holdout_accuracy(spark, medium_dir, job):
    result = job(spark, medium_dir).toPandas()
    train = pd.read_parquet(f"{medium_dir}/train_passengers.parquet")
    assert sorted(result.row_id) == sorted(train.row_id)
    assert result.probability.between(0, 1).all()
    assert (result.prediction == (result.probability > 0.5)).all()
    assert 0.78 <= (result.prediction == result.label)[result.held_out].mean() <= 0.9


def test_model_is_independent_of_holdout_labels_and_row_order(spark, odd_dir, tmp_path):
    altered_rows = [
        {**row, "transported": row["transported"] != (row["row_id"] % 5 == 0)}
        for row in reversed(make_edge_case_tables()["train_passengers"])
    ]
    altered_dir = write_tables(tmp_path, {"train_passengers": altered_rows})
    baseline_df, altered_df = (
        models.fit_with_holdout(spark, data_dir, "boost_weighted", {"trees": 3})
        for data_dir in (odd_dir, altered_dir)
    )
    assert values(baseline_df, "probability") == values(altered_df, "probability")


def test_folds_are_stratified_shuffled_and_independent_of_partitioning(
    spark, small_dir
):
    folds_df = models.stratified_folds(spark, small_dir)
    for _, rows in folds_df.orderBy("row_id").toPandas().groupby("label"):
        fold_sizes = rows.fold.value_counts()
        assert sorted(fold_sizes.index) == [0, 1, 2, 3, 4]
        assert fold_sizes.max() - fold_sizes.min() <= 1
        assert 0.1 <= (rows.fold.diff() == 0).mean() <= 0.3
    repartitioned_df = with_stratified_fold(
        folds_df.drop("fold").repartition(7), "row_id"
    )
    assert values(repartitioned_df, "fold") == values(folds_df, "fold")


def test_out_of_fold_predictions_do_not_leak_labels(spark):
    random_labels_df = spark.range(300).selectExpr(
        "id", "id AS x", "pmod(hash(id), 2) AS label"
    )
    training = build_cv_training_set(random_labels_df, "id", ["x"])
    overfit_learner = Learner(
        "tree", {}, DecisionTreeClassifier(maxDepth=20, maxBins=300)
    )
    accuracy = avg((col("prediction") == col("label")).cast("int"))
    in_sample_df = Classifier.fit([overfit_learner], training).predict(random_labels_df)
    assert in_sample_df.agg(accuracy).first()[0] > 0.8
    assert (
        out_of_fold_predictions([overfit_learner], training).agg(accuracy).first()[0]
        < 0.6
    )


def test_cross_validation_reports_unweighted_mean_accuracy(spark, medium_dir):
    result = models.cross_validate(spark, medium_dir).toPandas()
    accuracy_by_fold = (result.prediction == result.label).groupby(result.fold).mean()
    assert result.row_id.is_unique
    np.testing.assert_allclose(result.fold_accuracy, result.fold.map(accuracy_by_fold))
    np.testing.assert_allclose(result.score, accuracy_by_fold.mean())
    assert 0.78 <= accuracy_by_fold.mean() <= 0.9


def test_feature_importance_ranks_spending_first(spark, small_dir):
    result = (
        models.feature_importance(spark, small_dir)
        .orderBy("importance_rank")
        .toPandas()
    )
    assert sorted(result.feature) == sorted(MATRIX_FEATURES)
    assert list(result.importance_rank) == list(range(1, 45))
    assert result.importance.is_monotonic_decreasing
    assert result.importance.sum() == pytest.approx(1)
    assert "spend" in result.feature[0] or result.feature[0].endswith(("_pass", "_fam"))


def test_save_and_load_preserves_predictions(spark, threshold_rows, training, tmp_path):
    fitted = Classifier.fit([build_learner("random_forest", {"trees": 5})], training)
    fitted.save(spark, str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    reordered_df = threshold_rows.select("id", "noise", "signal")
    expected_df = fitted.predict(threshold_rows)
    actual_df = loaded.predict(reordered_df)
    assert values(actual_df, "probability") == values(expected_df, "probability")
    with pytest.raises(ValueError, match="Absent columns: noise"):
        loaded.predict(threshold_rows.drop("noise"))


def test_trees_respect_max_leaves(training):
    learner = build_learner(
        "boost_leaf_limited", {"trees": 2, "max_leaves": 7, "max_depth": -1}
    )
    (member,) = Classifier.fit([learner], training).members
    assert all(1 < (tree.numNodes + 1) / 2 <= 7 for tree in member.model.trees)


def test_lower_positive_class_weight_lowers_probabilities(threshold_rows, training):
    def mean_probability(weight):
        learner = build_learner(
            "boost_weighted", {"trees": 2, "positive_weight": weight}
        )
        predictions_df = Classifier.fit([learner], training).predict(threshold_rows)
        return predictions_df.agg(avg("probability")).first()[0]

    assert mean_probability(0.5) < mean_probability(1.0) - 0.02


def test_histogram_booster_stops_early_on_accuracy_and_can_be_saved(
    spark, threshold_rows, training, tmp_path
):
    learner = build_learner("boost_histogram", {"trees": 100, "early_stopping": True})
    Classifier.fit([learner], training).save(spark, str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    booster = loaded.members[0].model
    assert len(booster.trees) == booster.best.round_no + 10 < 30
    assert loaded.feature_importances()["signal"] > 0.5

    result = with_validation_flag(loaded.predict(threshold_rows), "id").toPandas()
    for _, rows in result.groupby("label"):
        assert abs(rows.validates.sum() - len(rows) / 10) < 1
    is_correct = (result.prediction == result.label)[result.validates]
    assert booster.curve[-1].validation_accuracy == is_correct.mean()


def test_early_stopping_fails_without_validation_rows(threshold_rows):
    learner = build_learner("boost_histogram", {"trees": 2, "early_stopping": True})
    single_row_set = TrainingSet.of(threshold_rows.where("id = 0"), "id", ["signal"])
    with pytest.raises(ValueError, match="rows to set aside"):
        Classifier.fit([learner], single_row_set)


def test_single_class_training_set_yields_probabilities(threshold_rows):
    all_negative_df = threshold_rows.withColumn("label", lit(0))
    training = TrainingSet.of(all_negative_df, "id", ["signal"])
    forest = Classifier.fit([build_learner("random_forest")], training)
    assert set(values(forest.predict(all_negative_df), "probability")) == {0}


def test_early_stopped_booster_matches_last_round_metrics(training):
    plan = EarlyStoppingPlan(patience=2, max_depth=2)
    booster = fit_with_early_stopping(training, col("key") % 10 == 0, plan)
    last_round = booster.curve[-1]
    result = booster.with_probability(training.rows, "p").drop("features").toPandas()
    is_validation = result.key % 10 == 0
    likelihood = np.where(result.label == 1, result.p, 1 - result.p)
    assert last_round.train_loss == pytest.approx(
        -np.log(likelihood[~is_validation]).mean()
    )
    assert (
        last_round.validation_accuracy
        == ((result.p > 0.5) == result.label)[is_validation].mean()
    )


def test_boosting_stops_ten_rounds_after_best_accuracy(spark, small_dir):
    curve = models.boost_early_stopping(spark, small_dir).orderBy("round_no").toPandas()
    best_index = curve.validation_accuracy.idxmax()
    assert list(curve.round_no) == list(range(1, best_index + 12))
    assert list(curve.index[curve.is_best]) == [best_index]
    assert curve.train_loss.is_monotonic_decreasing


@pytest.mark.parametrize(
    ("name", "settings", "complaint"),
    [
        ("oak", None, f"choose from {', '.join(MODEL_FAMILIES)}"),
        ("boost_weighted", {"l2": 1.0}, "no setting l2"),
        ("random_forest", {"learning_rate": 0.1}, "no setting learning_rate"),
    ],
)
def test_rejects_unknown_models_and_hyperparameters(name, settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        build_learner(name, settings)


@pytest.mark.parametrize(
    "weights", [{"oak": 1.0}, {"random_forest": -1.0}, {"random_forest": 0.0}]
)
def test_rejects_invalid_ensemble_weights(training, weights):
    with pytest.raises(ValueError, match="weight"):
        Classifier.fit([build_learner("random_forest")], training, weights)
