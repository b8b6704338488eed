"""Tests for the toxicity classifier. Toxic texts are synthetic and use invented words as insults."""

import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from gangway.llm.ftrl import FtrlOptimizer
from gangway.llm.queries import score_toxicity
from gangway.llm.toxicity import (
    NgramFeatures,
    ToxicityModel,
    ToxicityTrainingConfig,
    drop_toxic,
    train_toxicity,
    with_toxicity,
)
from gangway.runtime import create_small_df
from tests.helpers import values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    long_text,
    generate_text,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
THREE_SHARD_TRAINING = ToxicityTrainingConfig(shard_bytes=100_000)


def example(number):
    """Generate a text whose label depends only on word order: insults are bigrams or skip-grams."""
    filler = generate_text(1, seed=-number, vocabulary=10**6)
    phrases = ["grue snark", f"vorp {filler} blat", "snark grue", f"blat {filler} vorp"]
    return f"{generate_text(20, number)} {phrases[number % 4]} {generate_text(20, number + 10**6)}"


def is_toxic(number):
    return int(number % 4 < 2)


@pytest.fixture(scope="module")
def labels(spark):
    return create_small_df(
        spark, ((doc_id, is_toxic(doc_id)) for doc_id in range(1200)), LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(documents_of, labels):
    return train_toxicity(
        documents_of(map(example, range(1200))), labels, THREE_SHARD_TRAINING
    )


def test_ftrl_updates_match_published_algorithm():
    ftrl = FtrlOptimizer(0.5, 1.0, 0.2, 0.1, epochs=1, dropout=0)
    rng = np.random.default_rng(0)
    features = rng.random((50, 4), np.float32)
    targets = rng.integers(2, size=50)
    z, n = [0.0] * 4, [0.0] * 4

    def compute_weight(i):
        thresholded = (
            z[i] - math.copysign(ftrl.l1, z[i]) if abs(z[i]) > ftrl.l1 else 0.0
        )
        return -thresholded / ((ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2)

    for row in np.random.default_rng(7).permutation(50):
        weights = list(map(compute_weight, range(4)))
        error = 1 / (1 + math.exp(-features[row] @ weights)) - targets[row]
        for i, gradient in enumerate(error * features[row]):
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / ftrl.alpha
            z[i], n[i] = z[i] + gradient - sigma * weights[i], n[i] + gradient**2

    examples = [(np.arange(4), row, target) for row, target in zip(features, targets)]
    fitted_weights = ftrl.fit(examples, size=5, seed=7)
    np.testing.assert_allclose(
        fitted_weights, [*map(compute_weight, range(4)), 0], atol=1e-5
    )


def test_ngrams_do_not_cross_document_boundaries():
    feature_indices, _ = NgramFeatures().vectors(
        pa.array(["a b c", "", "A, b; C!", "d"])
    )
    assert feature_indices.lengths().tolist() == [
        1 + 3 + 2 + 1,
        1,
        1 + 3 + 2 + 1,
        1 + 1,
    ]
    assert feature_indices.row(0).tolist() == feature_indices.row(2).tolist()


def test_words_with_common_prefix_share_stem_features():
    words = ["Grüblingen", "grüblings", "grüble", "grü", "gr", "brüblingen"]
    feature_indices, _ = NgramFeatures().vectors(pa.array(words))
    shared = [
        np.intersect1d(feature_indices.row(0)[1:], feature_indices.row(n))
        for n in range(1, 6)
    ]
    assert list(map(len, shared)) == [3, 2, 1, 0, 0]


def test_unseen_inflection_of_insult_is_classified_as_toxic(documents_of, labels):
    def make_inflected_text(doc_id):
        return f"{generate_text(40, doc_id)} {'snarkel' if is_toxic(doc_id) else 'quillow'}{doc_id}"

    model = train_toxicity(documents_of(map(make_inflected_text, range(200))), labels)
    unseen_ids = range(5000, 5100)
    predicted = (
        model.scores(pa.array(list(map(make_inflected_text, unseen_ids)))) >= 0.3
    )
    assert predicted.tolist() == list(map(is_toxic, unseen_ids))


def test_sparse_model_learns_bigrams_and_skip_grams(model):
    unseen_ids = range(5000, 5400)
    predicted = (
        model.scores(pa.array([example(doc_id) for doc_id in unseen_ids])) >= 0.5
    )
    assert (predicted == list(map(is_toxic, unseen_ids))).mean() > 0.97
    train_features, _ = model.features.vectors(
        pa.array([example(doc_id) for doc_id in range(1200)])
    )
    assert len(model.weights) < len(np.unique(train_features.values)) / 20


def test_model_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, documents_of, labels, model
):
    rows = [(doc_id, example(doc_id)) for doc_id in [*range(1202, -1, -1), *[5] * 600]]
    ignored_labels = [(None, 1), (1200, None), (1201, 7), (9999, 1), (0, 0), (2, 0)]
    noisy_labels_df = labels.union(create_small_df(spark, ignored_labels, LABEL_SCHEMA))
    documents_df = add_conflicting_columns(
        documents_of([*rows, (None, "x")], 5), "label", "toxic", "draw"
    )
    assert train_toxicity(documents_df, noisy_labels_df, THREE_SHARD_TRAINING) == model


def test_training_sample_is_capped_at_max_examples(documents_of, labels):
    documents_df = documents_of(f"example{doc_id}" for doc_id in range(1200))
    config = ToxicityTrainingConfig(
        max_examples=30, optimizer=FtrlOptimizer(l1=0, dropout=0)
    )
    # Expect weights for the bias, the three stems shared by all words, and one word per example.
    assert len(train_toxicity(documents_df, labels, config).weights) == 1 + 3 + 30


def test_edge_case_texts_are_scored_and_filtered(documents_of, model):
    texts = [*EDGE_CASE_TEXTS, long_text(), example(0), example(2)]
    df = add_conflicting_columns(documents_of(texts), "score")
    scores = values(with_toxicity(df, model), "score")
    assert scores == pytest.approx(
        [model.scores(pa.array([text or ""]))[0] for text in texts]
    )
    assert 0 <= min(scores) <= scores[-1] < 0.3 < 0.7 < scores[-2] <= max(scores) <= 1
    expected = [(doc_id, "score") for doc_id, score in enumerate(scores) if score < 0.7]
    assert values(drop_toxic(df, model, 0.7), "doc_id", "score") == expected
    assert with_toxicity(documents_of([]), model).collect() == []


def test_empty_training_set_yields_zero_scores(documents_of, labels):
    untrained_model = train_toxicity(documents_of(["a"]), labels.limit(0))
    assert untrained_model == train_toxicity(documents_of([]), labels)
    assert values(
        with_toxicity(documents_of([None, "grue snark"]), untrained_model), "score"
    ) == [0, 0]


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    assert ToxicityModel.load(spark, str(tmp_path)) == model


def test_score_toxicity_held_out_accuracy(spark, large_dir):
    scored = score_toxicity(spark, large_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.3)).all()
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    labels = pd.read_parquet(f"{small_dir}/labels.parquet")
    labels.loc[
        [zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels.doc_id], "toxic"
    ] = 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    before_df = score_toxicity(spark, small_dir)
    after_df = score_toxicity(spark, str(tmp_path))
    assert values(before_df, "score") == values(after_df, "score")
