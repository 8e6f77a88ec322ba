"""Tests for damage classifier training, registration and inference."""

import math
from collections import Counter

import numpy as np
import pytest

from claimflow import tables
from claimflow.operators import epochs, models, scoring
from claimflow.operators.models import DamageModel
from claimflow.operators.training import (
    NoExamplesError,
    fit_best_model,
    with_train_validation_split,
)
from claimflow.plans.photos import by_epoch, prediction, preparation, registry, training
from claimflow.runtime import create_local_dataframe
from claimflow.sources.inputs import input_path, override_input_paths
from claimflow.specifications import Specifications
from tests.comparison import assert_matches_sql, assert_rows_equal, to_tuples
from tests.landing import read_input

EXAMPLE_SCHEMA = "label string, subset string, features array<double>"


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def predict_probabilities(model: DamageModel, vectors) -> np.ndarray:
    return softmax(np.array(vectors) @ np.array(model.weights).T + model.biases)


def read_valid_feature_vectors(folder: str) -> dict[str, list[float]]:
    return {
        row["path"]: row["features"]
        for row in read_input(folder, "image_features")
        if len(row["features"] or ()) == 16
        and np.isfinite(np.array(row["features"], float)).all()
    }


def examples(spark, *rows: tuple):
    return create_local_dataframe(
        spark,
        [dict(zip(("label", "subset", "features"), row)) for row in rows],
        EXAMPLE_SCHEMA,
    )


def test_split_holds_out_20_percent_regardless_of_row_order(spark, sample):
    split_df = preparation.split_train_validation(spark, sample)
    rows = split_df.collect()
    for label, row_count in [
        *Counter(row.label for row in rows).items(),
        (None, len(rows)),
    ]:
        validation_count = sum(
            row.subset == "validation" for row in rows if label in (None, row.label)
        )
        assert abs(validation_count - row_count / 5) <= 1 + 1.6 * math.sqrt(row_count)
    assert_rows_equal(
        with_train_validation_split(split_df.drop("subset").repartition(7)),
        map(tuple, rows),
    )
    assert set(
        preparation.split_train_validation(spark, sample, seed=1).collect()
    ) != set(rows)


def test_label_encoding_is_persisted(spark, odd_book, output_dir, warehouse):
    preparation.encode_labels(spark, odd_book, output_dir)
    assert_rows_equal(
        warehouse.read(tables.DAMAGE_LABELS),
        enumerate(["", "Ok", "major", "minor", "ok"]),
    )


@pytest.mark.parametrize("width", [2, 600])
def test_scores_match_softmax_for_narrow_and_wide_models(spark, width):
    rng = np.random.default_rng(width)
    model = DamageModel(
        ["a", "b", "c"], [0.1, -2e-7, 0.3], rng.normal(size=(3, width)).tolist()
    )
    vectors = rng.normal(size=(5, width)).tolist()
    features_df = create_local_dataframe(
        spark, [{"features": vector} for vector in vectors], "features array<double>"
    )
    scored_rows = scoring.with_prediction(
        scoring.with_probabilities(features_df, model, "shares"), model
    ).collect()
    for row, probs in zip(scored_rows, predict_probabilities(model, vectors)):
        assert row.shares == pytest.approx(probs)
        assert tuple(row.damage_prediction) == pytest.approx(
            ("abc"[probs.argmax()], probs.max())
        )


def test_missing_model_returns_all_images_with_null_predictions(spark, odd_book):
    scored_df = prediction.damage_predictions(spark, odd_book, alias="unknown")
    assert_rows_equal(scored_df.select("predicted_label", "score"), [(None, None)] * 80)


def test_custom_predictor_receives_only_valid_vectors(spark, odd_book):
    def make_predictor():
        return lambda batch: {
            "label": np.where(batch[:, 0] > 0, "up", "down"),
            "score": np.ones(len(batch)),
        }

    vectors = read_valid_feature_vectors(odd_book)
    rows = prediction.damage_predictions(
        spark, odd_book, make_predictor=make_predictor
    ).collect()
    assert len(rows) == 80
    for row in rows:
        vector = vectors.get(row.path)
        assert row.predicted_label == (vector and ("up" if vector[0] > 0 else "down"))
    scored_df = prediction.claim_images_predicted(
        spark, odd_book, make_predictor=make_predictor
    )
    assert (
        scored_df.count() == prediction.claim_images_predicted(spark, odd_book).count()
    )
    for row in scored_df.collect():
        vector = vectors.get(row.image_path)
        assert row.label == (vector and ("up" if vector[0] > 0 else "down"))


def test_registered_model_versions_follow_input_model_versions(
    spark, odd_book, warehouse
):
    input_models = registry.load_input_models(spark, odd_book)
    new_model = DamageModel(["a"], [0.0], [[0.1]])
    registry.register_model(
        warehouse, tables.DAMAGE_MODELS, new_model, "new", input_models
    )
    assert [model.version for model in registry.load_all_models(warehouse)] == [
        1,
        2,
        4,
        9,
        10,
    ]
    with pytest.raises(ValueError, match="both numbered 10"):
        registry.load_all_models(
            warehouse, [DamageModel(["a"], [0.0], [[0.2]], version=10)]
        )


def test_alias_moves_to_new_version_and_can_be_rolled_back(
    spark, output_dir, warehouse
):
    for bias in (1.0, 2.0):
        model = DamageModel(["a", "b"], [bias, 0.0], [[0.1], [0.2]])
        registry.register_model(warehouse, tables.DAMAGE_MODELS, model, "prod")
    saved_models = models.load_models(warehouse.read(tables.DAMAGE_MODELS))
    assert [(m.version, m.aliases, m.biases[0]) for m in saved_models] == [
        (1, [], 1.0),
        (2, ["prod"], 2.0),
    ]
    assert_rows_equal(
        prediction.promote_model(spark, output_dir, 1), [(1, ["prod"]), (2, [])]
    )
    with pytest.raises(LookupError, match="version 3"):
        prediction.promote_model(spark, output_dir, 3)


def test_classifier_trained_on_pixels_meets_validation_accuracy_threshold(
    spark, sample
):
    rows = training.train_damage_classifier(spark, sample).collect()
    is_correct = [
        row.label == row.predicted_label for row in rows if row.subset == "validation"
    ]
    assert len(rows) > 150 and np.mean(is_correct) >= 0.8
    assert all(1 / len({row.label for row in rows}) <= row.score <= 1 for row in rows)
    assert {row[:3] for row in rows} < set(
        to_tuples(preparation.split_train_validation(spark, sample))
    )


def test_trained_model_scores_every_readable_claim_image(
    spark, sample, output_dir, warehouse
):
    scored_df = training.train_and_score_photos(spark, sample, output_dir)
    key_columns = ("image_path", "image_name", "image_id", "claim_no", "chassis_no")
    sql = f"SELECT {', '.join(key_columns)} FROM ({Specifications().sql('claim_images_predicted')})"
    assert_matches_sql(scored_df.select(*key_columns), sql, sample)

    rows = scored_df.collect()
    unreadable_rows = (
        preparation.resize_claim_images(spark, sample).filter("width IS NULL").collect()
    )
    assert {row.image_path for row in rows if row.label is None} == {
        row[0] for row in unreadable_rows
    }
    assert {row.label for row in rows} >= {"ok", "minor", "major"}

    validation_rows = (
        warehouse.read(tables.DAMAGE_PREDICTIONS)
        .filter("subset = 'validation'")
        .collect()
    )
    label_pairs = [(row.label, row.damage_prediction.label) for row in validation_rows]
    is_correct = [
        actual == predicted for actual, predicted in label_pairs if actual and predicted
    ]
    assert {row.validation_accuracy for row in rows} == {
        sum(is_correct) / len(is_correct)
    }
    assert sum(
        row.photos for row in warehouse.read(tables.CONFUSION_MATRIX).collect()
    ) == len(is_correct)


def test_fit_handles_validation_only_classes_and_single_class(spark):
    rows = [("a", "train", [0.0]), ("c", "validation", [5.0])]
    assert fit_best_model(examples(spark, *rows)).labels == ["a"]
    assert fit_best_model(examples(spark, *rows, ("b", "train", [1.0]))).labels == [
        "a",
        "b",
    ]
    with pytest.raises(NoExamplesError):
        fit_best_model(examples(spark, rows[1]))


def test_epoch_metrics_match_saved_model(spark, sample, output_dir, warehouse):
    history = by_epoch.train_best_epoch(spark, sample, output_dir).collect()
    assert [row.epoch for row in history] == list(range(1, 21))
    assert all(
        current.train_loss < previous.train_loss
        for previous, current in zip(history, history[1:])
    )
    (best,) = [row for row in history if row.is_best]
    assert best.validation_loss == min(row.validation_loss for row in history)
    assert best.validation_accuracy >= 0.7

    candidate_df = warehouse.read(tables.DAMAGE_MODELS).filter(
        "array_contains(aliases, 'candidate')"
    )
    checkpoints = {
        row.epoch: row for row in warehouse.read(tables.MODEL_EPOCHS).collect()
    }
    assert (
        len(checkpoints) == 20
        and checkpoints[best.epoch].classes == candidate_df.first().classes
    )
    (model,), vectors = models.load_models(candidate_df), read_valid_feature_vectors(
        sample
    )
    split_rows = preparation.split_train_validation(spark, sample).collect()
    usable_rows = [row for row in split_rows if row.label and row.path in vectors]
    assert best.examples == len(usable_rows)
    for subset, loss in (
        ("train", best.train_loss),
        ("validation", best.validation_loss),
    ):
        rows = [row for row in usable_rows if row.subset == subset]
        probs = predict_probabilities(model, [vectors[row.path] for row in rows])
        true_class_probs = [
            p[model.labels.index(row.label)] for row, p in zip(rows, probs)
        ]
        assert loss == pytest.approx(-np.log(true_class_probs).mean())


def test_best_epoch_is_not_last_when_training_overfits(spark):
    rows = [
        ("a", "train", [-1.0, 7.0]),
        ("b", "train", [1.0, 7.0]),
        ("a", "validation", [1.0, 7.0]),
    ]
    history = list(
        epochs.train_softmax(examples(spark, *rows), ["a", "b"], width=2, epochs=3)
    )
    assert epochs.select_best_epoch(history).epoch == 1
    (train_only_epoch,) = epochs.train_softmax(
        examples(spark, *rows[:2]), ["a", "b"], width=2, epochs=1
    )
    assert (train_only_epoch.validation_loss, train_only_epoch.validation_accuracy) == (
        None,
        None,
    )


def fit_newton_reference(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    design_matrix = np.column_stack([np.ones(len(vectors)), vectors])
    l2_penalty = np.tile([0, *[2 * 0.005] * vectors.shape[1]], targets.shape[1])
    coefs = np.zeros(len(l2_penalty))
    for _ in range(25):
        probs = softmax(design_matrix @ coefs.reshape(targets.shape[1], -1).T)
        gradient = ((probs - targets).T @ design_matrix).ravel() / len(
            design_matrix
        ) + l2_penalty * coefs
        hessian_terms = (
            np.kron(np.diag(p) - np.outer(p, p), np.outer(x, x))
            for p, x in zip(probs, design_matrix)
        )
        coefs -= np.linalg.lstsq(
            sum(hessian_terms) / len(design_matrix) + np.diag(l2_penalty),
            gradient,
            rcond=1e-10,
        )[0]
    return probs


@pytest.mark.parametrize("labels", [("ok", "minor", "major"), ("ok", "major")])
def test_refit_minimizes_regularized_loss(spark, sample, landing, labels):
    photos = read_input(sample, "training_images")
    landing.deliver(
        "training_images", [p for p in photos if any(x in p["path"] for x in labels)]
    )
    inputs = override_input_paths(
        sample, training_images=input_path(landing.folder, "training_images")
    )
    rows = training.refit_damage_model(spark, inputs).collect()

    vectors = read_valid_feature_vectors(sample)
    targets = np.array(
        [[row.label == label for label in labels] for row in rows], float
    )
    expected = fit_newton_reference(
        np.array([vectors[row.path] for row in rows]), targets
    )
    actual = np.array([[row[f"p_{label}"] for label in labels] for row in rows])
    np.testing.assert_allclose(actual, expected, rtol=2e-3, atol=2e-5)
    assert all(row.p_ok + row.p_minor + row.p_major == pytest.approx(1) for row in rows)
