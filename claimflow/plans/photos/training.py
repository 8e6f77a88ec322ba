"""Jobs that train damage classifiers on pixel features or image network features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import tables
from claimflow.operators import images, scoring, training
from claimflow.operators.cleaning import clean_claim_images, clean_training_images
from claimflow.operators.models import CANDIDATE, PROD, DamageModel
from claimflow.plans.book import PHOTO_INPUTS, VECTOR_INPUTS, Book
from claimflow.plans.photos.prediction import (
    extract_claim_photo_features,
    predict_from_pixels,
)
from claimflow.plans.photos.preparation import store_resized_images
from claimflow.plans.photos.registry import load_input_models, register_model
from claimflow.runtime import materialize, run_concurrently
from claimflow.sources.inputs import Inputs, Location
from claimflow.sources.warehouse import Warehouse

DAMAGE_LABELS = ("ok", "minor", "major")
L2_PENALTY = 0.005
# Matches training photos that have a label and were decoded successfully.
VALID_EXAMPLE_FILTER = "label != '' AND features IS NOT NULL"


def shuffle_and_materialize(examples: DataFrame) -> DataFrame:
    """Shuffle examples into evenly sized files, since training reads them many times."""
    shuffled = examples.hint("rebalance", "path").sortWithinPartitions(
        F.xxhash64("path")
    )
    return materialize(shuffled, "examples")


def load_vector_examples(
    book: Book, labels: Sequence[str] = DAMAGE_LABELS
) -> DataFrame:
    """Load the training photos that have one of ``labels`` and a valid feature vector."""
    return shuffle_and_materialize(
        book.labelled_vectors().filter(F.col("label").isin(*labels))
    )


def fit_to_convergence(
    examples: DataFrame, penalty: float = L2_PENALTY
) -> DamageModel | None:
    """Fit a regularized softmax model on unscaled features, or return None without examples."""
    if not (labels := training.get_class_labels(examples)):
        return None
    return training.fit_softmax(
        examples,
        labels,
        penalty,
        standardize=False,
        tolerance=1e-9,
        max_iterations=1_000,
    )


def fit_pixel_model(warehouse: Warehouse, photos: DataFrame) -> DataFrame:
    """Train a pixel model on the resized photos that are decodable and labelled.

    Registers the model as prod, and returns every photo with its subset, features and prediction.
    """
    features = images.pixel_features(photos.select("path", "label", "content"))
    examples = shuffle_and_materialize(training.with_train_validation_split(features))
    fitted_model = training.fit_best_model(examples.filter(VALID_EXAMPLE_FILTER))
    model = register_model(warehouse, tables.PIXEL_MODELS, fitted_model, PROD)
    return scoring.with_prediction(examples, model)


def train_damage_classifier(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on pixels, and return predictions for decodable, labelled photos."""
    files = Inputs(spark, inputs, ["training_images"]).spread("training_images")
    photos = images.resize_images(clean_training_images(files))
    scored = fit_pixel_model(Warehouse(spark, output_dir), photos)
    return scored.filter(VALID_EXAMPLE_FILTER).selectExpr(
        "path",
        "label",
        "subset",
        "damage_prediction.label AS predicted_label",
        "damage_prediction.score AS score",
    )


def train_and_score_photos(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Train on the labelled photos, then score every claim photo and join it to its claims.

    Also stores the training photos' predictions and the validation set's confusion matrix.
    """
    source = Inputs(spark, inputs, ("training_images", *PHOTO_INPUTS))
    warehouse = Warehouse(spark, output_dir)
    photos = clean_claim_images(source.spread("claim_images"))
    book = Book(
        {
            "claim_images": photos,
            "claim_images_metadata": source["claim_images_metadata"],
        }
    )

    def train() -> DataFrame:
        resized = store_resized_images(
            warehouse, source.spread("training_images", stream=True)
        )
        return fit_pixel_model(warehouse, resized)

    scored, features = run_concurrently(
        spark, train, lambda: extract_claim_photo_features(photos)
    )
    validation_set = scored.filter(VALID_EXAMPLE_FILTER).filter(
        F.col("subset") == training.VALIDATION
    )
    claim_predictions = predict_from_pixels(warehouse, book, features)
    _, confusion, stored_predictions = run_concurrently(
        spark,
        lambda: warehouse.replace(tables.DAMAGE_PREDICTIONS, scored.drop("features")),
        lambda: warehouse.replace(
            tables.CONFUSION_MATRIX, scoring.compute_confusion_matrix(validation_set)
        ),
        lambda: warehouse.replace(tables.PREDICTED_PHOTOS, claim_predictions),
    )
    accuracy = confusion.selectExpr(
        "sum(IF(label = predicted_label, photos, 0)) / sum(photos)"
    )
    return stored_predictions.select(
        "image_path",
        "image_name",
        "image_id",
        "claim_no",
        "chassis_no",
        "damage_prediction.*",
        accuracy.scalar().alias("validation_accuracy"),
    )


def refit_damage_model(
    spark: SparkSession,
    inputs: Location,
    output_dir: str | None = None,
    labels: Sequence[str] = DAMAGE_LABELS,
    penalty: float = L2_PENALTY,
) -> DataFrame:
    """Fit a candidate model to convergence on all labelled vectors, and return class probabilities.

    Labels without examples are excluded from the model and get probability 0. If there are no
    examples at all, the result is empty and no model is saved.
    """
    examples = load_vector_examples(Book.open(spark, inputs, VECTOR_INPUTS), labels)
    if not (fitted_model := fit_to_convergence(examples, penalty)):
        return examples.select(
            "path", "label", *(F.lit(0.0).alias(f"p_{label}") for label in labels)
        )
    warehouse = Warehouse(spark, output_dir)
    input_models = load_input_models(spark, inputs)
    model = register_model(
        warehouse, tables.DAMAGE_MODELS, fitted_model, CANDIDATE, input_models
    )
    probs = {label: F.col("shares")[index] for index, label in enumerate(model.labels)}
    return scoring.with_probabilities(examples, model, "shares").select(
        "path",
        "label",
        *(probs.get(label, F.lit(0.0)).alias(f"p_{label}") for label in labels),
    )
