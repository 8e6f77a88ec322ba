"""Batch inference on photos and evaluation of saved models."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow import tables
from claimflow.operators import images, models, scoring
from claimflow.operators.cleaning import clean_claim_images
from claimflow.operators.enrichment import join_image_metadata
from claimflow.operators.models import (
    NETWORK_FEATURES,
    PROD,
    DamageModel,
    get_latest_model,
)
from claimflow.operators.saved_network import build_predictor_factory
from claimflow.operators.skew import join_summary
from claimflow.plans.book import MODEL_INPUTS, PHOTO_INPUTS, Book
from claimflow.runtime import materialize, session_settings
from claimflow.sources.inputs import Inputs, Location
from claimflow.sources.warehouse import Warehouse

_TRAINING_INPUTS = ("training_images", *MODEL_INPUTS)
# Arrow batches are copied several times on the way to Python, which is cheap if they fit in cache.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# A saved model, a custom predictor factory, or None to leave photos unscored.
Scorer = DamageModel | Callable[[], scoring.Predictor] | None


def extract_claim_photo_features(photos: DataFrame) -> DataFrame:
    """Extract pixel features from cleaned claim photos, materialized to avoid decoding twice."""
    return _materialize_decoded(images.pixel_features(_resize_photos(photos)), "pixels")


def predict_from_pixels(
    warehouse: Warehouse, book: Book, features: DataFrame | None = None
) -> DataFrame:
    """Compute ``Book.predicted_photos`` with the prod pixel model, using ``features`` if given."""
    model = get_latest_model(
        models.load_models(warehouse.read(tables.PIXEL_MODELS)), PROD
    )
    if features is None:
        features = extract_claim_photo_features(book["claim_images"])
    scored = scoring.with_prediction(features, model).drop("features")
    return join_image_metadata(scored, book["claim_images_metadata"])


def score_training_photos(book: Book, scorer: Scorer) -> DataFrame:
    """Return each training photo's ``path``, ``label`` and prediction from its feature vector."""
    return _with_scores(
        book["training_images"].select("path", "label"), "path", book, scorer
    )


def claim_images_predicted(
    spark: SparkSession,
    inputs: Location,
    output_dir: str | None = None,
    alias: str = PROD,
    make_predictor: Callable[[], scoring.Predictor] | None = None,
) -> DataFrame:
    """Score all claim photos with the model that has ``alias``, and join them to their claims.

    ``make_predictor`` loads a custom model to use instead of the saved one.
    """
    book = Book.open(spark, inputs, (*PHOTO_INPUTS, *MODEL_INPUTS))
    photos = book["claim_images"].select("image_name", "image_path")
    enriched = join_image_metadata(photos, book["claim_images_metadata"])
    scorer = make_predictor or get_latest_model(book.models, alias)
    predictions = _with_scores(enriched, "image_path", book, scorer)
    stored = Warehouse(spark, output_dir).replace(tables.PREDICTED_PHOTOS, predictions)
    return stored.select(
        "image_path",
        "image_name",
        "damage_prediction.*",
        "image_id",
        "claim_no",
        "chassis_no",
    )


def score_photos_with_network(
    spark: SparkSession,
    inputs: Location,
    output_dir: str | None = None,
    make_predictor: Callable[[], images.ImageFunction] | None = None,
) -> DataFrame:
    """Score every claim photo from its image content, and store the predictions for the rules.

    A predictor takes a batch of resized images and returns ``label`` and ``score`` arrays. It
    defaults to the network in the ``image_network`` input. Returns each file with its prediction
    (null if decoding fails) and the number of claims that reference it.
    """
    required_inputs = (
        PHOTO_INPUTS if make_predictor else (*PHOTO_INPUTS, "image_network")
    )
    source = Inputs(spark, inputs, required_inputs)
    make_predictor = make_predictor or build_predictor_factory(source["image_network"])
    photos = _resize_photos(clean_claim_images(source.spread("claim_images")))
    result_ddl = f"{scoring.PREDICTION_COLUMN} {scoring.PREDICTION_TYPE}"
    scored = _materialize_decoded(
        images.map_images(photos, make_predictor, result_ddl), "scores"
    )
    metadata = source["claim_images_metadata"]
    enriched = join_image_metadata(scored, metadata)
    Warehouse(spark, output_dir).replace(tables.PREDICTED_PHOTOS, enriched)
    claim_counts = metadata.groupBy("image_name").agg(
        F.count_distinct("claim_no").alias("claims")
    )
    return join_summary(scored, claim_counts, "image_name", "left").select(
        "image_path", "damage_prediction.*", F.zeroifnull("claims").alias("claim_count")
    )


def damage_predictions(
    spark: SparkSession,
    inputs: Location,
    output_dir: str | None = None,
    alias: str = PROD,
    make_predictor: Callable[[], scoring.Predictor] | None = None,
) -> DataFrame:
    """Store the predicted and true label of each training photo.

    ``make_predictor`` loads a custom model to use instead of the saved one.
    """
    book = Book.open(spark, inputs, _TRAINING_INPUTS)
    scored = score_training_photos(
        book, make_predictor or get_latest_model(book.models, alias)
    )
    stored = Warehouse(spark, output_dir).replace(tables.DAMAGE_PREDICTIONS, scored)
    return stored.selectExpr(
        "path",
        "label",
        "damage_prediction.label AS predicted_label",
        "damage_prediction.score AS score",
    )


def confusion_matrix(
    spark: SparkSession, inputs: Location, alias: str = PROD
) -> DataFrame:
    """Count the training photos for every combination of true and predicted label."""
    book = Book.open(spark, inputs, _TRAINING_INPUTS)
    return scoring.compute_confusion_matrix(
        score_training_photos(book, get_latest_model(book.models, alias))
    )


def compare_model_versions(spark: SparkSession, inputs: Location) -> DataFrame:
    """Evaluate every model version on the labelled photos, and flag the prod and best versions."""
    book = Book.open(spark, inputs, _TRAINING_INPUTS)
    prod_versions = [model.version for model in book.models if PROD in model.aliases]
    # An unpartitioned window is safe: one row per version, and load_models caps the version count.
    rank_window = Window.orderBy(F.asc_nulls_last("log_loss"), F.desc("model_version"))
    return scoring.evaluate_models(book.labelled_vectors(), book.models).withColumns(
        {
            "is_prod": F.col("model_version").isin(prod_versions),
            "is_best": (F.row_number().over(rank_window) == 1)
            & F.isnotnull("log_loss"),
        }
    )


def promote_model(
    spark: SparkSession, warehouse_dir: str, version: int, alias: str = PROD
) -> DataFrame:
    """Promote or roll back ``alias`` to a ``gold.damage_models`` version, and list all versions."""
    warehouse = Warehouse(spark, warehouse_dir)
    saved_models = models.load_models(warehouse.read(tables.DAMAGE_MODELS))
    registry = models.build_registry_table(
        spark, models.move_alias(saved_models, alias, version)
    )
    return warehouse.replace(tables.DAMAGE_MODELS, registry).select(
        "model_version", "aliases"
    )


def _resize_photos(photos: DataFrame) -> DataFrame:
    resized = images.resize_images(photos, "image_content")
    return resized.select("image_name", "image_path", "content")


def _materialize_decoded(df: DataFrame, prefix: str) -> DataFrame:
    with session_settings(df.sparkSession, _SMALL_BATCH_SETTINGS):
        return materialize(df, prefix)


def _with_scores(photos: DataFrame, path: str, book: Book, scorer: Scorer) -> DataFrame:
    vectors = book["image_features"].select("path", "features")
    if callable(scorer):
        # A custom model may be expensive, so filter to the requested photos before inference.
        matched_vectors = vectors.join(
            photos.select(F.col(path).alias("path")), "path", "left_semi"
        )
        scored = scoring.predict_batches(matched_vectors, scorer, NETWORK_FEATURES)
    else:
        scored = scoring.with_prediction(vectors, scorer)
    return scoring.join_scores(photos, scored, path)
