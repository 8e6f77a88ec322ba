"""Photo preprocessing for training: decoding, resizing, labelling and splitting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow import tables
from claimflow.operators import images, training
from claimflow.operators.cleaning import clean_training_images
from claimflow.plans.book import Book
from claimflow.runtime import create_local_dataframe, session_settings
from claimflow.sources.inputs import Inputs, Location
from claimflow.sources.warehouse import Warehouse
from claimflow.streaming.expectations import open_expectation_log, record_expectations


def store_resized_images(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Label, resize and append a stream of training photos, and count decoding failures.

    Returns the full table once all available input has been processed.
    """
    table = tables.RESIZED_TRAINING_IMAGES
    labelled = clean_training_images(files.select("path", "content"))
    with session_settings(warehouse.spark, table.write_options):
        stored = warehouse.append_stream(
            table, images.resize_images(labelled).drop("image_format")
        )
    open_expectation_log(warehouse)
    record_expectations(
        warehouse, table, warehouse.stream(table), {"decodes": "width IS NOT NULL"}
    )
    return stored


def resize_training_images(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Crop and resize new training photos, and return all stored photos with a pixel digest."""
    files = Inputs(spark, inputs, ["training_images"]).spread(
        "training_images", stream=True
    )
    digest = F.sha2(images.pixel_bytes("content"), 256).alias("pixels_sha256")
    stored = store_resized_images(Warehouse(spark, output_dir), files)
    return stored.select("path", "label", "width", "height", digest)


def resize_claim_images(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return each claim photo's format, original size and mean colour after resizing.

    For files that cannot be decoded as JPEG or PNG, only the path is populated.
    """
    files = Inputs(spark, inputs, ["claim_images"]).spread("claim_images")
    photos = images.resize_images(files.selectExpr("path AS image_path", "content"))
    return images.channel_means(photos)


def normalize_pixels(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return the mean standardized value per channel and grid cell for every decodable photo."""
    files = Inputs(spark, inputs, ["training_images"]).spread("training_images")
    return images.normalized_cells(
        images.resize_images(files).select("path", "content")
    )


def split_train_validation(
    spark: SparkSession,
    inputs: Location,
    share: float = training.VALIDATION_FRACTION,
    seed: int = training.SPLIT_SEED,
) -> DataFrame:
    """Assign photos to the training or validation set using a reproducible random split."""
    photos = _read_training_images(spark, inputs).select("path", "label")
    return training.with_train_validation_split(photos, "path", share, seed)


def encode_labels(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Add a label ID and one-hot target to each training photo, and store the label mapping."""
    photos = _read_training_images(spark, inputs).select("path", "label")
    labels = training.get_class_labels(photos)
    label_rows = [
        {"label_id": index, "label": label} for index, label in enumerate(labels)
    ]
    mapping = create_local_dataframe(
        spark, label_rows, "label_id int, label string"
    ).coalesce(1)
    Warehouse(spark, output_dir).replace(tables.DAMAGE_LABELS, mapping)
    return training.with_one_hot_target(
        training.with_label_id(photos, labels), len(labels)
    )


def preview_training_images(
    spark: SparkSession, inputs: Location, count: int = 10
) -> DataFrame:
    """Return the ``count`` most recently modified training photos with their labels."""
    sort_order = (F.desc("modification_time"), F.asc("path"))
    columns = ("path", "modification_time", "length", "label")
    latest = (
        _read_training_images(spark, inputs)
        .select(*columns)
        .orderBy(*sort_order)
        .limit(count)
    )
    position = F.row_number().over(Window.orderBy(*sort_order))
    return latest.select(position.alias("position"), *columns)


def _read_training_images(spark: SparkSession, inputs: Location) -> DataFrame:
    return Book.open(spark, inputs, ["training_images"])["training_images"]
