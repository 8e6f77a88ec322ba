"""Model training with per-epoch validation and checkpointing, registering the best model."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import tables
from claimflow.operators import training
from claimflow.operators.epochs import Epoch, select_best_epoch, train_softmax
from claimflow.operators.models import CANDIDATE, NETWORK_FEATURES, build_registry_table
from claimflow.plans.book import VECTOR_INPUTS, Book
from claimflow.plans.photos.registry import load_input_models, register_model
from claimflow.plans.photos.training import shuffle_and_materialize
from claimflow.runtime import parallel_map, create_local_dataframe
from claimflow.sources.inputs import Location
from claimflow.sources.warehouse import Warehouse

_REPORT_SCHEMA = (
    "epoch int, examples bigint, train_loss double, validation_loss double, "
    "validation_accuracy double, is_best boolean"
)


def train_best_epoch(
    spark: SparkSession,
    inputs: Location,
    output_dir: str | None = None,
    epochs: int = 20,
) -> DataFrame:
    """Train a classifier on the image network's features, and report each epoch's losses.

    Each epoch's model is checkpointed while the next epoch runs. The model with the lowest
    validation loss, not necessarily the last one, is registered as the candidate.
    """
    warehouse = Warehouse(spark, output_dir)
    training_id = f"t{uuid.uuid4().hex}"
    labelled = (
        Book.open(spark, inputs, VECTOR_INPUTS).labelled_vectors().filter("label != ''")
    )
    examples = shuffle_and_materialize(training.with_train_validation_split(labelled))

    def save_checkpoint(epoch: Epoch) -> Epoch:
        metadata_columns = {
            "training_id": F.lit(training_id),
            "epoch": F.lit(epoch.epoch),
        }
        model_df = build_registry_table(spark, [epoch.model]).select("classes")
        warehouse.write_partitions(
            tables.MODEL_EPOCHS, model_df.withColumns(metadata_columns)
        )
        return epoch

    labels = training.get_class_labels(examples)
    history = parallel_map(
        spark,
        save_checkpoint,
        train_softmax(examples, labels, NETWORK_FEATURES, epochs),
    )
    warehouse.refresh(tables.MODEL_EPOCHS)
    best_epoch = select_best_epoch(history)
    input_models = load_input_models(spark, inputs)
    register_model(
        warehouse, tables.DAMAGE_MODELS, best_epoch.model, CANDIDATE, input_models
    )
    report = [{**vars(epoch), "is_best": epoch is best_epoch} for epoch in history]
    return create_local_dataframe(spark, report, _REPORT_SCHEMA)
