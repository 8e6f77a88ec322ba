"""Scoring and evaluation of damage classifiers.

A saved model is compiled to SQL expressions over the ``features`` column, so scoring needs no
Python worker and behaves the same in batch and streaming queries.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.functions.sql_text import quote_text
from claimflow.operators.frames import aggregate_to_rows, alias_columns
from claimflow.operators.models import DamageModel
from claimflow.runtime import create_local_dataframe

PREDICTION_COLUMN = "damage_prediction"
PREDICTION_TYPE = "struct<label string, score double>"
# Clip probabilities so the log loss of a confidently wrong prediction stays finite.
MIN_PROBABILITY = 1e-15

# Takes a matrix with one feature vector per row, and returns the arrays "label" and "score".
Predictor = Callable[[np.ndarray], Mapping[str, np.ndarray]]

_EVALUATION_SCHEMA = (
    "model_version bigint, photos bigint, accuracy double, log_loss double"
)


def has_valid_features(width: int) -> Column:
    """Check that ``features`` has exactly ``width`` values, none of them null, NaN or infinite."""
    return F.expr(
        f"size(features) = {width} AND forall(features, x -> abs(x) < double('inf'))"
    )


def with_probabilities(rows: DataFrame, model: DamageModel, into: str) -> DataFrame:
    """Add class probabilities in the model's label order, or null if the features are invalid."""
    return _with_softmax(
        rows, model, into, "transform(_logits, x -> exp(x - _top) / _total)"
    )


def with_prediction(
    rows: DataFrame, model: DamageModel | None, into: str = PREDICTION_COLUMN
) -> DataFrame:
    """Add the most probable ``label`` and its ``score``, breaking ties by the model's label order.

    Both are null if there is no model or the feature vector is invalid.
    """
    if model is None:
        return rows.withColumn(into, F.lit(None).cast(PREDICTION_TYPE))
    label_sql = f"get({_array_literal_sql(model.labels)}, int(array_position(_logits, _top)) - 1)"
    return _with_softmax(
        rows, model, into, f"struct({label_sql} AS label, 1 / _total AS score)"
    )


def predict_batches(
    rows: DataFrame,
    make_predictor: Callable[[], Predictor],
    width: int,
    batch_size: int = 1_024,
) -> DataFrame:
    """Filter to rows with valid features and score them with a custom model, loaded once per worker."""
    predict_udf = predict_batch_udf(
        make_predictor,
        return_type=StructType.fromDDL(PREDICTION_TYPE),
        batch_size=batch_size,
        input_tensor_shapes=[[width]],
    )
    return rows.filter(has_valid_features(width)).withColumn(
        PREDICTION_COLUMN, predict_udf("features")
    )


def join_scores(photos: DataFrame, scored_df: DataFrame, path: str) -> DataFrame:
    """Left join scores to photos by path, dropping the feature vectors before the join."""
    scores_df = scored_df.drop("features").withColumnRenamed("path", path)
    return photos.join(scores_df, path, "left")


def evaluate_models(examples_df: DataFrame, models: Sequence[DamageModel]) -> DataFrame:
    """Compute ``photos``, ``accuracy`` and ``log_loss`` for each ``model_version`` in one pass.

    Each model is evaluated only on examples with valid features and a ``label`` among its classes.
    """
    if not models:
        return create_local_dataframe(examples_df.sparkSession, [], _EVALUATION_SCHEMA)
    metrics = []
    for index, model in enumerate(models):
        label_position_sql = (
            f"int(array_position({_array_literal_sql(model.labels)}, label))"
        )
        probability_sql = f"exp(get(_logits, {label_position_sql} - 1) - _top) / _total"
        outcome_sql = (
            f"IF({label_position_sql} > 0 AND _top IS NOT NULL, struct("
            f"double(array_position(_logits, _top) = {label_position_sql}) AS hit, "
            f"-ln(greatest({probability_sql}, {MIN_PROBABILITY}D)) AS loss), NULL)"
        )
        examples_df = _with_softmax(
            examples_df, model, f"_outcome_{index}", outcome_sql
        )
        metrics.append(
            alias_columns(
                model_version=F.lit(model.version).cast("bigint"),
                photos=F.count(f"_outcome_{index}"),
                accuracy=F.avg(f"_outcome_{index}.hit"),
                log_loss=F.avg(f"_outcome_{index}.loss"),
            )
        )
    return aggregate_to_rows(examples_df, metrics)


def compute_confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Count scored photos by true and predicted label, filling missing pairs with 0.

    The predicted labels are a subset of the model's classes, so they fit in a single row.
    """
    pair_counts_df = (
        scored_df.groupBy(
            "label", F.col(f"{PREDICTION_COLUMN}.label").alias("predicted_label")
        )
        .agg(F.count(f"{PREDICTION_COLUMN}.label").alias("photos"))
        .filter("photos > 0")
    )
    predicted_labels = pair_counts_df.agg(F.collect_set("predicted_label")).scalar()
    counts = F.map_from_entries(F.collect_list(F.struct("predicted_label", "photos")))
    return (
        pair_counts_df.groupBy("label")
        .agg(counts.alias("counts"))
        .withColumn("predicted", predicted_labels)
        .selectExpr("label", "counts", "explode(predicted) AS predicted_label")
        .selectExpr(
            "label", "predicted_label", "nvl(counts[predicted_label], 0) AS photos"
        )
    )


def _with_softmax(
    rows: DataFrame, model: DamageModel, into: str, result_sql: str
) -> DataFrame:
    """Add a column from ``result_sql``, which can reference ``_logits``, ``_top`` and ``_total``.

    ``_top`` is the max logit, subtracted before exponentiating to avoid overflow. ``_total`` is the
    resulting softmax denominator.
    """
    denominator_sql = "aggregate(_logits, 0D, (total, x) -> total + exp(x - _top))"
    return (
        rows.withColumn(
            "_logits", F.when(has_valid_features(model.width), _logits(model))
        )
        .withColumn("_top", F.array_max("_logits"))
        .withColumn("_total", F.expr(denominator_sql))
        .withColumn(into, F.expr(result_sql))
        .drop("_logits", "_top", "_total")
    )


def _logits(model: DamageModel) -> Column:
    def build_logit_sql(bias: float, weights: Sequence[float]) -> str:
        weights_sql = ", ".join(f"{float(weight)!r}D" for weight in weights)
        products_sql = f"zip_with(features, array({weights_sql}), (x, w) -> x * w)"
        dot_product_sql = (
            f"aggregate({products_sql}, 0D, (total, term) -> total + term)"
        )
        return f"{float(bias)!r}D + ({dot_product_sql})"

    return F.expr(
        f"array({', '.join(map(build_logit_sql, model.biases, model.weights))})"
    )


def _array_literal_sql(labels: Sequence[str]) -> str:
    return f"array({', '.join(map(quote_text, labels))})"
