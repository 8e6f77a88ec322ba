"""Training of damage classifiers on examples with ``label`` and ``features`` columns.

Training data stays on the executors. Only labels, coefficients and losses reach the driver.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.models import DamageModel
from claimflow.operators.scoring import evaluate_models
from claimflow.runtime import collect_bounded, parallel_map

TRAIN, VALIDATION = "train", "validation"
VALIDATION_FRACTION = 0.2
SPLIT_SEED = 42
MAX_CLASSES = 10_000


class NoExamplesError(ValueError):
    """Raised when there are no usable training examples."""

    def __init__(self) -> None:
        super().__init__("there are no usable labelled photos to train on")


def with_train_validation_split(
    df: DataFrame,
    key: str = "path",
    fraction: float = VALIDATION_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add ``subset``, holding out approximately ``fraction`` of the rows for validation.

    The split uses a seeded hash of the key, so it is independent of row order and partitioning, and
    a photo stays in the same subset when others are added.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(
        2**53
    )
    return df.withColumn(
        "subset", F.when(normalized_hash < fraction, VALIDATION).otherwise(TRAIN)
    )


def get_class_labels(df: DataFrame) -> list[str]:
    """Return the distinct labels in code point order. A label's index in this list is its ID."""
    label_rows = collect_bounded(
        df.select("label").dropna().distinct(), MAX_CLASSES, "labels"
    )
    return sorted(row.label for row in label_rows)


def with_label_id(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add ``label_id``, the 0-based index of the row's label in ``labels``."""
    position = F.array_position(
        F.lit(list(labels)).cast("array<string>"), F.col("label")
    )
    return df.withColumn("label_id", (position - 1).cast("int"))


def with_one_hot_target(df: DataFrame, num_classes: int) -> DataFrame:
    """Add ``target``, the one-hot encoding of ``label_id`` as a float array."""
    zeros_sql = f"array_repeat(0F, {num_classes - 1})"
    return df.withColumn(
        "target", F.expr(f"array_insert({zeros_sql}, label_id + 1, 1F)")
    )


def fit_softmax(
    examples_df: DataFrame,
    labels: Sequence[str],
    l2_penalty: float,
    standardize: bool,
    tolerance: float,
    max_iterations: int,
) -> DamageModel:
    """Fit a multinomial logistic regression with L2 regularization.

    Minimizes the mean cross-entropy plus ``l2_penalty`` times the sum of the squared weights.
    ``labels`` lists the classes in ``examples_df``. With ``standardize``, weights are penalized as
    if every feature had unit variance; the model takes unscaled features either way.
    """
    if not labels:
        raise NoExamplesError
    if len(labels) == 1:
        return DamageModel(labels, [0.0], [[0.0] * len(examples_df.first().features)])
    estimator = LogisticRegression(
        family="multinomial",
        labelCol="label_id",
        regParam=2 * l2_penalty,
        standardization=standardize,
        tol=tolerance,
        maxIter=max_iterations,
    )
    feature_vector = array_to_vector(F.col("features").cast("array<double>")).alias(
        "features"
    )
    model = estimator.fit(
        with_label_id(examples_df, labels).select("label_id", feature_vector)
    )
    weights = model.coefficientMatrix.toArray().tolist()
    return DamageModel(labels, model.interceptVector.toArray().tolist(), weights)


def fit_best_model(
    examples_df: DataFrame, l2_penalties: Sequence[float] = (0.005, 0.05, 0.0005)
) -> DamageModel:
    """Fit a model per penalty on the training set and return the one with the lowest validation loss.

    Ties go to the earliest candidate. If the validation set is empty, the first is returned.
    """
    train_df = examples_df.filter(F.col("subset") == TRAIN)
    labels = get_class_labels(train_df)

    def fit_candidate(index: int) -> DamageModel:
        model = fit_softmax(
            train_df,
            labels,
            l2_penalties[index],
            standardize=True,
            tolerance=1e-4,
            max_iterations=50,
        )
        return replace(model, version=index)

    candidates = parallel_map(
        examples_df.sparkSession, fit_candidate, range(len(l2_penalties))
    )
    metrics_df = evaluate_models(
        examples_df.filter(F.col("subset") == VALIDATION), candidates
    )
    best_row = metrics_df.orderBy(F.asc_nulls_last("log_loss"), "model_version").first()
    return candidates[best_row.model_version]
