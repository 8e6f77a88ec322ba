"""Distributed training loop with validation after each epoch.

Each epoch is one pass over the data. Every task reduces its partition to a model-sized vector, and
Spark sums the vectors. The pass that evaluates one epoch's model also computes the gradient for
the next, so validation needs no separate scan.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimflow.operators.models import DamageModel
from claimflow.operators.training import TRAIN, NoExamplesError, with_label_id
from claimflow.runtime import enable_pickle_by_value

# A batch of examples: (feature matrix, label ids, training mask).
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# Length of the vector returned by ``compute_metrics``.
NUM_METRICS = 5


@dataclass(frozen=True)
class Epoch:
    """The model and metrics after an epoch. Validation metrics require a validation set."""

    epoch: int
    model: DamageModel
    examples: int
    train_loss: float
    validation_loss: float | None
    validation_accuracy: float | None

    @classmethod
    def measured(cls, epoch: int, model: DamageModel, metrics: np.ndarray) -> "Epoch":
        """Build an ``Epoch`` from ``compute_metrics`` output summed over all examples."""
        train_count, train_loss, val_count, *val_totals = metrics.tolist()
        val_means = (total / val_count if val_count else None for total in val_totals)
        return cls(
            epoch,
            model,
            int(train_count + val_count),
            train_loss / train_count,
            *val_means,
        )


def select_best_epoch(history: Sequence[Epoch]) -> Epoch:
    """Return the earliest epoch with the lowest validation loss. Without validation, all tie."""
    return min(history, key=lambda epoch: epoch.validation_loss or 0.0)


def train_softmax(
    examples: DataFrame, labels: Sequence[str], width: int, epochs: int
) -> Iterator[Epoch]:
    """Train a softmax classifier, yielding the result of each epoch.

    Each example needs a ``label``, a ``subset`` and a ``features`` array of length ``width``.

    Updates use the fixed Hessian bound from Böhning, "Multinomial logistic regression algorithm"
    (1992). This lowers the training loss in every epoch, needs no learning rate, and produces the
    same model regardless of partitioning.
    """
    aggregate = make_sum_aggregator(examples, labels)
    moments = aggregate(partial(_compute_second_moments, width + 1)).reshape(
        width + 1, -1
    )
    if not moments.any():
        raise NoExamplesError
    preconditioner = 2 * np.linalg.pinv(moments, hermitian=True)

    coefficients = np.zeros((len(labels), width + 1))
    for epoch in range(epochs + 1):
        metrics, gradient = np.split(
            aggregate(partial(_compute_gradient, coefficients)), [NUM_METRICS]
        )
        if epoch:
            model = DamageModel(
                labels, coefficients[:, 0].tolist(), coefficients[:, 1:].tolist()
            )
            yield Epoch.measured(epoch, model, metrics)
        coefficients = (
            coefficients - gradient.reshape(coefficients.shape) @ preconditioner
        )


def make_sum_aggregator(
    examples: DataFrame, labels: Sequence[str]
) -> Callable[[Callable[[Iterator[Block]], np.ndarray]], np.ndarray]:
    """Return a function that reduces each partition's blocks to a vector and sums the vectors."""
    encoded_df = with_label_id(examples, labels).selectExpr(
        "features", "label_id", f"subset = '{TRAIN}' AS trains"
    )

    def aggregate(reduce_blocks: Callable[[Iterator[Block]], np.ndarray]) -> np.ndarray:
        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vector = reduce_blocks(map(_batch_to_block, filter(len, batches))).astype(
                float
            )
            yield pa.record_batch({"slot": np.arange(len(vector)), "value": vector})

        enable_pickle_by_value()
        sums = (
            encoded_df.mapInArrow(reduce_partition, "slot bigint, value double")
            .groupBy("slot")
            .sum("value")
        )
        return sums.toArrow().sort_by("slot").column(1).to_numpy()

    return aggregate


def compute_metrics(
    logits: np.ndarray, label_ids: np.ndarray, is_train: np.ndarray
) -> np.ndarray:
    """Return training count and loss, then validation count, loss and correct predictions.

    Losses are summed cross-entropy.
    """
    losses = (
        np.logaddexp.reduce(logits, axis=1)
        - logits[np.arange(len(label_ids)), label_ids]
    )
    is_val = ~is_train
    is_correct = logits.argmax(axis=1) == label_ids
    metric_values = (
        is_train,
        losses[is_train],
        is_val,
        losses[is_val],
        is_correct[is_val],
    )
    return np.array([values.sum() for values in metric_values], float)


def cross_entropy_gradient(logits: np.ndarray, label_ids: np.ndarray) -> np.ndarray:
    """Return the gradient of each example's cross-entropy with respect to its logits."""
    gradient = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
    gradient[np.arange(len(label_ids)), label_ids] -= 1
    return gradient


def _with_intercept(matrix: np.ndarray) -> np.ndarray:
    return np.insert(matrix, 0, 1, axis=1)


def _batch_to_block(batch: pa.RecordBatch) -> Block:
    features = batch["features"].flatten().to_numpy()
    is_train = batch["trains"].to_numpy(zero_copy_only=False)
    return features.reshape(len(batch), -1), batch["label_id"].to_numpy(), is_train


def _compute_second_moments(size: int, blocks: Iterator[Block]) -> np.ndarray:
    moments = np.zeros((size, size))
    for features, _, is_train in blocks:
        inputs = _with_intercept(features[is_train].astype(float))
        moments += inputs.T @ inputs
    return moments.ravel()


def _compute_gradient(coefficients: np.ndarray, blocks: Iterator[Block]) -> np.ndarray:
    metrics = np.zeros(NUM_METRICS)
    gradient = np.zeros_like(coefficients)
    for features, label_ids, is_train in blocks:
        inputs = _with_intercept(features)
        logits = inputs @ coefficients.T
        metrics += compute_metrics(logits, label_ids, is_train)
        gradient += (
            cross_entropy_gradient(logits, label_ids)[is_train].T @ inputs[is_train]
        )
    return np.concatenate([metrics, gradient.ravel()])
