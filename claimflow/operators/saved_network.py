"""Inference with the small convolutional network stored in the ``image_network`` table."""

from collections.abc import Callable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.images import ImageFunction, standardize
from claimflow.schemas import INPUT_COLUMNS

# Cap the network size because it is broadcast to the executors.
MAX_PARAMETERS = 20_000_000


def build_predictor_factory(network_df: DataFrame) -> Callable[[], ImageFunction]:
    """Build a factory for predictors that apply the layers in ascending ``layer_no`` order.

    Every layer but the last is an unpadded convolution followed by a ReLU. The last layer follows
    global average pooling, and its softmax gives the probabilities of its ``labels``.
    """
    if (
        not 0
        < (network_df.agg(F.sum(F.size("weights"))).first()[0] or 0)
        <= MAX_PARAMETERS
    ):
        raise ValueError(f"expected a network of 1 to {MAX_PARAMETERS} weights")
    rows = sorted(network_df.select(*INPUT_COLUMNS["image_network"]).collect())
    layers = [
        (
            row.kernel,
            row.stride,
            np.reshape(row.weights, (row.out_channels, -1)).T,
            row.biases,
        )
        for row in rows
    ]
    layers[0] = _fuse_standardization(*layers[0])
    broadcast_network = network_df.sparkSession.sparkContext.broadcast(
        (layers, np.array(rows[-1].labels))
    )
    return lambda: lambda images: _predict(images, *broadcast_network.value)


def _fuse_standardization(
    kernel: int, stride: int, weights: np.ndarray, biases: Sequence[float]
) -> tuple:
    """Fuse input standardization into a layer's weights and biases so it accepts raw pixels.

    Standardization is affine and the convolution is unpadded, so no separate pass is needed.
    """
    min_pixel, max_pixel = standardize(np.outer([0.0, 255.0], np.ones(len(weights))))
    scaled_weights = weights * ((max_pixel - min_pixel) / 255)[:, None]
    return (
        kernel,
        stride,
        np.ascontiguousarray(scaled_weights),
        min_pixel @ weights + biases,
    )


def _predict(images: np.ndarray, layers: Sequence[tuple], labels: np.ndarray) -> dict:
    """Return the predicted label and score for each image.

    Each image uses a separate matrix product, so its result is independent of the rest of the batch.
    """
    activations = images
    for layer in layers[:-1]:
        activations = np.maximum(_convolve(activations, *layer), 0)
    logits = _convolve(activations.mean(axis=(1, 2), keepdims=True), *layers[-1])[
        :, 0, 0
    ]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return {"label": labels[logits.argmax(axis=1)], "score": 1 / exp_logits.sum(axis=1)}


def _convolve(
    inputs: np.ndarray,
    kernel: int,
    stride: int,
    weights: np.ndarray,
    biases: Sequence[float],
) -> np.ndarray:
    window_shape = (kernel, kernel, inputs.shape[-1])
    windows = sliding_window_view(inputs, window_shape, axis=(1, 2, 3))[
        :, ::stride, ::stride
    ]
    # Cast to float one image at a time: a single image fits in the CPU cache, a full batch does not.
    patches = (
        image_windows.reshape(-1, len(weights)).astype(float, copy=False)
        for image_windows in windows
    )
    outputs = np.stack([image_patches @ weights for image_patches in patches]) + biases
    return outputs.reshape(*windows.shape[:3], -1)
