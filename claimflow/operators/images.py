"""Image preprocessing and feature extraction for classification.

``resize_images`` decodes files to fixed-size images in the JVM. The other operators consume its
output, so training and claim photos get the same preprocessing. A null image gives a null result.
Pixel data stays in the task that read it and is never shuffled.
"""

import json
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from claimflow.functions.photos import decode_photo
from claimflow.runtime import enable_pickle_by_value

SIZE = 224
GRID = 4
CHANNELS = ("red", "green", "blue")
# ImageNet channel statistics, used to normalize input for pretrained networks.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_DEVIATIONS = (0.229, 0.224, 0.225)

# Resized images are stored losslessly as PPM: a short header followed by rows of RGB bytes.
MIME_TYPE = "image/x-portable-pixmap"
_PPM_HEADER = f"P6\n{SIZE} {SIZE}\n255\n".encode()

_BRIGHTNESS_BANDS = 8
_IMAGE_BATCH_SIZE = 16

# Takes a uint8 batch in NHWC layout. Returns one row per image, or arrays keyed by field name.
ImageFunction = Callable[[np.ndarray], np.ndarray | Mapping[str, np.ndarray]]


def resize_images(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Replace ``content_col`` with ``content``, a square center crop resized by nearest neighbour.

    Also adds the original's ``image_format``, ``width`` and ``height``. All are null if unreadable.
    """
    decoded_df = files.withColumn(
        "_image", decode_photo(files.sparkSession, content_col, SIZE)
    )
    image_cols = {
        "image_format": F.col("_image.format"),
        "width": F.col("_image.width"),
        "height": F.col("_image.height"),
        "content": F.concat(F.lit(_PPM_HEADER), "_image.pixels"),
    }
    resized_df = decoded_df.drop(content_col).withColumns(image_cols).drop("_image")
    return with_mime_type(resized_df, "content", MIME_TYPE)


def map_images(
    photos: DataFrame, make_image_fn: Callable[[], ImageFunction], result_ddl: str
) -> DataFrame:
    """Apply a function to image batches, replacing ``content`` with the column in ``result_ddl``.

    ``make_image_fn`` runs once per task, so it may load a model. Supports streaming DataFrames.
    """
    (field,) = StructType.fromDDL(result_ddl)
    name = field.name
    arrow_type = to_arrow_type(field.dataType)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        image_fn = make_image_fn()
        for batch in filter(len, batches):
            offsets = range(0, len(batch), _IMAGE_BATCH_SIZE)
            chunks = (
                batch["content"].slice(offset, _IMAGE_BATCH_SIZE) for offset in offsets
            )
            results = pa.concat_arrays(
                [_apply_to_images(image_fn, chunk, arrow_type) for chunk in chunks]
            )
            yield batch.append_column(name, results).remove_column(0)

    enable_pickle_by_value()
    passthrough_df = photos.drop("content")
    schema = passthrough_df.schema.toNullable().add(field)
    return photos.select("content", *passthrough_df.columns).mapInArrow(
        map_partition, schema
    )


def with_mime_type(df: DataFrame, column: str, mime_type: str) -> DataFrame:
    """Annotate a binary column with its MIME type, for notebooks and other readers."""
    return df.withMetadata(
        column, {"spark.contentAnnotation": json.dumps({"mimeType": mime_type})}
    )


def pixel_bytes(content: Column | str) -> Column:
    """Return the RGB bytes of a stored image in row-major order, starting at the top left."""
    return F.substring(content, len(_PPM_HEADER) + 1, SIZE * SIZE * len(CHANNELS))


def channel_means(photos: DataFrame) -> DataFrame:
    """Replace ``content`` with ``mean_red``, ``mean_green`` and ``mean_blue``, from 0 to 255."""

    def compute_means(pictures: np.ndarray) -> np.ndarray:
        return _cell_means(pictures, grid=1)

    means_df = map_images(photos, lambda: compute_means, "_means array<double>")
    means = {
        f"mean_{channel}": F.col("_means")[index]
        for index, channel in enumerate(CHANNELS)
    }
    return means_df.withColumns(means).drop("_means")


def normalized_cells(photos: DataFrame) -> DataFrame:
    """Return one row per image, channel and grid cell, with the cell's mean standardized value."""
    cells_df = map_images(photos, lambda: _standardize_cells, "_cells array<double>")
    channels_sql = ", ".join(f"'{channel}'" for channel in CHANNELS)
    return cells_df.selectExpr(
        "*", "posexplode(_cells) AS (_index, feature)"
    ).selectExpr(
        "* EXCEPT (_cells, _index, feature)",
        f"elt(1 + _index % {len(CHANNELS)}, {channels_sql}) AS channel",
        f"int(_index DIV {GRID * len(CHANNELS)}) AS cell_row",
        f"int(_index DIV {len(CHANNELS)} % {GRID}) AS cell_column",
        "feature",
    )


def pixel_features(photos: DataFrame) -> DataFrame:
    """Replace ``content`` with a brightness-based ``features`` vector.

    The features are each cell's standardized brightness and the dark pixel fractions of the full
    image and its center crop. Colour is excluded because paint colour does not indicate damage.
    """

    def extract_features(pictures: np.ndarray) -> np.ndarray:
        cells = _standardize_cells(pictures).mean(axis=-1).reshape(len(pictures), -1)
        brightness = np.maximum(
            np.maximum(pictures[..., 0], pictures[..., 1]), pictures[..., 2]
        )
        center_crop = brightness[:, SIZE // 4 : -SIZE // 4, SIZE // 4 : -SIZE // 4]
        return np.hstack(
            [
                cells,
                _dark_pixel_fractions(brightness),
                _dark_pixel_fractions(center_crop),
            ]
        )

    return map_images(photos, lambda: extract_features, "features array<double>")


def standardize(values: np.ndarray) -> np.ndarray:
    """Standardize floats in [0, 255] with ImageNet statistics. The last axis holds RGB triples."""
    channel_stats = np.array([CHANNEL_MEANS, CHANNEL_DEVIATIONS], values.dtype)
    means, stds = np.tile(channel_stats, values.shape[-1] // len(CHANNELS))
    return (values / 255 - means) / stds


def _apply_to_images(
    image_fn: ImageFunction, contents: pa.Array, arrow_type: pa.DataType
) -> pa.Array:
    """Apply ``image_fn`` to a batch of stored images, preserving nulls."""
    non_null = contents.drop_null()
    if not len(non_null):
        return pa.nulls(len(contents), arrow_type)
    ppm_bytes = np.stack(
        [np.frombuffer(content.as_buffer(), np.uint8) for content in non_null]
    )
    outputs = image_fn(
        ppm_bytes[:, len(_PPM_HEADER) :].reshape(-1, SIZE, SIZE, len(CHANNELS))
    )
    if isinstance(outputs, Mapping):
        columns = [
            pa.array(outputs[field.name]).cast(field.type) for field in arrow_type
        ]
        values = pa.StructArray.from_arrays(columns, fields=list(arrow_type))
    else:
        values = pa.FixedSizeListArray.from_arrays(
            outputs.ravel(), outputs[0].size
        ).cast(arrow_type)
    is_missing = contents.is_null().to_numpy(zero_copy_only=False)
    return values.take(pa.array(np.cumsum(~is_missing) - 1, mask=is_missing))


def _cell_means(pictures: np.ndarray, grid: int) -> np.ndarray:
    num_images = len(pictures)
    cell_size = SIZE // grid
    band_sums = pictures.reshape(num_images, grid, cell_size, -1).sum(
        axis=2, dtype=np.uint16
    )
    return (
        band_sums.reshape(num_images, grid, grid, cell_size, -1).sum(axis=3)
        / cell_size**2
    )


def _standardize_cells(pictures: np.ndarray) -> np.ndarray:
    """Standardize the cell means. By linearity, this equals standardizing every pixel first."""
    return standardize(_cell_means(pictures, GRID))


def _dark_pixel_fractions(brightness: np.ndarray) -> np.ndarray:
    """Return the square root of the fraction of pixels below each brightness threshold."""
    thresholds = range(256 // _BRIGHTNESS_BANDS, 256, 256 // _BRIGHTNESS_BANDS)
    counts = [
        (brightness < t).view(np.uint8).sum(axis=1, dtype=np.uint8) for t in thresholds
    ]
    return np.sqrt(np.sum(counts, axis=2).T / brightness[0].size)
