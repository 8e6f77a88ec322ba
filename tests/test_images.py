import hashlib
import json
import struct
import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimflow import tables
from claimflow.operators import images
from claimflow.operators.saved_network import build_predictor_factory
from claimflow.plans.photos import prediction, preparation
from claimflow.sources.inputs import Inputs
from tests.comparison import assert_rows_equal, to_tuples
from tests.landing import delete_last_commits, read_input
from tests.pictures import (
    convert_image,
    random_pixels,
    encode_png,
    decode_png,
    reference_resize,
)

# Covers grayscale, grayscale with alpha, RGB and RGBA; wide, tall, tiny and above the target size.
VALID_IMAGES = {
    "/t/1-ok.png": random_pixels(4, 7, 1),
    "/t/2-minor.png": random_pixels(31, 24, 2),
    "/t/3-major.png": random_pixels(230, 301, 3),
    "/t/4-ok.png": random_pixels(1, 1, 4),
}
# Synthetic corrupt files.
CORRUPT_IMAGES = {
    "/t/5-ok.png": encode_png(random_pixels(30, 30, 3))[:900],
    "/t/6-ok.png": b"upload failed",
}


def files(contents: dict[str, bytes]) -> list[dict]:
    return [{"path": path, "content": content} for path, content in contents.items()]


def parse_label(path: str) -> str:
    return path.removesuffix(".png").partition("-")[2]


def test_incremental_resize_is_idempotent_and_counts_corrupt_images(
    spark, landing, output_dir, warehouse
):
    landing.deliver(
        "training_images",
        files({path: encode_png(p) for path, p in VALID_IMAGES.items()}),
    )
    preparation.resize_training_images(spark, landing.folder, output_dir)
    initial_files = set(warehouse.read(tables.RESIZED_TRAINING_IMAGES).inputFiles())
    delete_last_commits(output_dir)
    landing.deliver("training_images", files(CORRUPT_IMAGES))

    expected = [(path, parse_label(path), None, None, None) for path in CORRUPT_IMAGES]
    for path, pixels in VALID_IMAGES.items():
        digest = hashlib.sha256(reference_resize(pixels).tobytes()).hexdigest()
        expected.append(
            (path, parse_label(path), pixels.shape[1], pixels.shape[0], digest)
        )
    assert_rows_equal(
        preparation.resize_training_images(spark, landing.folder, output_dir), expected
    )

    stored_df = warehouse.read(tables.RESIZED_TRAINING_IMAGES)
    assert initial_files < set(stored_df.inputFiles())
    annotation = json.loads(
        stored_df.schema["content"].metadata["spark.contentAnnotation"]
    )
    assert annotation == {"mimeType": "image/x-portable-pixmap"}
    assert_rows_equal(
        warehouse.read(tables.EXPECTATION_COUNTS).select("passed", "failed"),
        [(4, 0), (0, 2)],
    )


def test_row_group_size_is_capped_to_bound_reader_memory(
    spark, landing, output_dir, warehouse
):
    content = encode_png(random_pixels(1, 1, 3))
    landing.deliver(
        "training_images", files({f"/{i}.png": content for i in range(600)})
    )
    preparation.resize_training_images(spark, landing.folder, output_dir)
    paths = warehouse.read(tables.RESIZED_TRAINING_IMAGES).inputFiles()
    footers = list(map(pq.read_metadata, paths))
    row_group_sizes = [
        footer.row_group(i).num_rows
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert max(row_group_sizes) == 128 < max(footer.num_rows for footer in footers)


def test_large_and_16_bit_images_are_resized_exactly(spark, landing):
    large = np.add.outer(
        random_pixels(12288, 1, 1).ravel(), np.arange(16384).astype(np.uint8)
    )[..., None]
    grayscale = random_pixels(9, 7, 1)
    rgba = random_pixels(7, 9, 4)
    expected = {
        "/huge": large,
        "/grey": grayscale,
        "/colour": rgba,
        "/mid": np.full_like(grayscale, 128),
    }
    contents = {
        "/huge": encode_png(large),
        "/grey": encode_png(grayscale.astype(int) * 257, bits=16),
        "/colour": encode_png(rgba.astype(int) * 257, bits=16),
        "/mid": encode_png(np.full((3, 3, 1), 0x8000), bits=16),
    }
    landing.deliver("training_images", files(contents))
    assert_rows_equal(
        preparation.resize_training_images(spark, landing.folder).select(
            "path", "pixels_sha256"
        ),
        [
            (path, hashlib.sha256(reference_resize(p)).hexdigest())
            for path, p in expected.items()
        ],
    )


def test_sample_images_match_reference_decoder(spark, sample):
    def compute_digest(content: bytes) -> str | None:
        pixels = decode_png(content)
        return (
            None
            if pixels is None
            else hashlib.sha256(reference_resize(pixels)).hexdigest()
        )

    photos = read_input(sample, "training_images")
    assert_rows_equal(
        preparation.resize_training_images(spark, sample).select(
            "path", "pixels_sha256"
        ),
        [(photo["path"], compute_digest(photo["content"])) for photo in photos],
    )


def test_normalize_pixels_returns_standardized_mean_per_grid_cell(spark, landing):
    landing.deliver(
        "training_images",
        files({path: encode_png(p) for path, p in VALID_IMAGES.items()}),
    )
    landing.deliver("training_images", files(CORRUPT_IMAGES))
    expected = []
    for path, pixels in VALID_IMAGES.items():
        normalized = (reference_resize(pixels) / 255 - (0.485, 0.456, 0.406)) / (
            0.229,
            0.224,
            0.225,
        )
        for row, column, channel in np.ndindex(4, 4, 3):
            cell = normalized[
                56 * row : 56 * row + 56, 56 * column : 56 * column + 56, channel
            ]
            expected.append(
                (path, images.CHANNELS[channel], row, column, float(cell.mean()))
            )
    assert_rows_equal(preparation.normalize_pixels(spark, landing.folder), expected)


def test_claim_image_format_is_detected_from_content(spark, landing):
    pixels = (random_pixels(48, 64, 3) // 8 + np.array([200, 100, 20])).astype(np.uint8)
    palette = random_pixels(256, 1, 3)[:, 0]
    indexes = random_pixels(9, 5, 1)
    jpeg = convert_image(spark, encode_png(pixels), "jpeg")
    readable = {
        "/png.jpg": encode_png(pixels),
        "/jpeg.png": jpeg,
        "/palette": encode_png(indexes, palette),
    }
    size_offset = jpeg.index(b"\xff\xc0") + 5
    # Synthetic files with truncated data, forged dimensions or unsupported formats.
    unreadable = {
        "/forged.png": encode_png(pixels, declared=(500_000_000, 500_000_000)),
        "/forged.jpg": jpeg[:size_offset]
        + struct.pack(">HH", 65_000, 65_000)
        + jpeg[size_offset + 4 :],
        "/below-the-square.jpg": convert_image(
            spark, encode_png(random_pixels(400, 16, 3)), "jpeg"
        )[:-200],
        "/in-header.jpg": jpeg[:100],
        "/in-pixels.jpg": jpeg[:-200],
        "/bitmap.jpg": convert_image(spark, encode_png(pixels), "bmp"),
        "/text.jpg": b"x",
    }
    landing.deliver("claim_images", files(readable | unreadable))
    actual = {
        row[0]: row[1:]
        for row in to_tuples(preparation.resize_claim_images(spark, landing.folder))
    }

    means = reference_resize(pixels).mean(axis=(0, 1))
    assert actual.pop("/png.jpg") == pytest.approx(("png", 64, 48, *means))
    assert actual.pop("/jpeg.png") == pytest.approx(("jpeg", 64, 48, *means), abs=0.9)
    palette_means = reference_resize(palette[indexes[..., 0]]).mean(axis=(0, 1))
    assert actual.pop("/palette") == pytest.approx(("png", 5, 9, *palette_means))
    assert actual == dict.fromkeys(unreadable, (None,) * 6)


def reference_probabilities(pixels: np.ndarray, layers: list[dict]) -> np.ndarray:
    activations = (reference_resize(pixels) / 255 - (0.485, 0.456, 0.406)) / (
        0.229,
        0.224,
        0.225,
    )
    for layer in layers[:-1]:
        kernel_size = layer["kernel"]
        weights = np.reshape(
            layer["weights"], (layer["out_channels"], kernel_size, kernel_size, -1)
        )
        starts = range(0, len(activations) - kernel_size + 1, layer["stride"])
        convolved = [
            [
                (weights * activations[y : y + kernel_size, x : x + kernel_size]).sum(
                    axis=(1, 2, 3)
                )
                for x in starts
            ]
            for y in starts
        ]
        activations = np.maximum(np.array(convolved) + layer["biases"], 0)
    output_layer = layers[-1]
    weights = np.reshape(output_layer["weights"], (output_layer["out_channels"], -1))
    exp_logits = np.exp(
        weights @ activations.mean(axis=(0, 1)) + output_layer["biases"]
    )
    return exp_logits / exp_logits.sum()


def test_saved_network_predictions_match_reference(
    spark, sample, landing, output_dir, warehouse
):
    layers = sorted(
        read_input(sample, "image_network"), key=lambda layer: layer["layer_no"]
    )
    pixels_by_path = {
        f"/{i}.jpg": pixels for i, pixels in enumerate(VALID_IMAGES.values())
    }
    landing.deliver("image_network", layers[::-1])
    landing.deliver(
        "claim_images",
        files({path: encode_png(p) for path, p in pixels_by_path.items()}),
    )
    landing.deliver("claim_images", files(CORRUPT_IMAGES))
    metadata_rows = [
        {"image_name": "0.jpg", "claim_no": claim} for claim in ("A", "A", "B", None)
    ]
    landing.deliver("claim_images_metadata", metadata_rows)

    expected = [(path, None, None, 0) for path in CORRUPT_IMAGES]
    for path, pixels in pixels_by_path.items():
        probabilities = reference_probabilities(pixels, layers)
        label = layers[-1]["labels"][probabilities.argmax()]
        expected.append(
            (path, label, float(probabilities.max()), 2 if path == "/0.jpg" else 0)
        )
    assert_rows_equal(
        prediction.score_photos_with_network(spark, landing.folder, output_dir),
        expected,
    )
    stored_df = warehouse.read(tables.PREDICTED_PHOTOS).filter("claim_no = 'B'")
    assert_rows_equal(
        stored_df.select("image_path", "damage_prediction.*"), [expected[2][:3]]
    )


@pytest.mark.parametrize(("kernel", "stride"), [(7, 7), (6, 5), (3, 8)])
def test_inference_avoids_casting_entire_batch_to_float(spark, landing, kernel, stride):
    rng = np.random.default_rng(0)

    def make_layer(
        layer_no: int,
        kernel_size: int,
        layer_stride: int,
        in_channels: int,
        out_channels: int,
        labels: str,
    ) -> dict:
        return {
            "layer_no": layer_no,
            "kernel": kernel_size,
            "stride": layer_stride,
            "in_channels": in_channels,
            "out_channels": out_channels,
            "weights": rng.normal(
                0, 0.2, out_channels * kernel_size * kernel_size * in_channels
            ).tolist(),
            "biases": rng.normal(0, 0.2, out_channels).tolist(),
            "labels": list(labels),
        }

    layers = [make_layer(1, kernel, stride, 3, 4, ""), make_layer(2, 1, 1, 4, 3, "abc")]
    landing.deliver("image_network", layers)
    network_df = Inputs(spark, landing.folder, ["image_network"])["image_network"]
    predict = build_predictor_factory(network_df)()
    batch = np.stack(
        [reference_resize(random_pixels(20 * scale, 250, 3)) for scale in range(1, 17)]
    )

    tracemalloc.start()
    actual = predict(batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak_bytes < 4 * batch.nbytes
    probabilities = np.array(
        [reference_probabilities(pixels, layers) for pixels in batch]
    )
    assert list(actual["label"]) == [
        "abc"[class_index] for class_index in probabilities.argmax(axis=1)
    ]
    assert actual["score"] == pytest.approx(probabilities.max(axis=1), rel=1e-12)
    assert predict(batch[5:6])["score"][0] == actual["score"][5]


def test_scoring_accepts_custom_predictor(spark, landing):
    def predict(batch: np.ndarray) -> dict:
        brightness = batch.mean(axis=(1, 2, 3)) / 255
        return {
            "label": np.where(brightness < 0.5, "dark", "light"),
            "score": brightness,
        }

    contents = {
        f"/{level}.jpg": encode_png(np.full((2, 3, 1), level)) for level in (51, 204)
    }
    landing.deliver("claim_images", files({"/none.jpg": b"x", **contents}))
    landing.deliver("claim_images_metadata", [])
    assert_rows_equal(
        prediction.score_photos_with_network(
            spark, landing.folder, make_predictor=lambda: predict
        ),
        [
            ("/none.jpg", None, None, 0),
            ("/51.jpg", "dark", 0.2, 0),
            ("/204.jpg", "light", 0.8, 0),
        ],
    )
