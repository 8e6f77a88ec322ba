"""Test images with known pixels, plus independent reference decoding and resizing."""

import struct
import zlib

import numpy as np

_COLOR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}


def encode_png(
    pixels: np.ndarray,
    palette: np.ndarray | None = None,
    bits: int = 8,
    declared: tuple = (),
) -> bytes:
    """Encode a (height, width, channels) array with one to four channels as a PNG.

    If given, `declared` overrides the (width, height) written to the header.
    """

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        checksum = struct.pack(">I", zlib.crc32(chunk_type + data))
        return struct.pack(">I", len(data)) + chunk_type + data + checksum

    height, width, channels = pixels.shape
    color_type = _COLOR_TYPES[channels] if palette is None else 3
    size = declared or (width, height)
    scanlines = b"".join(
        b"\0" + row.astype(f">u{bits // 8}").tobytes() for row in pixels
    )
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            encode_chunk(
                b"IHDR", struct.pack(">IIBBBBB", *size, bits, color_type, 0, 0, 0)
            ),
            (
                b""
                if palette is None
                else encode_chunk(b"PLTE", palette.astype(np.uint8).tobytes())
            ),
            encode_chunk(b"IDAT", zlib.compress(scanlines)),
            encode_chunk(b"IEND", b""),
        ]
    )


def convert_image(spark, content: bytes, image_format: str) -> bytes:
    """Convert an image to another format using the JVM's ImageIO encoders."""
    io = spark._jvm.java.io
    image_io = spark._jvm.javax.imageio.ImageIO
    output = io.ByteArrayOutputStream()
    assert image_io.write(
        image_io.read(io.ByteArrayInputStream(content)), image_format, output
    )
    return bytes(output.toByteArray())


def random_pixels(height: int, width: int, channels: int) -> np.ndarray:
    rng = np.random.default_rng([height, width, channels])
    return rng.integers(0, 256, (height, width, channels), dtype=np.uint8)


def reference_resize(pixels: np.ndarray) -> np.ndarray:
    height, width, channels = pixels.shape
    crop_size = min(height, width)
    rows = [
        (height - crop_size) // 2 + (2 * y + 1) * crop_size // 448 for y in range(224)
    ]
    columns = [
        (width - crop_size) // 2 + (2 * x + 1) * crop_size // 448 for x in range(224)
    ]
    return pixels[np.ix_(rows, columns, [0, 1, 2] if channels > 2 else [0, 0, 0])]


def decode_png(content: bytes) -> np.ndarray | None:
    """Decode an 8-bit PNG with a single IDAT chunk byte by byte, or return None if unreadable."""
    try:
        width, height, _, color_type = struct.unpack(">IIBB", content[16:26])
        scanlines = np.frombuffer(
            zlib.decompress(content.partition(b"IDAT")[2]), np.uint8
        )
    except (struct.error, zlib.error):
        return None
    bytes_per_pixel = {code: channels for channels, code in _COLOR_TYPES.items()}[
        color_type
    ]
    rows = [[0] * (bytes_per_pixel + width * bytes_per_pixel)]
    for filter_type, *scanline in scanlines.reshape(height, -1).tolist():
        previous_row = rows[-1]
        row = [0] * bytes_per_pixel
        for i, byte in enumerate(scanline):
            left, up, upper_left = (
                row[i],
                previous_row[i + bytes_per_pixel],
                previous_row[i],
            )
            paeth = min(
                (left, up, upper_left),
                key=lambda neighbor: abs(left + up - upper_left - neighbor),
            )
            row.append(
                (byte + (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
            )
        rows.append(row)
    return np.array(rows, np.uint8)[1:, bytes_per_pixel:].reshape(
        height, width, bytes_per_pixel
    )
