"""Helpers for generating small synthetic test images."""

import struct
import zlib

import numpy as np

PNG_COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}


def make_noise_image(height, width, channels=3, seed=0):
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), dtype=np.uint8
    )


def make_gradient_image(height, width):
    """Return a smooth RGB gradient that JPEG compresses with little loss."""
    rows, columns = np.indices((height, width))
    return np.stack(
        [40 + 2 * rows, 220 - 2 * columns, 90 + rows + columns], axis=-1
    ).astype(np.uint8)


def encode_png_chunk(chunk_type, data):
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(pixels, palette=None):
    """Encode an 8- or 16-bit (height, width, channels) array as PNG. With ``palette``, pixels are palette indices."""
    height, width, channels = pixels.shape
    colour_type = PNG_COLOUR_TYPES[channels] if palette is None else 3
    scanlines = b"".join(
        b"\0" + row.astype(f">u{pixels.itemsize}").tobytes() for row in pixels
    )
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            encode_png_chunk(
                b"IHDR",
                struct.pack(
                    ">IIBBBBB", width, height, 8 * pixels.itemsize, colour_type, 0, 0, 0
                ),
            ),
            b"" if palette is None else encode_png_chunk(b"PLTE", palette.tobytes()),
            encode_png_chunk(b"IDAT", zlib.compress(scanlines)),
            encode_png_chunk(b"IEND", b""),
        ]
    )


def encode_jpeg(spark, pixels):
    """Encode greyscale or RGB pixels as JPEG using the JDK's ImageIO writer."""
    jvm = spark._jvm
    image = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.ByteArrayInputStream(encode_png(pixels))
    )
    output_stream = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(image, "jpeg", output_stream)
    return bytes(output_stream.toByteArray())


def insert_jpeg_segment(content, marker, payload):
    """Return the JPEG with a metadata segment inserted after the start-of-image marker."""
    return (
        content[:2]
        + struct.pack(">BBH", 0xFF, marker, len(payload) + 2)
        + payload
        + content[2:]
    )


def write_tree(root, files):
    """Write ``files``, a mapping from relative path to bytes, under ``root`` and return ``root`` as a string."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)
