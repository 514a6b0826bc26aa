"""Image decoding, resizing and normalization.

An image is a row with ``height``, ``width`` and ``pixels`` (uint8 in height, width, channel order, or HWC).
Decoded files are RGB. Camera frames also have ``n_channels`` and are greyscale, BGR or BGRA, as in
Spark's ``image`` source. Every operator here accepts both formats and passes other columns through.
"""

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenlens.functions.encoded import TOO_LARGE, decode_image
from eigenlens.operators.batches import BatchFunction, replace_columns, to_arrays

IMAGE_FRAME_COLUMNS = ("height", "width", "n_channels", "pixels")
NETWORK_INPUT_SIZE = (224, 224)
IMAGES_PER_BATCH = 16

# ImageNet channel means. Networks trained on ImageNet expect these to be subtracted from their input.
CHANNEL_MEANS = {"red": 123.68, "green": 116.779, "blue": 103.939}
BGR_MEANS = tuple(CHANNEL_MEANS[channel] for channel in ("blue", "green", "red"))

# Resampling weights are multiples of 2^-22, so their sums are exact and reproducible across machines.
WEIGHT_SCALE = float(1 << 22)

# Output pixels are computed in bands, each reading only the input pixels within its kernel support.
BAND_SIZE = 28

# Rows per horizontal resize strip and approximate values per resampling chunk, sized to fit the CPU cache.
STRIP_ROWS = 100
CACHED_VALUES = 1 << 16


def decode(files: DataFrame, on_error: str = "keep") -> DataFrame:
    """Replace ``content`` with height, width and RGB pixels. Greyscale is expanded to RGB and alpha is dropped.

    ``on_error`` handles anything that is not a complete JPEG or PNG: "keep" retains the row without pixels
    and adds a ``reason`` column, "drop" filters it out, and "fail" fails the job with the file path.
    Valid images are never skipped: one that is too large for memory fails the job in every mode.
    """
    if on_error not in ("keep", "drop", "fail"):
        raise ValueError(f'on_error must be "keep", "drop" or "fail", not {on_error!r}')
    # Use a generator so the decoder runs once per row; in a projection, a later filter would re-evaluate it.
    image = F.inline(F.array(decode_image(files.sparkSession, F.col("content"))))
    decoded_df = files.select("*", image).drop("content")
    reason = F.col("reason")
    image_name = F.col("path") if "path" in files.columns else F.lit("an image")
    decode_error = F.raise_error(
        F.format_string("cannot decode %s: %s", image_name, reason)
    )
    is_fatal = reason.isNotNull() if on_error == "fail" else reason == TOO_LARGE
    checked_df = decoded_df.withColumn(
        "reason", F.when(is_fatal, decode_error).otherwise(reason)
    )
    return (
        checked_df
        if on_error == "keep"
        else checked_df.filter(reason.isNull()).drop("reason")
    )


def filter_valid_frames(frames: DataFrame) -> DataFrame:
    """Keep frames with positive dimensions, a supported channel count and a matching byte length."""
    height = F.col("height")
    width = F.col("width")
    channels = F.col("n_channels")
    has_expected_length = F.try_multiply(
        height.cast("bigint") * width, channels
    ) == F.octet_length("pixels")
    return frames.filter(
        (height > 0) & (width > 0) & channels.isin(1, 3, 4) & has_expected_length
    )


def iter_rgb_images(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield each image in a batch as a (height, width, 3) RGB view of its bytes."""
    channel_slice = (
        slice(2, None, -1) if "n_channels" in batch.column_names else slice(None)
    )
    for height, width, pixels in zip(
        batch["height"].to_pylist(), batch["width"].to_pylist(), batch["pixels"]
    ):
        raw_image = np.frombuffer(pixels.as_buffer(), np.uint8).reshape(
            height, width, -1
        )
        yield np.broadcast_to(raw_image[:, :, channel_slice], (height, width, 3))


def _compute_cubic_weights(source: int, target: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each band's input indices and weights for cubic convolution with a = -0.5 (Keys, 1981).

    The last input of each band is a bias term: a constant 1 with weight 0.5, so truncating the sum rounds it.
    """
    scale = source / target
    filter_scale = max(1.0, scale)
    output_indices = np.arange(math.ceil(target / BAND_SIZE) * BAND_SIZE).clip(
        max=target - 1
    )
    centres = (output_indices.reshape(-1, BAND_SIZE, 1) + 0.5) * scale
    start_indices = np.ceil(centres[:, :1] - 0.5 - 2 * filter_scale).clip(0).astype(int)
    input_indices = start_indices + np.arange(
        math.ceil((BAND_SIZE - 1) * scale + 4 * filter_scale) + 1
    )
    dist = np.where(
        input_indices < source, np.abs(input_indices + 0.5 - centres) / filter_scale, 2
    ).clip(max=2)
    weights = np.where(
        dist < 1, (1.5 * dist - 2.5) * dist**2 + 1, -0.5 * (dist - 1) * (dist - 2) ** 2
    )
    weights /= weights.sum(axis=2, keepdims=True)
    weights = (
        np.trunc(weights * WEIGHT_SCALE + np.copysign(0.5, weights)) / WEIGHT_SCALE
    )
    weights[:, :, -1] = 0.5
    return input_indices[:, 0].clip(max=source - 1), weights


def _resample(
    pixels: np.ndarray, input_indices: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Resample the rows of a pixel matrix band by band, rounding half up and clipping to 0..255."""
    output = np.empty((*weights.shape[:2], pixels.shape[1]), np.int16)
    chunk_size = max(1, CACHED_VALUES // (sum(weights.shape[1:]) * pixels.shape[1]))
    for start in range(0, len(output), chunk_size):
        chunk = pixels[input_indices[start : start + chunk_size]].astype(np.float64)
        chunk[:, -1] = 1
        output[start : start + chunk_size] = weights[start : start + chunk_size] @ chunk
    return output.clip(np.int16(0), np.int16(255), out=output).reshape(
        -1, pixels.shape[1]
    )


def make_resizer(size: tuple[int, int]) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that resizes a three-channel image to ``size`` (height, width).

    It resamples horizontally, then vertically, and returns int16 pixel values.
    """
    height, width = size
    get_weights = lru_cache(maxsize=256)(_compute_cubic_weights)

    def resize_horizontal(strip: np.ndarray) -> np.ndarray:
        columns = strip.transpose(1, 2, 0).reshape(strip.shape[1], -1)
        return (
            _resample(columns, *get_weights(len(columns), width))[:width]
            .reshape(width * 3, -1)
            .T
        )

    def resize_image(image: np.ndarray) -> np.ndarray:
        rows = np.empty((len(image), width * 3), np.int16)
        for top in range(0, len(image), STRIP_ROWS):
            rows[top : top + STRIP_ROWS] = resize_horizontal(
                image[top : top + STRIP_ROWS]
            )
        return _resample(rows, *get_weights(len(rows), height))[:height].reshape(
            height, width, 3
        )

    return resize_image


def subtract_means(bgr: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Subtract the channel means from a BGR image, writing the result to the float32 tensor ``out``."""
    np.subtract(
        bgr.reshape(len(bgr), -1),
        np.tile(BGR_MEANS, bgr.shape[1]),
        out=out.reshape(len(bgr), -1),
    )
    return out


def resize(images: DataFrame, size: tuple[int, int] = NETWORK_INPUT_SIZE) -> DataFrame:
    """Resize images to ``size`` with antialiased bicubic resampling. Output ``pixels`` are RGB."""

    def make_batch_fn() -> BatchFunction:
        resize_image = make_resizer(size)
        return lambda batch: [
            pa.array(
                [
                    resize_image(rgb).astype(np.uint8).tobytes()
                    for rgb in iter_rgb_images(batch)
                ]
            )
        ]

    resized_df = replace_columns(
        images, IMAGE_FRAME_COLUMNS, "pixels binary", make_batch_fn, IMAGES_PER_BATCH
    )
    return resized_df.withColumns({"height": F.lit(size[0]), "width": F.lit(size[1])})


def _convert_to_tensors(
    images: DataFrame, convert: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def convert_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        tensors = [convert(image).ravel() for image in iter_rgb_images(batch)]
        offsets = np.cumsum([0, *map(len, tensors)], dtype=np.int32)
        return [
            pa.ListArray.from_arrays(offsets, np.concatenate(tensors, dtype=np.float32))
        ]

    return replace_columns(
        images, ["n_channels", "pixels"], "tensor array<float>", lambda: convert_batch
    )


def to_tensors(images: DataFrame) -> DataFrame:
    """Replace ``pixels`` with ``tensor``, a flattened HWC float array of RGB values from 0 to 255."""
    return _convert_to_tensors(images, lambda rgb: rgb)


def normalize(images: DataFrame) -> DataFrame:
    """Replace ``pixels`` with ``tensor``, a flattened HWC float array of BGR values minus the channel means."""
    return _convert_to_tensors(
        images,
        lambda rgb: subtract_means(rgb[:, :, ::-1], np.empty(rgb.shape, np.float32)),
    )


def compute_channel_stats(images: DataFrame, group_col: str) -> DataFrame:
    """Compute pixel count, mean, standard deviation, range and offset from the ImageNet mean per group and channel.

    Each image is pre-aggregated to a few exact statistics before the shuffle.
    """

    def summarize_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        image_stats = []
        for image in iter_rgb_images(batch):
            pixels = image.transpose(2, 0, 1).astype(np.int64, order="C").reshape(3, -1)
            count = np.full(3, pixels.shape[1])
            image_stats.append(
                [count, pixels.sum(1), (pixels**2).sum(1), pixels.min(1), pixels.max(1)]
            )
        return [to_arrays(stat) for stat in np.swapaxes(image_stats, 0, 1)]

    stat_cols = ("n", "total", "squares", "low", "high")
    schema = ", ".join(f"{name} array<bigint>" for name in stat_cols)
    channels = [
        F.struct(
            F.lit(channel).alias("channel"),
            F.lit(mean).alias("assumed_mean"),
            *(F.col(name)[index].alias(name) for name in stat_cols),
        )
        for index, (channel, mean) in enumerate(CHANNEL_MEANS.items())
    ]
    n, total, sum_squares = (
        F.sum(F.col(name).cast("decimal(28)")) for name in stat_cols[:3]
    )
    mean_level = total.cast("double") / n
    return (
        replace_columns(images, IMAGE_FRAME_COLUMNS, schema, lambda: summarize_batch)
        .select(group_col, F.inline(F.array(*channels)))
        .groupBy(group_col, "channel", "assumed_mean")
        .agg(
            n.cast("bigint").alias("n_pixels"),
            mean_level.alias("mean_level"),
            (F.sqrt(n * sum_squares - total * total) / n).alias("sd_level"),
            F.min("low").cast("int").alias("min_level"),
            F.max("high").cast("int").alias("max_level"),
        )
        .withColumn("mean_offset", F.col("mean_level") - F.col("assumed_mean"))
        .drop("assumed_mean")
    )
