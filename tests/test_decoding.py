"""Tests for image decoding and header parsing. All corrupted files are synthetic."""

import struct
import zlib

import numpy as np
import pytest
from pyspark.errors import PySparkException

from eigenlens.operators.inventory import profile_headers
from eigenlens.operators.pixels import decode
from tests.pictures import (
    make_gradient_image,
    encode_jpeg,
    make_noise_image,
    encode_png,
    encode_png_chunk,
    insert_jpeg_segment,
)
from tests.tables import collect_by_key, get_physical_plan


def _create_files_df(spark, contents):
    return spark.createDataFrame(list(contents.items()), "path string, content binary")


def _extract_pixels(row):
    return np.frombuffer(row["pixels"], np.uint8).reshape(
        row["height"], row["width"], 3
    )


def test_png_decoding_is_exact_for_all_pixel_formats(spark):
    grey, grey_alpha, rgb, rgba = (
        make_noise_image(3, 5, channels) for channels in (1, 2, 3, 4)
    )
    palette = make_noise_image(1, 256)[0]
    cases = {
        "grey": (encode_png(grey), grey[:, :, [0, 0, 0]]),
        "grey with alpha": (encode_png(grey_alpha), grey_alpha[:, :, [0, 0, 0]]),
        "rgb": (encode_png(rgb), rgb),
        "rgba": (encode_png(rgba), rgba[:, :, :3]),
        "palette": (encode_png(grey, palette), palette[grey[:, :, 0]]),
        "16 bits": (encode_png(rgb.astype(np.uint16) * 257), rgb),
        "one pixel": (encode_png(rgb[:1, :1]), rgb[:1, :1]),
        "trailing bytes": (encode_png(rgb) + b"more", rgb),
    }
    decoded = collect_by_key(
        decode(
            _create_files_df(spark, {name: case[0] for name, case in cases.items()})
        ),
        "path",
    )
    for name, (_, expected) in cases.items():
        np.testing.assert_array_equal(_extract_pixels(decoded[name]), expected, name)


def test_jpeg_decodes_within_tolerance_ignoring_metadata_and_trailing_bytes(spark):
    colour = make_gradient_image(37, 50)
    content = encode_jpeg(spark, colour)
    contents = {
        "plain": content,
        "thumbnail": insert_jpeg_segment(
            content, 0xE1, b"Exif\0\0" + encode_jpeg(spark, make_noise_image(4, 4))
        ),
        "colour profile": insert_jpeg_segment(
            content, 0xE2, b"ICC_PROFILE\0\1\1" + bytes(200)
        ),
        "trailing bytes": content + bytes(9),
        "grey": encode_jpeg(spark, colour[:, :, :1]),
    }
    decoded = {
        name: _extract_pixels(row)
        for name, row in collect_by_key(
            decode(_create_files_df(spark, contents)), "path"
        ).items()
    }
    assert np.abs(decoded.pop("grey").astype(int) - colour[:, :, :1]).max() <= 2
    assert np.abs(decoded["plain"].astype(int) - colour).mean() < 2
    assert all(np.array_equal(image, decoded["plain"]) for image in decoded.values())


def test_decode_reports_error_reason_for_invalid_files(spark):
    valid_jpeg = encode_jpeg(spark, make_noise_image(32, 32))
    valid_png = encode_png(make_noise_image(8, 8))
    forged_header = encode_png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", 60_000, 60_000, 8, 2, 0, 0, 0)
    )
    cases = [
        (None, "empty"),
        (b"", "empty"),
        (b"GIF89a", "unknown_format"),
        (valid_jpeg[:3], "truncated"),
        (valid_jpeg[:-2], "truncated"),
        (insert_jpeg_segment(valid_jpeg, 0xE1, valid_jpeg)[:-100], "truncated"),
        (insert_jpeg_segment(valid_jpeg[:2], 0xE1, valid_jpeg), "truncated"),
        (b"\xff\xd8\xff\xd9", "corrupt"),
        (valid_png[:-1], "truncated"),
        (valid_png[:41] + bytes(20) + valid_png[61:], "corrupt"),
        (valid_png[:8] + forged_header + valid_png[33:], "forged_size"),
    ]
    files_df = _create_files_df(
        spark, {str(index): content for index, (content, _) in enumerate(cases)}
    )
    decoded = collect_by_key(decode(files_df), "path")
    assert [decoded[str(index)]["reason"] for index in range(len(cases))] == [
        reason for _, reason in cases
    ]
    assert decode(files_df, on_error="drop").count() == 0


def _make_black_png(size):
    header = encode_png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", size, size, 1, 0, 0, 0, 0)
    )
    data_chunk = encode_png_chunk(
        b"IDAT", zlib.compress(bytes(size * (1 + size // 8)), 1)
    )
    return b"\x89PNG\r\n\x1a\n" + header + data_chunk + encode_png_chunk(b"IEND", b"")


def test_large_valid_image_decodes_or_raises_instead_of_being_dropped(spark):
    decoded_df = decode(_create_files_df(spark, {"large": _make_black_png(16_400)}))
    assert decoded_df.select("height", "width", "reason").collect() == [
        (16_400, 16_400, None)
    ]
    with pytest.raises(PySparkException, match="cannot decode vast: too_large"):
        decode(
            _create_files_df(spark, {"vast": _make_black_png(27_200)}), on_error="drop"
        ).count()


def test_profile_headers_returns_main_image_format_and_shape(spark):
    colour = encode_jpeg(spark, make_noise_image(20, 30))
    grey = encode_jpeg(spark, make_noise_image(7, 9, 1))
    sof_offset = colour.index(b"\xff\xc0")
    unknown_shape = (None, None, None)
    cases = {
        "colour": (colour, "jpeg", (30, 20, 3)),
        "grey": (grey, "jpeg", (9, 7, 1)),
        "thumbnail": (insert_jpeg_segment(colour, 0xE1, grey), "jpeg", (30, 20, 3)),
        "fill bytes": (
            colour[:sof_offset] + b"\xff\xff" + colour[sof_offset:],
            "jpeg",
            (30, 20, 3),
        ),
        "cut in the data": (colour[:-40], "jpeg", (30, 20, 3)),
        "cut in the header": (colour[: sof_offset + 8], "jpeg", unknown_shape),
        "only a thumbnail": (
            insert_jpeg_segment(colour[:2], 0xE1, grey),
            "jpeg",
            unknown_shape,
        ),
        "rgba": (encode_png(make_noise_image(2, 3, 4)), "png", (3, 2, 4)),
        "grey with alpha": (
            encode_png(make_noise_image(2, 3, 2))[:40],
            "png",
            (3, 2, 2),
        ),
        "palette": (
            encode_png(make_noise_image(2, 3, 1), make_noise_image(1, 256)[0]),
            "png",
            (3, 2, 1),
        ),
        "cut png": (encode_png(make_noise_image(2, 3))[:20], "png", unknown_shape),
        "junk": (b"\xff\xd8", "unknown", unknown_shape),
    }
    profiles_df = profile_headers(
        _create_files_df(spark, {name: case[0] for name, case in cases.items()})
    )
    assert "Python" not in get_physical_plan(profiles_df)
    profiles = collect_by_key(profiles_df, "path")
    for name, (_, file_format, shape) in cases.items():
        assert tuple(profiles[name].values()) == (name, file_format, *shape)
