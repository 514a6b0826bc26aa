"""Column expressions for JPEG and PNG bytes: format detection, header parsing and decoding."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eigenlens.functions.jvm import call_java_udf

JPEG_SIGNATURE = b"\xff\xd8\xff"
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

DECODED_SCHEMA = "height int, width int, pixels binary, reason string"

# Failure reason for a valid image whose pixels exceed the maximum array size or executor memory.
TOO_LARGE = "too_large"


def detect_file_format(content: Column) -> Column:
    """Return "jpeg", "png" or "unknown" based on the magic bytes, regardless of the file name."""
    return (
        F.when(
            F.substring(content, 1, len(JPEG_SIGNATURE)) == F.lit(JPEG_SIGNATURE),
            "jpeg",
        )
        .when(
            F.substring(content, 1, len(PNG_SIGNATURE)) == F.lit(PNG_SIGNATURE), "png"
        )
        .otherwise("unknown")
    )


def parse_header_shape(spark: SparkSession, content: Column) -> Column:
    """Parse the primary image's header into a (width, height, n_channels) struct, or null if missing or truncated."""
    return call_java_udf(
        spark,
        "ImageHeader",
        "width int, height int, n_channels int",
        content,
        detect_file_format(content),
    )


def decode_image(spark: SparkSession, content: Column) -> Column:
    """Decode an image into a ``DECODED_SCHEMA`` struct holding row-major RGB bytes or a failure reason.

    Spark's ``image`` source uses the same codecs, but only reads from files and accepts truncated images.
    """
    return call_java_udf(
        spark, "ImageDecoder", DECODED_SCHEMA, content, detect_file_format(content)
    )
