"""Inventory reports for an image store, built without decoding any images."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eigenlens.functions.encoded import parse_header_shape, detect_file_format
from eigenlens.functions.paths import IMAGE_SUFFIXES, file_name, has_suffix, is_hidden


def build_manifest(images_df: DataFrame) -> DataFrame:
    """Return the name, location, size and modification time of each scanned file, without reading its content."""
    name = file_name(F.col("path")).alias("file_name")
    return images_df.select(
        "path", "tree", "label", name, "length", "modification_time"
    )


def find_skipped_files(
    files_df: DataFrame, suffixes: Sequence[str] = IMAGE_SUFFIXES
) -> DataFrame:
    """Return the files from ``read_all_files`` that a scan skips, the reason, and whether they have an image signature."""
    path = F.col("path_in_store")
    reason = (
        F.when(is_hidden(path), "hidden")
        .when(~has_suffix(path, suffixes), "suffix")
        .when(F.col("length") == 0, "empty")
    )
    looks_like_image = detect_file_format(F.col("content")) != "unknown"
    audit_df = files_df.select(
        "path",
        reason.alias("reason"),
        "length",
        looks_like_image.alias("looks_like_image"),
    )
    return audit_df.filter(F.isnotnull("reason"))


def build_class_inventory(images_df: DataFrame) -> DataFrame:
    """Return the file count, total bytes, share of the tree's files and last modification time per tree and label."""
    class_stats_df = images_df.groupBy("tree", "label").agg(
        F.count("*").alias("n_files"),
        F.sum("length").alias("total_bytes"),
        F.max("modification_time").alias("last_modified"),
    )
    tree_share = F.col("n_files") / F.sum("n_files").over(Window.partitionBy("tree"))
    return class_stats_df.select(
        "tree",
        "label",
        "n_files",
        "total_bytes",
        tree_share.alias("tree_share"),
        "last_modified",
    )


def profile_headers(images_df: DataFrame) -> DataFrame:
    """Parse each file's actual format, dimensions and channel count from its header."""
    content = F.col("content")
    shape = parse_header_shape(images_df.sparkSession, content).alias("shape")
    headers_df = images_df.select(
        "path", detect_file_format(content).alias("file_format"), shape
    )
    return headers_df.select("path", "file_format", "shape.*")
