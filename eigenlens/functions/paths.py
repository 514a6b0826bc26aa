"""Parse image paths like ``scheme://bucket/tree/label/file``. Segments are not trimmed, case-folded or decoded."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

TREE_SEGMENT = 4
LABEL_SEGMENT = 5
PARENT_SEGMENT = -2
IMAGE_SUFFIXES = (".jpg",)
HIDDEN_PREFIXES = ("_", ".")


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def url_to_path(url: Column) -> Column:
    """Decode a percent-encoded URL from file scan metadata into a path."""
    return F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))


def folder_at_segment(path: Column, segment: int) -> Column:
    """Return the directory name at a 1-based "/"-separated segment. Negative indices count from the end.

    Returns null if the segment is the file name or is out of range.
    """
    if segment in (0, -1):
        raise ValueError(f"segment {segment} is never a folder")
    if segment < 0:
        return F.try_element_at(F.split(path, "/"), F.lit(segment))
    prefix = F.substring_index(path, "/", segment)
    return F.when(prefix != path, F.substring_index(prefix, "/", -1))


def extract_tree(path: Column) -> Column:
    """Return the file's top-level input directory, such as ``data_512``."""
    return folder_at_segment(path, TREE_SEGMENT)


def extract_label(path: Column) -> Column:
    """Return the image's class label, or null if the file is directly under its top-level input directory."""
    return folder_at_segment(path, LABEL_SEGMENT)


def strip_bucket_prefix(path: Column) -> Column:
    """Remove the leading ``scheme://bucket/`` from a path."""
    return F.substr(path, F.length(F.substring_index(path, "/", TREE_SEGMENT - 1)) + 2)


def is_hidden(path: Column) -> Column:
    """Check whether the name of the file or any ancestor directory starts with a hidden-file prefix."""
    return reduce(
        or_,
        (
            path.startswith(prefix) | path.contains(f"/{prefix}")
            for prefix in HIDDEN_PREFIXES
        ),
    )


def has_suffix(path: Column, suffixes: Sequence[str] = IMAGE_SUFFIXES) -> Column:
    return reduce(or_, (path.endswith(suffix) for suffix in suffixes))


def is_image_name(path: Column, suffixes: Sequence[str] = IMAGE_SUFFIXES) -> Column:
    """Check whether an image scan includes this path. Matching is case-sensitive."""
    return has_suffix(path, suffixes) & ~is_hidden(path)
