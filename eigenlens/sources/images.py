"""Readers for image stores: either a directory tree or a listing table that holds each file's bytes."""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.functions.paths import (
    IMAGE_SUFFIXES,
    folder_at_segment,
    is_image_name,
    extract_label,
    extract_tree,
)
from eigenlens.sources.folders import list_files, read_folder
from eigenlens.sources.tables import SCHEMAS, is_table, read_parquet, scan_parquet

IMAGE_COLUMNS = ("path", "tree", "label", "modification_time", "length", "content")

# An input tree is named after its nominal image count.
SIZED_TREE_PATTERN = "data_([0-9]{1,9})"


def _tree_relative_path(
    spark: SparkSession, root: str, relative_path: Column
) -> Column:
    """Convert a path relative to ``root`` into one that starts with the tree name."""
    root_name = storage.qualify_path(spark, root).rpartition("/")[2]
    return F.when(
        relative_path.rlike(rf"\A{SIZED_TREE_PATTERN}/"), relative_path
    ).otherwise(F.concat(F.lit(f"{root_name}/"), relative_path))


def resolve_image_label(spark: SparkSession, root: str, path: Column) -> Column:
    """Return the label a scan of ``root`` assigns to ``path``. If ``root`` is a directory, paths outside it fail the job."""
    if is_table(root):
        return extract_label(path)
    prefix = f"{storage.qualify_path(spark, root)}/"
    label = folder_at_segment(
        _tree_relative_path(spark, root, F.substr(path, F.lit(len(prefix) + 1))), 2
    )
    outside_root_error = F.raise_error(
        F.format_string("%s does not lie in %s", path, F.lit(prefix))
    )
    return F.when(~path.startswith(prefix), outside_root_error).otherwise(label)


def read_image_files(
    spark: SparkSession,
    root: str,
    suffixes: Sequence[str] = IMAGE_SUFFIXES,
    with_bytes: bool = True,
) -> DataFrame:
    """Read ``IMAGE_COLUMNS`` for the non-hidden files that end in one of ``suffixes``.

    A root directory either contains ``data_<n>`` trees or is itself a tree; the label is the first directory
    below the tree. In a listing table the tree is the first directory below the bucket. If ``with_bytes``
    is false, ``content`` is omitted and a table is read in large batches.
    """
    columns = [name for name in IMAGE_COLUMNS if with_bytes or name != "content"]
    if is_table(root):
        path = F.col("path")
        files_df = scan_parquet(spark, root, SCHEMAS["image_files"], with_bytes).filter(
            is_image_name(path, suffixes)
        )
        return files_df.withColumns(
            {"tree": extract_tree(path), "label": extract_label(path)}
        ).select(columns)
    relative_path = F.col("relative_path")
    files_df = read_folder(spark, root, "*{%s}" % ",".join(suffixes)).filter(
        is_image_name(relative_path, suffixes)
    )
    tree_path = _tree_relative_path(spark, root, relative_path)
    return files_df.withColumns(
        {
            "tree": folder_at_segment(tree_path, 1),
            "label": folder_at_segment(tree_path, 2),
        }
    ).select(columns)


def scan_images(
    spark: SparkSession,
    root: str,
    suffixes: Sequence[str] = IMAGE_SUFFIXES,
    with_bytes: bool = True,
) -> DataFrame:
    """Return the non-empty files from ``read_image_files``, which are the input to image jobs."""
    return read_image_files(spark, root, suffixes, with_bytes).filter(
        F.col("length") > 0
    )


def read_all_files(spark: SparkSession, root: str) -> DataFrame:
    """Read every file in a store, regardless of name or size. ``path_in_store`` omits any root directory prefix."""
    if is_table(root):
        return read_parquet(spark, root, "image_files").withColumn(
            "path_in_store", F.col("path")
        )
    return list_files(spark, root).withColumnRenamed("relative_path", "path_in_store")


def iter_sized_trees(
    spark: SparkSession, root: str
) -> Iterator[tuple[str, int, DataFrame]]:
    """Yield (name, nominal size, images) for each ``data_<n>`` tree, smallest first, including trees with no images."""
    if not is_table(root):
        matches = (
            re.fullmatch(SIZED_TREE_PATTERN, name)
            for name in storage.list_subfolders(spark, root)
        )
        for size, tree in sorted(
            (int(match[1]), match[0]) for match in matches if match
        ):
            yield tree, size, scan_images(spark, f"{root}/{tree}")
        return
    trees_df = (
        read_parquet(spark, root, "image_files")
        .groupBy(extract_tree(F.col("path")).alias("tree"))
        .agg(F.min("path").alias("first_path"), F.max("path").alias("last_path"))
        .withColumn(
            "size",
            F.regexp_extract("tree", rf"\A{SIZED_TREE_PATTERN}\z", 1).try_cast("int"),
        )
        .dropna(subset="size")
        .orderBy("size", "tree")
    )
    images_df = scan_images(spark, root)
    for row in trees_df.toLocalIterator():
        # The path range lets the scan skip the row groups of other trees.
        in_tree = F.col("path").between(row.first_path, row.last_path) & (
            F.col("tree") == row.tree
        )
        yield row.tree, row.size, images_df.filter(in_tree)
