import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from eigenlens.functions.paths import PARENT_SEGMENT, folder_at_segment
from eigenlens.operators.inventory import build_manifest
from eigenlens.sources.artifacts import read_projection_lines, read_report_lines
from eigenlens.sources.images import scan_images, iter_sized_trees
from eigenlens.sources.tables import read_table, table_path
from tests.pictures import write_tree
from tests.tables import collect_by_key, get_physical_plan, read_rows, collect_rows


def test_scan_uses_root_as_tree_and_first_subdirectory_as_label(spark, tmp_path):
    expected = {
        "a b+c%20/1.jpg": "a b+c%20",
        "pear/deeper/2.jpg": "pear",
        "3.jpg": None,
        "kind=x/4.jpg": "kind=x",
    }
    skipped = [
        "pear/5.JPG",
        "pear/6.jpeg",
        "pear/_7.jpg",
        ".cache/8.jpg",
        "_kind=x/9.jpg",
    ]
    files = {**dict.fromkeys([*expected, *skipped], b"x"), "pear/empty.jpg": b""}
    root = write_tree(tmp_path / ".hidden above" / "photos", files)
    actual = collect_by_key(build_manifest(scan_images(spark, root + "/")), "path")
    assert {path: row["label"] for path, row in actual.items()} == {
        f"file:{root}/{k}": v for k, v in expected.items()
    }
    assert {row["tree"] for row in actual.values()} == {"photos"}
    assert (
        scan_images(spark, root, [".jpg", ".JPG", ".jpeg"]).count() == len(expected) + 2
    )


def test_discovers_sized_trees_under_root(spark, tmp_path):
    paths = [
        "data_100/pear/1.jpg",
        "data_100/2.jpg",
        "data_20/plum/3.jpg",
        "data_3/notes.txt",
    ]
    root = write_tree(tmp_path, dict.fromkeys(paths, b"x"))
    actual = {(row.tree, row.label) for row in scan_images(spark, root).collect()}
    assert actual == {("data_100", "pear"), ("data_100", None), ("data_20", "plum")}
    sizes = [
        (tree, size, images_df.count())
        for tree, size, images_df in iter_sized_trees(spark, root)
    ]
    assert sizes == [("data_3", 3, 0), ("data_20", 20, 1), ("data_100", 100, 2)]


def test_modification_times_are_utc(spark, tmp_path):
    root = write_tree(tmp_path, {"a.jpg": b"x"})
    os.utime(tmp_path / "a.jpg", (0, 1_710_037_815))
    assert scan_images(spark, root).first().modification_time == datetime(
        2024, 3, 10, 2, 30, 15
    )


def test_manifest_prunes_content_column(spark, data_dir, tmp_path):
    for root in (
        table_path(data_dir, "image_files"),
        write_tree(tmp_path, {"a.jpg": b"x"}),
    ):
        assert "content" not in get_physical_plan(
            build_manifest(scan_images(spark, root))
        )


@pytest.mark.parametrize(
    ("segment", "expected"),
    [
        (5, ["pear", "pear", None, "", None]),
        (PARENT_SEGMENT, ["pear", "deep", "t", "", None]),
    ],
)
def test_extracts_folder_at_path_segment(spark, segment, expected):
    paths = [
        "s://b/t/pear/a.jpg",
        "s://b/t/pear/deep/a.jpg",
        "s://b/t/a.jpg",
        "s://b/t//a.jpg",
        "a.jpg",
    ]
    paths_df = spark.createDataFrame([(path,) for path in paths], "path string")
    assert [
        row[0]
        for row in paths_df.select(folder_at_segment(F.col("path"), segment)).collect()
    ] == expected


@pytest.mark.parametrize("read", [read_report_lines, read_projection_lines])
def test_output_directory_and_listing_table_yield_same_lines(
    spark, odd_dir, tmp_path, configure, read
):
    artifacts = {
        row["path"].removeprefix("store://b/"): row["body"]
        for row in read_rows(odd_dir, "run_artifacts")
    }
    files = {
        name: body.encode()
        for name, body in artifacts.items()
        if body and name.isascii()
    }
    root = write_tree(tmp_path / "a b+c", files)
    configure({"spark.sql.files.maxPartitionBytes": "300"})

    def collect_lines(source, prefix):
        lines_df = read(spark, source).drop("modification_time")
        lines_df = lines_df.withColumn(
            "file_path", F.substr("file_path", F.lit(len(prefix) + 1))
        )
        return sorted(
            map(
                str,
                collect_rows(lines_df.filter(F.isnull("reason") | F.isnotnull("line"))),
            )
        )

    assert collect_lines(root, f"file:{root}/") == collect_lines(
        table_path(odd_dir, "run_artifacts"), "store://b/"
    )


def test_large_tables_get_more_partitions_without_changing_session_config(
    spark, data_dir
):
    original_conf = spark.conf.getAll
    maps_df = read_table(spark, data_dir, "feature_maps")
    assert maps_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert (
        maps_df.rdd.getNumPartitions()
        > spark.read.parquet(
            table_path(data_dir, "feature_maps")
        ).rdd.getNumPartitions()
    )
