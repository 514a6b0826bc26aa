"""Tests that a store's directory and its listing table yield the same rows. All files are synthetic."""

import os
from datetime import datetime

import pytest

from eigenlens.operators.inventory import find_skipped_files
from eigenlens.operators.timings import build_run_catalog
from eigenlens.plans.analysis import compact_reports
from eigenlens.plans.listing import list_store
from eigenlens.sources.artifacts import read_projection_lines, read_store
from eigenlens.sources.images import read_all_files, scan_images
from tests.pictures import make_noise_image, encode_png, write_tree
from tests.tables import collect_by_key, get_physical_plan

RUN = "16_1_20240701_120000"
FILES = {
    f"report_{RUN}.csv": b";nb_images\r\n",
    f"results_{RUN}/_SUCCESS": b"",
    f"results_{RUN}/part-0.parquet": b"\xff\xfe",
    f"results_{RUN}/.part-0.parquet.crc": b"sum",
    "_old/.deep/report_empty": b"",
    "data_2/a b+c%20:[x]/1.jpg": encode_png(make_noise_image(2, 2)),
    "data_2/ζ/2.jpg": encode_png(make_noise_image(2, 2)),
    "data_2/_3.jpg": encode_png(make_noise_image(2, 2)),
    "data_2/empty.jpg": b"",
}


@pytest.fixture
def root(tmp_path):
    return write_tree(tmp_path / ".above" / "bucket", FILES)


@pytest.fixture(params=["folder", "table"])
def store(request, spark, root, tmp_path):
    if request.param == "table":
        list_store(spark, root, f"{tmp_path}/listing.parquet")
    return root if request.param == "folder" else f"{tmp_path}/listing.parquet"


def test_list_store_includes_all_files_and_reflects_changes_on_rerun(
    spark, root, tmp_path
):
    def refresh_listing():
        rows = collect_by_key(
            list_store(spark, root, f"{tmp_path}/listing.parquet"), "path"
        )
        return {path.removeprefix("store://bucket/"): row for path, row in rows.items()}

    os.utime(f"{root}/data_2/empty.jpg", (0, 1_710_037_815))
    rows = refresh_listing()
    assert {name: row["content"] for name, row in rows.items()} == FILES
    assert rows["data_2/empty.jpg"]["modification_time"] == datetime(
        2024, 3, 10, 2, 30, 15
    )
    assert rows[f"report_{RUN}.csv"]["body"] == ";nb_images\r\n"
    assert rows[f"results_{RUN}/part-0.parquet"]["body"] is None

    changes = {"new": b"1", "data_2/empty.jpg": b"22", f"report_{RUN}.csv": b""}
    write_tree(tmp_path / ".above" / "bucket", changes)
    os.remove(f"{root}/data_2/_3.jpg")
    expected = {
        name: len(content)
        for name, content in (FILES | changes).items()
        if name != "data_2/_3.jpg"
    }
    assert {name: row["length"] for name, row in refresh_listing().items()} == expected


def test_jobs_detect_empty_and_hidden_files(spark, store, tmp_path):
    catalog_df = build_run_catalog(read_store(spark, store))
    assert catalog_df.select(
        "has_report", "n_result_files", "results_state"
    ).collect() == [(True, 1, "complete")]
    assert "content" not in get_physical_plan(catalog_df)

    compacted_df = compact_reports(spark, store, f"{tmp_path}/gathered").select(
        "file_name", "n_bytes"
    )
    assert dict(compacted_df.collect()) == {f"report_{RUN}.csv": 12, "report_empty": 0}

    skipped = {
        row.path.rpartition("/")[2]: row[1:]
        for row in find_skipped_files(read_all_files(spark, store)).collect()
    }
    assert len(skipped) == len(FILES) - 2
    assert (skipped["empty.jpg"], skipped["part-0.parquet"]) == (
        ("empty", 0, False),
        ("suffix", 2, False),
    )
    assert skipped["_3.jpg"][::2] == ("hidden", True)
    assert {
        row.label for row in scan_images(spark, store).select("label").collect()
    } == {"a b+c%20:[x]", "ζ"}


def test_compaction_skips_unchanged_reports_and_updates_emptied_report(
    spark, root, tmp_path
):
    def run_compaction():
        return dict(
            compact_reports(spark, root, f"{tmp_path}/gathered")
            .select("file_name", "body")
            .collect()
        )

    initial_reports = run_compaction()
    initial_files = set(tmp_path.glob("gathered/*/*/part-*"))
    assert (
        run_compaction() == initial_reports
        and set(tmp_path.glob("gathered/*/*/part-*")) == initial_files
    )
    os.truncate(f"{root}/report_{RUN}.csv", 0)
    assert run_compaction() == dict.fromkeys(initial_reports, "")


def test_repeated_csv_headers_are_quarantined_when_reading_directory(spark, tmp_path):
    root = write_tree(
        tmp_path, {"pca_1.csv": b";F1;F2;Path\n0;1;2;a\n;F1;F2;Path\n;F1;F2;Path\n"}
    )
    lines = read_projection_lines(spark, root).select("reason", "line").collect()
    assert sorted(lines, key=str) == [("bad_index", ";F1;F2;Path")] * 2 + [(None, None)]
