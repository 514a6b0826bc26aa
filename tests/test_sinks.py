"""Tests for sink idempotency and failure recovery. Stale files and failures are simulated."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from eigenlens.operators.planes import View
from eigenlens.plans import analysis, exports
from eigenlens.sinks import files
from eigenlens.sinks.merged import BucketedTable, aggregate_by
from eigenlens.sources.tables import table_path
from tests.pictures import write_tree
from tests.tables import collect_by_key, write_rows

NOON = datetime(2024, 7, 1, 12)


def _merge_totals(stored, changes):
    return aggregate_by(["key"], total=F.sum("total"))(stored, changes)


def _table(spark, path, buckets=4):
    return BucketedTable(
        spark, str(path), "key bigint, total bigint", F.col("key"), buckets
    )


def _create_unit_totals_df(spark, start, end):
    return spark.range(start, end).select(
        F.col("id").alias("key"), F.lit(1).alias("total")
    )


def test_merge_rewrites_only_affected_buckets(spark, tmp_path):
    table = _table(spark, tmp_path)
    assert table.read().isEmpty()
    table.merge(_create_unit_totals_df(spark, 0, 40), _merge_totals)
    initial_files = set(tmp_path.glob("rows/*/part-*"))
    _table(spark, tmp_path, buckets=7).merge(
        _create_unit_totals_df(spark, 5, 6), _merge_totals
    )
    assert (
        len(initial_files) == 4
        and len(initial_files - set(tmp_path.glob("rows/*/part-*"))) == 1
    )
    assert sorted(table.read().collect()) == [
        (key, 1 + (key == 5)) for key in range(40)
    ]


def test_versioned_merge_is_idempotent_and_rejects_version_gaps(spark, tmp_path):
    table = _table(spark, tmp_path)
    table.merge(_create_unit_totals_df(spark, 0, 0), _merge_totals, 0)
    for version in (1, 1, 2, 1, 2):
        table.merge(_create_unit_totals_df(spark, 0, 1), _merge_totals, version)
    table.merge(_create_unit_totals_df(spark, 0, 0), _merge_totals, 3)
    assert table.read().collect() == [(0, 2)]
    with pytest.raises(ValueError, match="has not had merge 4"):
        table.merge(_create_unit_totals_df(spark, 0, 1), _merge_totals, 5)


def test_merge_recovers_from_interrupted_publish(spark, tmp_path, monkeypatch):
    def delete_bucket_and_interrupt(_):
        shutil.rmtree(tmp_path / "rows" / "bucket=1")
        raise KeyboardInterrupt

    table = _table(spark, tmp_path)
    table.merge(_create_unit_totals_df(spark, 0, 40), _merge_totals, 0)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BucketedTable, "_publish", delete_bucket_and_interrupt)
        table.merge(_create_unit_totals_df(spark, 0, 40), _merge_totals, 1)
    table.merge(_create_unit_totals_df(spark, 0, 40), _merge_totals, 1)
    assert sorted(table.read().collect()) == [(key, 2) for key in range(40)]


def test_compaction_upserts_reports_on_rerun(spark, tmp_path):
    def run_compaction(bodies):
        store = write_rows(
            tmp_path,
            "run_artifacts",
            [(f"s://b/{name}", NOON, body) for name, body in bodies.items()],
        )
        compacted_df = analysis.compact_reports(spark, store, f"{tmp_path}/gathered")
        return {
            name: row["body"]
            for name, row in collect_by_key(compacted_df, "file_name").items()
        }

    run_compaction({"report_a": "old", "report_b": "kept\r\n", "other": "x"})
    for _ in range(2):
        reports = run_compaction({"report_a": "new", "deep/report_c": None})
        assert reports == {"report_a": "new", "report_b": "kept\r\n", "report_c": None}
    assert len(list(tmp_path.glob("gathered/rows/*/part-*"))) == 1


def test_report_append_preserves_existing_runs_without_duplicates(spark, tmp_path):
    def export_reports(run_ids):
        source = write_rows(
            tmp_path,
            "run_reports",
            [(run_id, 16, 1, 0.1 + 0.2, NOON) for run_id in run_ids],
        )
        return collect_by_key(
            exports.export_reports_csv(spark, source, f"{tmp_path}/reports"), "run_id"
        )

    assert set(export_reports([1, 2, 2])) == {1, 2}
    assert set(export_reports([2, 3])) == {1, 2, 3}
    assert {row["elapsed"] for row in export_reports([2, 3]).values()} == {0.1 + 0.2}


def test_append_ignores_committed_task_output_from_killed_job(spark, tmp_path):
    output_dir = write_tree(
        tmp_path,
        {"_temporary/0/task_202401010000_0001_m_000000/part-killed.csv": b"id\n1\n"},
    )
    assert sorted(
        row.id
        for row in files.append_new_csv(spark.range(3), output_dir, "id").collect()
    ) == [0, 1, 2]


def test_parquet_export_overwrites_entire_target_directory(
    spark, odd_dir, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    target = write_tree(
        tmp_path,
        {
            "part-0.parquet": b"half",
            "_temporary/0/part-1.parquet": b"half",
            "old/notes": b"",
        },
    )
    source = table_path(odd_dir, "projected_points")
    counts = [
        exports.export_points_parquet(spark, source, target).count() for _ in range(2)
    ]
    assert (
        counts[0]
        == counts[1]
        == files.read_projection_parquet(spark, target).count()
        > 0
    )
    assert not {"part-0.parquet", "_temporary", "old"} & {
        entry.name for entry in tmp_path.iterdir()
    }


def test_csv_round_trip_preserves_numbers_and_paths(spark, tmp_path):
    paths = [
        "a;b",
        ' "quoted" ',
        '"',
        "back\\slash\\",
        "#hash",
        "two\nlines",
        "cr\r\nlf",
        "null",
        "ζ\U0001f350",
        None,
    ]
    numbers = [5e-324, 1.7976931348623157e308, 0.1 + 0.2, -1e-7, 2.0**63]
    rows = [
        (row_no, [numbers[row_no % 5], -numbers[row_no % 3], 1 / 3], path)
        for row_no, path in enumerate(paths)
    ]
    df = spark.createDataFrame(rows, "row_no bigint, scores array<double>, path string")
    for export_df in (df.limit(2), df):
        files.write_projection_csv(export_df, str(tmp_path), 3)
    assert (
        sorted(map(tuple, files.read_projection_csv(spark, str(tmp_path), 3).collect()))
        == rows
    )


def test_invalid_lines_are_quarantined_with_file_path_and_reason(
    spark, odd_dir, tmp_path
):
    store = table_path(odd_dir, "run_artifacts")

    def read_quarantine_reasons(subdir):
        quarantine_df = spark.read.parquet(
            f"{tmp_path}/{subdir}/lines/outcome=quarantined"
        )
        assert quarantine_df.filter("file_path IS NULL").isEmpty()
        return {row.reason for row in quarantine_df.collect()}

    analysis.report_scalability(spark, store, f"{tmp_path}/timings")
    assert read_quarantine_reasons("timings") == {
        "bad_nb_images",
        "bad_nb_slaves",
        "bad_elapsed",
    }
    assert {entry.name for entry in tmp_path.glob("timings/series/s*")} == {
        "series=by_images",
        "series=by_workers",
    }
    analysis.build_plane_tables(spark, store, f"{tmp_path}/planes")
    assert read_quarantine_reasons("planes") == {
        "unknown_layout",
        "cell_count",
        "bad_index",
        "bad_score",
    }


def test_builds_multiple_planes_from_exported_projection(spark, tmp_path):
    rows = [
        (0, [1.0, 2.0, 3.0], "/photos/pear/a.jpg"),
        (1, [4.0, 5.0, 6.0], "/photos/a;b/b.jpg"),
    ]
    df = spark.createDataFrame(rows, "row_no bigint, scores array<double>, path string")
    files.write_projection_csv(df, f"{tmp_path}/store/pca_run.csv", 3)
    axis_pairs = [(0, 1), (2, 0), (2, 3)]
    viewports = {(2, 0): View(y_limits=(0, 1))}
    points_df = analysis.build_plane_tables(
        spark,
        f"{tmp_path}/store",
        f"{tmp_path}/out",
        axis_pairs,
        viewports,
        3,
        label_segment=-2,
    )
    assert sorted(
        points_df.select("plane", "x", "y", "label", "legend_no", "visible").collect()
    ) == [
        ("F1_F2", 1.0, 2.0, "pear", 2, True),
        ("F1_F2", 4.0, 5.0, "a;b", 1, True),
        ("F3_F1", 3.0, 1.0, "pear", 2, True),
        ("F3_F1", 6.0, 4.0, "a;b", 1, False),
    ]
    legends = spark.read.parquet(f"{tmp_path}/out/legends").collect()
    assert {row.file_path for row in legends} == {f"file:{tmp_path}/store/pca_run.csv"}
