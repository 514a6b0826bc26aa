"""Test queries on small inputs against hand-calculated results."""

from datetime import datetime

import pytest

from eigenlens.operators.timings import select_chart_runs
from eigenlens.plans.analysis import report_scalability
from eigenlens.queries import planes, runs
from tests.tables import write_rows

NOON = datetime(2024, 7, 1, 12)
NIGHT = datetime(2024, 7, 1, 23)


def _write_projected_points(data_dir, labelled_scores):
    """Write the projected points for a single run, duplicating the first point."""
    rows = [
        (1, i, f"s://b/t/{label}/{i}.jpg", scores)
        for i, (label, scores) in enumerate(labelled_scores)
    ]
    write_rows(data_dir, "projected_points", [rows[0], *rows])
    return str(data_dir)


def test_class_outliers_returns_point_far_from_centroid(spark, tmp_path):
    # The centroid is (3, 4). Nine points are at distance 5 and one at 45, so the RMS radius is sqrt(225).
    data_dir = _write_projected_points(
        tmp_path, [("a", [30, 40]), *[("a", [0, 0])] * 9, ("b", [7, 7]), ("b", [7, 7])]
    )
    (row,) = planes.class_outliers(spark, data_dir).collect()
    assert row == (1, 0, "s://b/t/a/0.jpg", "a", pytest.approx(45), pytest.approx(15))


def test_class_separation_with_one_misclassified_point(spark, tmp_path):
    # The centroids are 3 and 11 and the overall mean is 7, so the between-class sum of squares is 96
    # out of a total of 152. The point at 9 is closer to the other class's centroid at 11.
    data_dir = _write_projected_points(
        tmp_path, [(label, [x, 0]) for label, x in zip("aaabbb", (0, 0, 9, 10, 11, 12))]
    )
    assert planes.class_separation(spark, data_dir).collect() == [
        (1, 6, 2, pytest.approx(96 / 152), 5)
    ]


def test_plane_bounds_are_inclusive(spark, tmp_path):
    data_dir = _write_projected_points(
        tmp_path,
        [
            ("a", [170, 400, 1, -10]),
            ("a", [169.9, 0]),
            ("a", [200, -500, 2, float("nan")]),
        ],
    )
    first_plane, second_plane = sorted(planes.plane_bounds(spark, data_dir).collect())
    assert first_plane[2:] == pytest.approx((550, 170, 420, -300, 400, 3, 1))
    assert second_plane[2:] == pytest.approx((11, -11, 11, -11, 11, 1, 1))


def test_missing_manifest_row_does_not_misalign_paths(spark, tmp_path):
    points = [
        (1, 0, "own", [1, 2]),
        (1, 1, None, [3]),
        (1, 2, None, [5, 6]),
        (1, 2, None, [5, 6]),
    ]
    write_rows(tmp_path, "projected_points", points)
    write_rows(
        tmp_path,
        "run_manifests",
        [(1, 0, "other"), (1, 2, "third"), (1, 3, "fourth"), (1, 3, "fourth")],
    )
    assert sorted(planes.attach_paths(spark, str(tmp_path)).collect()) == [
        (1, 0, "own", 1, 2, "own"),
        (1, 1, None, 3, None, "no_path"),
        (1, 2, "third", 5, 6, "attached"),
        (1, 3, "fourth", None, None, "no_point"),
    ]


def test_catalog_infers_run_status_from_artifact_names(spark, tmp_path):
    mtimes = {
        "report_16_1_20240701_120000.csv": NOON,
        "results_016_1_20240701_120000/_SUCCESS": NIGHT,
        "results_16_1_20240701_120000/a.parquet": NOON,
        "results_32_2_20240701_120000/a.parquet": NOON,
        "pca_64_3_20240701_120000.csv": NOON,
        "report_16_1_20240231_120000.csv": NOON,
        "old/report_99_1_20240701_120000.csv": NOON,
    }
    write_rows(
        tmp_path,
        "run_artifacts",
        [(f"s://b/{name}", mtime, None) for name, mtime in mtimes.items()],
    )
    assert sorted(runs.run_artifact_catalog(spark, str(tmp_path)).collect()) == [
        (16, 1, NOON, True, False, 1, "complete", NIGHT),
        (32, 2, NOON, False, False, 1, "unfinished", NOON),
        (64, 3, NOON, False, True, 0, "none", NOON),
    ]


def test_chart_runs_are_filtered_by_image_or_worker_count(spark, tmp_path):
    rows = [
        (512, 3, 1.0),
        (512, None, -2.0),
        (16, 3, None),
        (16, 3, None),
        (None, 1, 4.0),
    ]
    reports_df = spark.createDataFrame(
        rows, "nb_images int, nb_slaves int, elapsed double"
    )
    assert select_chart_runs(reports_df, nb_images=512).collect() == [
        ("by_workers", 512, 3, 1),
        ("by_workers", 512, None, -2),
    ]
    assert [
        row[1:] for row in select_chart_runs(reports_df, nb_workers=3).collect()
    ] == [(3, 512, 1), *[(3, 16, None)] * 2]
    assert (
        select_chart_runs(reports_df, 512, 3).count(),
        select_chart_runs(reports_df, 7).count(),
    ) == (5, 0)
    with pytest.raises(ValueError, match="name an image count"):
        select_chart_runs(reports_df)

    report_csv = ";nb_images;nb_slaves;elapsed\n0;16;1;10\n0;32;1;20\n"
    artifacts_path = write_rows(
        tmp_path, "run_artifacts", [("s://b/report_1.csv", NOON, report_csv)]
    )
    report_scalability(spark, artifacts_path, f"{tmp_path}/out", nb_images=32)
    assert spark.read.parquet(f"{tmp_path}/out/chart").select(
        "x_value", "elapsed"
    ).collect() == [(1, 20)]
