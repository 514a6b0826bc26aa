"""Integration tests checking that each job can read the upstream job's output, starting from synthetic images."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import PySparkException

from eigenlens import cli
from eigenlens.plans.analysis import build_run_plane_tables
from eigenlens.queries import reduction
from eigenlens.sinks.files import read_projection_csv, read_projection_parquet
from eigenlens.sources.tables import table_path
from tests.pictures import make_noise_image, encode_png, write_tree
from tests.tables import collect_by_key, collect_matrix

COLOURS = {"red": (220, 30, 30), "a;b": (30, 30, 220), None: (30, 220, 30)}
LABELS = {
    "red/1.jpg": "red",
    "red/deep/2.jpg": "red",
    "a;b/3.jpg": "a;b",
    "a;b/4.jpg": "a;b",
    "5.jpg": None,
}


@pytest.fixture
def photos(tmp_path):
    images = [
        encode_png(make_noise_image(8, 8, seed=i) // 8 + np.uint8(COLOURS[label]))
        for i, label in enumerate(LABELS.values())
    ]
    return write_tree(
        tmp_path / "somewhere" / "data_5",
        {**dict(zip(LABELS, images)), "red/junk.jpg": b"junk"},
    )


def _run_command(spark, command):
    args = cli.parse_args(command.split())
    args.job(spark, args)


def test_planes_job_labels_pca_and_svd_outputs_by_class_directory(
    spark, data_dir, photos, tmp_path
):
    output_dir = f"{tmp_path}/out"
    run_suffix = "5_1_20240101_120000"
    options = f"--network {table_path(data_dir, 'model_layers')} --network-name compact --stamp 20240101_120000"
    for job in ("pca", "svd"):
        _run_command(spark, f"{job} {photos} 5 1 {output_dir} {options} --components 3")
    _run_command(
        spark,
        f"planes {output_dir} {tmp_path}/planes --images {photos} --plane 2 0 --xlim -1 1",
    )

    readers_by_output = {
        f"results_{run_suffix}": read_projection_parquet,
        f"pca_{run_suffix}.csv": read_projection_csv,
    }
    limits = collect_by_key(spark.read.parquet(f"{tmp_path}/planes/limits"), "output")
    for output, reader in readers_by_output.items():
        scores = dict(
            reader(spark, f"{output_dir}/{output}").select("path", "scores").collect()
        )
        points = (
            spark.read.parquet(f"{tmp_path}/planes/points")
            .filter(f"output = '{output}'")
            .collect()
        )
        assert {
            row.path.removeprefix(f"file:{photos}/"): row.label for row in points
        } == LABELS
        assert {row.label: row.legend_no for row in points} == {
            "a;b": 1,
            "red": 2,
            None: None,
        }
        assert all([row.y, row.x] == scores[row.path][::2] for row in points)
        boundary = 1.1 * np.abs(np.array(list(scores.values()))[:, ::2]).max()
        assert [
            limits[output][column] for column in ("x_max", "y_max")
        ] == pytest.approx([1, boundary])

    with pytest.raises(PySparkException, match="does not lie in"):
        build_run_plane_tables(
            spark,
            f"{output_dir}/results_{run_suffix}",
            f"{tmp_path}/elsewhere",
            f"{tmp_path}/again",
        )
    (tmp_path / "out" / f"results_{run_suffix}" / "_SUCCESS").unlink()
    for location, name in (
        (output_dir, f"results_{run_suffix}"),
        (f"{output_dir}/pca_absent.csv", "pca_absent"),
    ):
        with pytest.raises(FileNotFoundError, match=name):
            build_run_plane_tables(spark, location, photos, f"{tmp_path}/again")


def test_image_plane_job_matches_pca_and_svd_scores(spark, odd_dir):
    plane_df = reduction.image_plane_job(spark, odd_dir)
    for method, job in (
        ("pca", reduction.image_pca_job),
        ("svd", reduction.image_svd_job),
    ):
        points = collect_by_key(plane_df.filter(plane_df.method == method), "path")
        scores = collect_matrix(job(spark, odd_dir), "path", points, "f1", "f2")
        assert_allclose(
            [[row["x"], row["y"]] for row in points.values()], scores, rtol=1e-6
        )
        assert_allclose(
            [row["boundary"] for row in points.values()], 1.1 * np.abs(scores).max()
        )
        labels = [
            path.split("/")[4] if path.count("/") > 4 else None for path in points
        ]
        legend_numbers = {
            label: i for i, label in enumerate(sorted(set(labels) - {None}), 1)
        }
        assert [(row["label"], row["legend_no"]) for row in points.values()] == [
            (x, legend_numbers.get(x)) for x in labels
        ]
