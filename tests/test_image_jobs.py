"""Tests for jobs that read image files. File corruption and failures are simulated."""

import shutil
from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose
from eigenlens.operators.inference import Network
from eigenlens.plans.sweep import run_size_sweep
from tests.networks import identity_network
from tests.pictures import make_noise_image, encode_png, write_tree
from tests.tables import collect_by_key


@pytest.fixture
def store(tmp_path):
    names = [
        f"data_6/{label}/{index}.jpg" for label in ("a;b", "pear") for index in range(3)
    ]
    names += [f"data_06/{index}.jpg" for index in range(4)] + ["data_2/0.jpg"]
    files = {
        name: encode_png(make_noise_image(5, 6, seed=seed))
        for seed, name in enumerate(names)
    }
    return write_tree(tmp_path / "store", {**files, "data_6/pear/broken.jpg": b"junk"})


def test_sweep_continues_after_failure_and_retries_only_failed_runs(
    spark, store, tmp_path
):
    write_tree(
        Path(store), {"data_06/black.jpg": encode_png(np.zeros((2, 2, 3), np.uint8))}
    )

    def fail_on_black(tensors):
        if any(tensor.max() < 0 for tensor in tensors):
            raise RuntimeError("the network broke down")
        return tensors

    output_dir = tmp_path / "out"
    first = collect_by_key(
        run_size_sweep(
            spark,
            store,
            Network(None, lambda _: fail_on_black, 48, (4, 4)),
            3,
            str(output_dir),
        ),
        "tree",
    )
    assert [first[tree]["status"] for tree in ("data_2", "data_06", "data_6")] == [
        "failed",
        "failed",
        "ok",
    ]
    assert (
        "at least 3" in first["data_2"]["reason"]
        and "broke down" in first["data_06"]["reason"]
    )
    assert first["data_06"]["n_images"] == 5

    inference_count = spark.sparkContext.accumulator(0)
    second = collect_by_key(
        run_size_sweep(
            spark, store, identity_network(4, inference_count), 3, str(output_dir)
        ),
        "tree",
    )
    assert second["data_6"] == first["data_6"] and second["data_06"]["status"] == "ok"
    assert inference_count.value == 1 + 5
    assert (
        len(list(output_dir.glob("report_6_3_*.csv")))
        == len(list(output_dir.glob("results_*")))
        == 2
    )
