import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from eigenlens.operators.axes import Axes
from eigenlens.operators.inference import Network, featurize, run_inference
from eigenlens.operators.pixels import decode, normalize, resize, make_resizer
from eigenlens.sources.tables import read_table
from tests import brute_force
from tests.networks import identity_network
from tests.pictures import make_noise_image, encode_png
from tests.tables import collect_by_key


@pytest.fixture
def files(spark):
    contents = [
        encode_png(make_noise_image(3 + seed, 9, seed=seed)) if seed % 3 else b"junk"
        for seed in range(7)
    ]
    return spark.createDataFrame(
        list(enumerate(contents)), "path string, content binary"
    ).coalesce(1)


@settings(deadline=None, database=None)
@given(st.tuples(*[st.integers(1, 70)] * 4))
def test_banded_resize_matches_bicubic_reference(sizes):
    image = make_noise_image(*sizes[:2])
    resized = make_resizer(sizes[2:])(image)
    np.testing.assert_array_equal(
        resized, brute_force.resize_bicubic(image, *sizes[2:])
    )


@pytest.mark.parametrize("batch_size", [1, 2, 16])
def test_fused_preprocessing_matches_separate_steps(files, batch_size):
    stepwise = collect_by_key(
        normalize(resize(decode(files, on_error="drop"), (4, 4))), "path"
    )
    fused = collect_by_key(
        run_inference(decode(files), identity_network(), batch_size=batch_size), "path"
    )
    assert {path: row["features"] for path, row in fused.items()} == {
        path: stepwise[path]["tensor"] if path in stepwise else None
        for path in map(str, range(7))
    }


def test_network_is_built_once_per_task(spark, files):
    build_count = spark.sparkContext.accumulator(0)

    def build_network(factor):
        build_count.add(1)
        return lambda tensors: tensors * factor

    run_inference(
        decode(files), Network(2.0, build_network, 12, (2, 2)), batch_size=1
    ).collect()
    assert build_count.value == 1


def test_featurize_rejects_dimension_mismatch(files):
    with pytest.raises(PythonException, match="gave 12 features instead of 5"):
        featurize(
            files, Network(None, lambda _: lambda tensors: tensors, 5, (2, 2))
        ).collect()
    with pytest.raises(ValueError, match="7 weights but there are 48 features"):
        featurize(files, identity_network(), axes=Axes(np.ones((2, 7))))
