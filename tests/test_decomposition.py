from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from eigenlens.operators.axes import Axes
from eigenlens.operators.batches import to_arrays
from eigenlens.operators.decomposition import (
    InsufficientRowsError,
    fit_axes,
    fit_matrix,
)
from eigenlens.operators.matrix import FeatureMatrix
from eigenlens.operators.moments import Moments, merge_moments, compute_partial_moments
from tests import brute_force


def _create_features_df(spark, matrix, partitions=3):
    return spark.createDataFrame(pa.table({"features": to_arrays(matrix)})).repartition(
        partitions
    )


def _generate_gaussian_matrix(num_rows, width, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(num_rows, width)) * np.geomspace(
        5, 0.1, width
    ) + rng.normal(size=width)


class LocalMatrix:
    """In-memory ``FeatureMatrix`` fake for quickly testing the iterative solver on many inputs."""

    def __init__(self, rows):
        self.rows = rows
        self.width = rows.shape[1]
        self.passes = 0

    def sum(self, block_fn, shapes, *operands):
        self.passes += 1
        return [np.asarray(part, float) for part in block_fn(self.rows, *operands)]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 9), min_size=1, max_size=6))
def test_merged_moments_are_independent_of_partitioning(sizes):
    rows = _generate_gaussian_matrix(sum(sizes), 6)
    rows[:, 2] = 0.1
    partials = [
        Moments.from_bytes(Moments.of(part).to_bytes())
        for part in np.split(rows, np.cumsum(sizes)[:-1])
    ]
    total = reduce(add, partials)
    deviations = rows - rows.mean(axis=0)
    assert total.count == len(rows) and total.table.size <= rows.size
    np.testing.assert_allclose(total.scatter, deviations.T @ deviations, atol=1e-10)
    np.testing.assert_allclose(total.products, rows.T @ rows, atol=1e-10)
    assert not total.scatter[2].any()


def test_grouped_moments_merge_when_tasks_exceed_memory_limit(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rows = _generate_gaussian_matrix(300, 5)
    groups = np.array([None, "hot", "hot", "a", "hot", "b"] * 50)
    df = spark.createDataFrame(
        pa.table({"kind": groups, "features": to_arrays(rows)})
    ).repartition(9)
    merged = dict(
        merge_moments(
            compute_partial_moments(df, "kind", memory_bytes=100), "kind"
        ).collect()
    )
    assert set(merged) == set(groups)
    for kind, data in merged.items():
        group_rows = rows[groups == kind]
        np.testing.assert_allclose(
            Moments.from_bytes(data).scatter,
            np.cov(group_rows.T) * (len(group_rows) - 1),
        )


@pytest.mark.parametrize("center", [True, False])
def test_single_pass_and_iterative_solvers_return_same_axes(spark, center):
    rows = _generate_gaussian_matrix(120, 40)
    weights, sums_of_squares = brute_force.axes(rows, 3, center)
    df = _create_features_df(spark, rows)
    for fit in (
        fit_axes(df, 40, 3, center),
        fit_matrix(FeatureMatrix(df, 40), 3, center),
    ):
        np.testing.assert_allclose(fit.axes.weights, weights, atol=1e-7)
        np.testing.assert_allclose(fit.sums_of_squares, sums_of_squares)
        assert fit.total_sum_of_squares == pytest.approx(
            ((rows - rows.mean(axis=0) * center) ** 2).sum()
        )


def test_pca_scores_match_mllib(spark):
    rows = _generate_gaussian_matrix(60, 12)
    df = _create_features_df(spark, rows)
    model = PCA(k=2, inputCol="dense").fit(
        df.select(array_to_vector(F.col("features")).alias("dense"))
    )
    scores = np.array(
        [row.scores for row in fit_axes(df, 12).axes.project(df).collect()]
    )
    np.testing.assert_allclose(
        np.sort(abs(scores), axis=0), np.sort(abs(rows @ model.pc.toArray()), axis=0)
    )


def test_pca_is_numerically_stable_with_large_mean(spark):
    rows = _generate_gaussian_matrix(50, 8)
    for fit in (
        fit_axes(_create_features_df(spark, rows + 1e7), 8),
        fit_matrix(LocalMatrix(rows + 1e7)),
    ):
        np.testing.assert_allclose(
            fit.axes.weights, brute_force.axes(rows)[0], atol=1e-7
        )


@pytest.mark.parametrize("center", [True, False])
@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(np.zeros((5, 300)), id="zeros"),
        pytest.param(np.tile(_generate_gaussian_matrix(1, 300), (7, 1)), id="copies"),
        pytest.param(
            np.tile(_generate_gaussian_matrix(2, 300), (3, 1)), id="two distinct rows"
        ),
        pytest.param(np.eye(30, 300), id="tied eigenvalues"),
        pytest.param(
            np.random.default_rng(0).normal(size=(400, 900)), id="flat spectrum"
        ),
        pytest.param(
            _generate_gaussian_matrix(40, 300) * np.r_[1e4, np.ones(39)][:, None],
            id="one far row",
        ),
        pytest.param(_generate_gaussian_matrix(40, 300) * 1e-30, id="tiny values"),
        pytest.param(_generate_gaussian_matrix(40, 2), id="no spare direction"),
    ],
)
def test_iterative_solver_converges_on_edge_case_spectra(rows, center):
    fit = fit_matrix(LocalMatrix(rows), center=center)
    expected = brute_force.axes(rows, center=center)[1]
    tolerance = 1e-20 * (rows**2).sum()
    np.testing.assert_allclose(
        fit.axes.weights @ fit.axes.weights.T, np.eye(2), atol=1e-10
    )
    np.testing.assert_allclose(
        fit.sums_of_squares, expected, rtol=1e-7, atol=tolerance + 1e-15 * expected[0]
    )
    np.testing.assert_allclose(
        (((rows - fit.origin) @ fit.axes.weights.T) ** 2).sum(axis=0),
        expected,
        atol=tolerance,
    )


def test_iterative_solver_converges_quickly_on_decaying_spectrum():
    matrix = LocalMatrix(
        np.random.default_rng(0).normal(size=(500, 3000)) / np.arange(1, 3001)
    )
    fit_matrix(matrix)
    assert matrix.passes <= 7


def test_large_sums_are_aggregated_on_executors(spark):
    rows = _generate_gaussian_matrix(12, 70_000)
    matrix = FeatureMatrix(
        _create_features_df(spark, rows, partitions=5), 70_000, max_collected_bytes=1
    )
    count, total = matrix.sum(
        lambda block: (len(block), block.sum(axis=0)), [(), (70_000,)]
    )
    assert count == 12
    np.testing.assert_allclose(total, rows.sum(axis=0), atol=1e-12)


def test_first_weight_determines_axis_sign_when_magnitudes_tie(spark):
    rows = np.array([[1.0, -1.0], [-1.0, 1.0], [3.0, -3.0]])
    np.testing.assert_allclose(
        fit_axes(_create_features_df(spark, rows), 2, 1).axes.weights,
        [[0.5**0.5, -(0.5**0.5)]],
    )


@pytest.mark.parametrize("width", [4, 3000])
def test_fit_axes_rejects_invalid_input(spark, width):
    df = _create_features_df(spark, _generate_gaussian_matrix(4, width))
    with pytest.raises(ValueError, match="cannot fit"):
        fit_axes(df, width, width + 1)
    for count in (0, 2):
        with pytest.raises(InsufficientRowsError):
            fit_axes(df.limit(count), width)
    with pytest.raises(PythonException, match="one width"):
        fit_axes(
            df.union(
                _create_features_df(spark, _generate_gaussian_matrix(4, width + 1))
            ),
            width,
        )
    with pytest.raises(ValueError, match="finite"):
        fit_axes(_create_features_df(spark, np.full((4, width), np.nan)), width)


def test_axes_round_trip_through_parquet(spark, tmp_path):
    axes = Axes(_generate_gaussian_matrix(3, 5))
    axes.save(spark, str(tmp_path), "mine")
    saved_df = spark.read.parquet(str(tmp_path))
    np.testing.assert_array_equal(
        Axes.from_table(saved_df, "mine").weights, axes.weights
    )
    np.testing.assert_array_equal(
        Axes.from_table(saved_df, "mine", 2).weights, axes.weights[:2]
    )
    for basis, components in (("other", None), ("mine", 4)):
        with pytest.raises(ValueError, match="lacks components"):
            Axes.from_table(saved_df, basis, components)
