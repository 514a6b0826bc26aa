"""Tests comparing trained models with simple baselines on held-out data."""

import os
from pathlib import Path
from statistics import median

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from eigenlens.operators.batches import to_arrays
from eigenlens.operators.classification import Classifier
from eigenlens.operators.clustering import kmeans
from eigenlens.operators.runtime import RuntimeModel
from eigenlens.queries import inputs
from tests import brute_force
from tests.tables import collect_rows


def _load_features_and_labels(data_dir):
    rows, matrix = brute_force.read_archive(data_dir)
    ids = np.array([row["image_id"] for row in rows])
    labels = np.array([row["label"] for row in rows], object)
    return ids, labels, np.array([label is not None for label in labels]), matrix


def _create_vectors_df(spark, matrix, labels=None):
    labels = pa.array(labels or [None] * len(matrix), pa.string())
    features = to_arrays(np.array(matrix, np.float32))
    return spark.createDataFrame(
        pa.table(
            {"image_id": np.arange(len(matrix)), "label": labels, "features": features}
        )
    )


@pytest.mark.parametrize(
    ("matrix", "labels"),
    [
        ([[1, 2]], ["only"]),
        ([[0, 0], [5, 5]], ["a", "A"]),
        ([[0, 1], [0, 1], [3, 1], [3, 1]], ["", "", "b", "b"]),
    ],
)
def test_saved_classifier_handles_zero_variance_classes(
    spark, tmp_path, matrix, labels
):
    vectors_df = _create_vectors_df(spark, matrix, labels)
    Classifier.fit(vectors_df, 2).save(spark, str(tmp_path))
    predictions = collect_rows(
        Classifier.load(spark, str(tmp_path)).predict(vectors_df)
    )
    assert [row["predicted_label"] for row in predictions] == labels


def test_classifier_weights_match_with_explicit_and_implicit_scatter_matrix(spark):
    # Sixty high-variance noise features mask the single lower-variance discriminative feature.
    rng = np.random.default_rng(0)
    labels = ["a", "b", "c"] * 100
    matrix = np.column_stack([3 * rng.normal(size=(300, 60)), 3 * (np.arange(300) % 3)])
    explicit, implicit = (
        Classifier.fit(_create_vectors_df(spark, matrix, labels), 61, limit)
        for limit in (61, 60)
    )
    assert_allclose(implicit.weights, explicit.weights, atol=1e-5)
    assert np.abs(implicit.weights[0]).argmax() == 60


@pytest.mark.parametrize(("clusters", "distance"), [(1, 1.0), (5, 0.0)])
def test_kmeans_handles_one_cluster_or_more_clusters_than_distinct_rows(
    spark, clusters, distance
):
    clustered_df = kmeans(_create_vectors_df(spark, [[0, 1], [2, 1]] * 2), 2, clusters)
    assert [row.squared_distance for row in clustered_df.collect()] == [distance] * 4


def test_kmeans_raises_when_not_converged(spark):
    with pytest.raises(ArithmeticError, match="settled within 1 passes"):
        kmeans(
            _create_vectors_df(spark, np.random.default_rng(0).normal(size=(2000, 8))),
            8,
            10,
            starts=1,
            max_passes=1,
        )


def _compute_recall(spark, search_fn, matrix, k, **options):
    nodes_df = _create_vectors_df(spark, matrix).withColumnRenamed("image_id", "node")
    graph = dict(
        search_fn(
            nodes_df, np.zeros(matrix.shape[1]), len(matrix), k, **options
        ).collect()
    )
    exact_knn = np.argsort(np.vecdot(matrix, matrix) - 2 * matrix @ matrix.T, axis=1)[
        :, 1 : k + 1
    ]
    return np.mean(
        [
            np.isin(expected, [edge.other for edge in graph[node]])
            for node, expected in enumerate(exact_knn)
        ]
    )


def test_saved_runtime_model_predicts_unseen_configurations(spark, tmp_path):
    def compute_runtime(size, workers):
        return 20 + 0.05 * size + 0.2 * size / workers + 1.5 * workers

    runs = [
        (size, workers, compute_runtime(size, workers))
        for size in (16, 64, 512)
        for workers in (1, 2, 3)
    ] * 2
    train_df = spark.createDataFrame(
        [*runs, (64, 2, 9000.0)], "nb_images int, nb_slaves int, elapsed double"
    )
    RuntimeModel.fit(train_df).save(str(tmp_path))
    test_df = spark.createDataFrame(
        [(64, 2), (100_000, 40)], "nb_images int, nb_slaves int"
    )
    for size, workers, predicted in (
        RuntimeModel.load(spark, str(tmp_path)).predict(test_df).collect()
    ):
        assert predicted == pytest.approx(compute_runtime(size, workers))
