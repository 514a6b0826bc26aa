"""Unsupervised clustering of image features with MLlib k-means."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenlens.operators.decomposition import require_rows
from eigenlens.operators.matrix import FeatureMatrix
from eigenlens.operators.neighbours import squared_distances
from eigenlens.storage import cached, materialize

MAX_CENTRES_BYTES = 256 << 20
DISTANCE_BATCH_SIZE = 1 << 20


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        points, len(points) * len(centres) // DISTANCE_BATCH_SIZE + 1
    )
    return np.concatenate(
        [squared_distances(chunk, centres).argmin(axis=1) for chunk in chunks]
    )


def _cluster_sums(
    block: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = _nearest_centres(block, centres)
    sums = np.zeros(centres.shape)
    for cluster in np.unique(labels):
        sums[cluster] = block[labels == cluster].sum(axis=0, dtype=np.float64)
    return np.bincount(labels, minlength=len(centres)), sums


def _assign_clusters(
    block: np.ndarray, centres: np.ndarray, means: np.ndarray
) -> list[pa.Array]:
    labels = _nearest_centres(block, centres)
    distance, min_distance = (
        np.square(block - means[ids]).sum(axis=1)
        for ids in (labels, _nearest_centres(block, means))
    )
    return [
        pa.array(labels, pa.int32()),
        pa.array(distance),
        pa.array(distance <= min_distance),
    ]


def kmeans(
    vectors: DataFrame,
    width: int,
    n_clusters: int,
    seed: int = 0,
    starts: int = 3,
    min_converged_fraction: float = 0.97,
    max_passes: int = 50,
) -> DataFrame:
    """Replace ``features`` with ``cluster_no`` and the ``squared_distance`` to that cluster's mean.

    Runs k-means ``starts`` times, each initialized with k-means|| over all rows, and keeps the lowest-cost model.
    Raises ``ArithmeticError`` unless at least ``min_converged_fraction`` of the rows are assigned to the
    cluster with the nearest mean.
    """
    if n_clusters * width * 8 > MAX_CENTRES_BYTES:
        raise ValueError(
            f"{n_clusters} centres of {width} features are too large to broadcast"
        )
    with cached(vectors) as cached_df:
        require_rows(cached_df.count(), 1)
        centres = np.zeros((1, width))
        if n_clusters > 1:
            dense_df = cached_df.select(
                array_to_vector(F.col("features")).alias("features")
            )
            models = [
                KMeans(k=n_clusters, seed=seed + run, maxIter=max_passes).fit(dense_df)
                for run in range(starts)
            ]
            centres = np.array(
                min(
                    models, key=lambda model: model.summary.trainingCost
                ).clusterCenters()
            )
        matrix = FeatureMatrix(cached_df, width)
        sizes, sums = matrix.sum(
            _cluster_sums, [(len(centres),), centres.shape], centres
        )
        output_schema = "cluster_no int, squared_distance double, settled boolean"
        non_empty = sizes > 0
        assigned_df = materialize(
            matrix.map(
                _assign_clusters,
                output_schema,
                centres[non_empty],
                sums[non_empty] / sizes[non_empty, None],
            )
        )
    converged_fraction = assigned_df.filter("settled").count() / sizes.sum()
    if converged_fraction < min_converged_fraction:
        raise ArithmeticError(
            f"only {converged_fraction:.1%} of the rows settled within {max_passes} passes"
        )
    return assigned_df.drop("settled")
