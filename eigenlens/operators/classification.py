"""Classify images from their feature vectors."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens.operators.batches import (
    ARRAY,
    replace_columns,
    to_arrays,
    to_matrix,
    with_layout,
)
from eigenlens.operators.decomposition import (
    EPSILON,
    fit_moments,
    require_rows,
    solve_block_cg,
    times_scatter,
)
from eigenlens.operators.matrix import FeatureMatrix
from eigenlens.operators.moments import MAX_WIDTH, compute_global_moments
from eigenlens.operators.ordering import add_row_numbers
from eigenlens.storage import collect_model

MAX_MODEL_BYTES = 512 << 20


def group_means(
    vectors: DataFrame, group_column: str, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return group keys in ascending order, row counts and mean vectors. The means must fit in ``MAX_MODEL_BYTES``."""
    max_groups = MAX_MODEL_BYTES // (8 * width)
    mean = vector_to_array(Summarizer.mean(array_to_vector(F.col("features"))))
    groups = (
        vectors.groupBy(group_column)
        .agg(F.count("*").alias("n"), mean.alias("mean"))
        .limit(max_groups + 1)
        .toArrow()
    )
    if groups.num_rows > max_groups:
        raise ValueError(
            f"a model of {width} features cannot hold more than {max_groups} values of {group_column}"
        )
    require_rows(groups.num_rows, 1)
    groups = groups.sort_by(group_column)
    return (
        groups[group_column].to_numpy(),
        groups["n"].to_numpy(),
        to_matrix(groups["mean"]),
    )


@contextmanager
def _scatter_operator(
    vectors: DataFrame, mean: np.ndarray, max_formed_width: int
) -> Iterator[tuple[Callable, float]]:
    """Yield a function that multiplies by the scatter matrix of ``vectors``, and that matrix's trace."""
    if len(mean) <= max_formed_width:
        scatter = compute_global_moments(vectors, len(mean)).scatter
        yield (lambda rows: rows @ scatter), np.trace(scatter)
        return
    with FeatureMatrix.hold(vectors, len(mean)) as matrix:

        def compute_product_and_trace(rows: np.ndarray) -> list[np.ndarray]:
            return matrix.sum(times_scatter, [rows.shape, ()], rows, mean)

        yield (lambda rows: compute_product_and_trace(rows)[0]), float(
            compute_product_and_trace(mean[None])[1]
        )


@dataclass(frozen=True)
class Classifier:
    """A linear classifier with one row of ``weights`` and one entry of ``biases`` per label."""

    labels: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls, train_df: DataFrame, width: int, max_formed_width: int = MAX_WIDTH
    ) -> "Classifier":
        """Fit regularized linear discriminant analysis (Friedman, 1989) on all features of the labelled rows.

        Directions with high within-class variance, such as lighting, are downweighted. The pooled covariance
        is shrunk toward a scaled identity, more strongly with fewer rows per feature. The model and its
        solver are the same at any width. Up to ``max_formed_width`` features, the scatter matrix is materialized
        in one pass; above that, each multiplication by it takes a pass over the data.
        """
        train_df = train_df.filter(F.isnotnull("label")).select("label", "features")
        labels, counts, means = group_means(
            with_layout(train_df, ARRAY), "label", width
        )
        n_rows = counts.sum()
        global_mean = counts @ means / counts.sum()
        centered_means = means - global_mean
        shrinkage = 2 * width / (2 * width + n_rows)
        with _scatter_operator(train_df, global_mean, max_formed_width) as (
            multiply_by_scatter,
            trace,
        ):
            mean_variance = (
                max(
                    trace - counts @ np.vecdot(centered_means, centered_means),
                    EPSILON * trace,
                )
                / (n_rows * width)
                or 1.0
            )

            def multiply_by_covariance(vectors: np.ndarray) -> np.ndarray:
                within_class_product = (
                    multiply_by_scatter(vectors)
                    - (vectors @ centered_means.T * counts) @ centered_means
                )
                return (
                    (1 - shrinkage) / n_rows * within_class_product
                    + shrinkage * mean_variance * vectors
                )

            weights = solve_block_cg(multiply_by_covariance, centered_means)
        return cls(
            labels,
            weights,
            np.log(counts / n_rows) - (weights * (means + global_mean)).sum(1) / 2,
        )

    def require_width(self, width: int) -> "Classifier":
        if self.weights.shape[1] != width:
            raise ValueError(
                f"the model takes {self.weights.shape[1]} features, not {width}"
            )
        return self

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Replace ``features`` with ``predicted_label`` and ``confidence``, the probability of that label."""

        def predict_batch(
            matrix: np.ndarray,
            labels: np.ndarray,
            weights: np.ndarray,
            biases: np.ndarray,
        ) -> list[pa.Array]:
            scores = matrix @ weights.T + biases
            confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            return [
                pa.array(labels[scores.argmax(axis=1)], pa.string()),
                pa.array(confidence),
            ]

        matrix = FeatureMatrix(vectors, self.weights.shape[1])
        return matrix.map(
            predict_batch,
            "predicted_label string, confidence double",
            self.labels,
            self.weights,
            self.biases,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        table = pa.table(
            {
                "label": self.labels,
                "weights": to_arrays(self.weights),
                "bias": self.biases,
            }
        )
        spark.createDataFrame(table).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        model_df = spark.read.schema(
            "label string, weights array<double>, bias double"
        ).parquet(path)
        table = collect_model(model_df, 8 * F.size("weights"), MAX_MODEL_BYTES).sort_by(
            "label"
        )
        return cls(
            table["label"].to_numpy(),
            to_matrix(table["weights"]),
            table["bias"].to_numpy(),
        )


def split_by_age(
    images: DataFrame, train_fifths: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Split into the oldest ``train_fifths / 5`` of labelled images (rounded up) and the rest, breaking ties by path.

    Only timestamps and paths are sorted to find the cutoff, so the features are not shuffled.
    """
    sort_columns = ["modification_time", "path"]
    numbered_df = add_row_numbers(
        images.filter(F.isnotnull("label")).select(*sort_columns), sort_columns
    )
    n_training = -(-numbered_df.count() * train_fifths // 5)
    require_rows(n_training, 1)
    cutoff_df = numbered_df.filter(F.col("row_no") == n_training - 1)
    time, path = cutoff_df.select(
        F.col("modification_time").cast("string"), "path"
    ).collect()[0]
    cutoff = F.struct(
        F.lit(time).cast("timestamp_ntz").alias(sort_columns[0]),
        F.lit(path).alias(sort_columns[1]),
    )
    is_training = F.isnotnull("label") & (F.struct(*sort_columns) <= cutoff)
    return images.filter(is_training), images.filter(~is_training)


def accuracy_by_components(
    train_df: DataFrame, held_out_df: DataFrame, component_counts: Sequence[int]
) -> DataFrame:
    """Compute nearest-centroid accuracy for each number of principal components in ``component_counts``.

    The axes are nested, so one fit and one pass over the held-out rows cover all component counts.
    """
    spark, component_counts = train_df.sparkSession, sorted(set(component_counts))
    weights = fit_moments(
        compute_global_moments(train_df), component_counts[-1]
    ).axes.weights
    labels, _, means = group_means(train_df, "label", weights.shape[1])
    broadcast_model = spark.sparkContext.broadcast(
        (labels, weights, np.einsum("cf,lf->cl", weights, means))
    )

    def evaluate_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        labels, weights, centroids = broadcast_model.value
        scores = weights @ to_matrix(batch["features"]).T
        true_labels = batch["label"].to_numpy(zero_copy_only=False)
        distances = np.zeros((batch.num_rows, len(labels)))
        hits = []
        for axis in range(component_counts[-1]):
            distances += np.subtract.outer(scores[axis], centroids[axis]) ** 2
            if axis + 1 in component_counts:
                hits.append(labels[distances.argmin(axis=1)] == true_labels)
        return [to_arrays(np.column_stack(hits))]

    hits_df = replace_columns(
        held_out_df.select("label", "features"),
        ["label", "features"],
        "hits array<boolean>",
        lambda: evaluate_batch,
    )
    metric_structs = (
        F.struct(
            F.lit(n_components).alias("n_components"),
            F.count("*").alias("n_held_out"),
            F.count_if(F.col("hits")[index]).alias("n_correct"),
        )
        for index, n_components in enumerate(component_counts)
    )
    metrics_df = hits_df.agg(F.array(*metric_structs).alias("tallies")).select(
        F.inline("tallies")
    )
    return metrics_df.withColumn("accuracy", F.try_divide("n_correct", "n_held_out"))
