"""Validate, flatten, summarize and project the ``features`` column used for dimensionality reduction."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eigenlens.functions.vectors import all_finite, is_valid_vector, vector_status
from eigenlens.operators.batches import ARRAY, Layout, blocks, to_arrays, to_matrix
from eigenlens.operators.matrix import FeatureMatrix
from eigenlens.sources.tables import with_small_arrow_batches

MapShape = tuple[int, int, int]

# Rows, columns and channels of a headless ResNet-50's output for a 224x224 image.
FULL_MAP_SHAPE = (7, 7, 2048)
FULL_WIDTH = math.prod(FULL_MAP_SHAPE)


def filter_valid_vectors(df: DataFrame, width: int) -> DataFrame:
    """Keep the rows whose ``features`` contain exactly ``width`` values, all finite."""
    return df.filter(is_valid_vector(F.col("features"), width))


def to_dense_vectors(df: DataFrame, width: int) -> DataFrame:
    """Convert ``features`` to MLlib vectors. Invalid rows get a null vector and a ``reason``."""
    features = F.col("features")
    validated_df = df.withColumns(
        {
            "n_features": F.array_size(features),
            "reason": F.nullif(vector_status(features, width), F.lit("ok")),
        }
    )
    return validated_df.withColumn(
        "features", F.when(F.isnull("reason"), array_to_vector(features))
    )


def _filter_finite_rows(df: DataFrame, layout: Layout) -> DataFrame:
    """Keep rows with finite features, encoded in ``layout``. Layouts that already need NumPy are filtered there."""
    if layout == ARRAY:
        return df.filter(all_finite(F.col("features")))
    passthrough_schema = df.drop("features").schema
    encode = layout.encode

    def filter_and_encode(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            matrix = to_matrix(batch["features"]).astype(np.float32, copy=False)
            is_finite = np.isfinite(matrix).all(axis=1)
            yield batch.drop_columns("features").filter(is_finite).append_column(
                "features", encode(matrix[is_finite])
            )

    schema = StructType(
        passthrough_schema.fields
        + StructType.fromDDL(f"features {layout.data_type}").fields
    )
    return with_small_arrow_batches(df).mapInArrow(filter_and_encode, schema)


def flatten_maps(
    maps_df: DataFrame, shape: MapShape = FULL_MAP_SHAPE, layout: Layout = ARRAY
) -> DataFrame:
    """Replace ``activations`` with ``features``, flattened in (row, column, channel) order.

    Feature maps that do not match ``shape`` or contain non-finite values are dropped.
    """
    height, width, channels = shape

    def has_expected_shape(row: Column) -> Column:
        return (F.array_size(row) == width) & F.forall(
            row, lambda cell: F.array_size(cell) == channels
        )

    valid_shape_df = maps_df.filter(
        (F.array_size("activations") == height)
        & F.forall("activations", has_expected_shape)
    )
    # Use a generator so the flattening runs once; in a projection it would be re-evaluated for the filter.
    flattened = F.explode(F.array(F.flatten(F.flatten("activations")))).alias(
        "features"
    )
    return _filter_finite_rows(
        valid_shape_df.select("*", flattened).drop("activations"), layout
    )


def pool_channels(
    flattened_df: DataFrame, shape: MapShape = FULL_MAP_SHAPE
) -> DataFrame:
    """Replace flattened feature maps with ``mean_pooled`` and ``max_pooled``, one value per channel."""

    def pool(matrix: np.ndarray) -> list[pa.Array]:
        cells = matrix.reshape(len(matrix), -1, shape[2])
        return [
            to_arrays(cells.mean(axis=1, dtype=np.float64)),
            to_arrays(cells.max(axis=1).astype(np.float32)),
        ]

    return FeatureMatrix(flattened_df, math.prod(shape)).map(
        pool, "mean_pooled array<double>, max_pooled array<float>"
    )


def profile_maps(
    flattened_df: DataFrame, shape: MapShape = FULL_MAP_SHAPE
) -> DataFrame:
    """Replace flattened feature maps with their size, L2 norm, maximum and per-cell sums."""

    def profile(matrix: np.ndarray) -> list[pa.Array]:
        values = matrix.astype(np.float64)
        sizes = np.full(len(values), values.shape[1], np.int32)
        norms = np.sqrt(np.vecdot(values, values))
        cell_sums = values.reshape(len(values), -1, shape[2]).sum(axis=2)
        return [
            pa.array(sizes),
            pa.array(norms),
            pa.array(matrix.max(axis=1), pa.float64()),
            to_arrays(cell_sums),
        ]

    output_schema = "n_features int, feature_norm double, feature_max double, cell_sums array<double>"
    return FeatureMatrix(flattened_df, math.prod(shape)).map(profile, output_schema)


def column_statistics(vectors: DataFrame) -> DataFrame:
    """Compute the count, non-zero count, mean, sample variance, minimum and maximum of each feature."""
    value = F.col("value").cast("double")
    is_constant = (F.min(value) == F.max(value)) & (F.count("*") > 1)
    return (
        vectors.select(F.posexplode("features").alias("dim", "value"))
        .groupBy("dim")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(value != 0).alias("n_nonzero"),
            F.avg(value).alias("mean_value"),
            F.when(is_constant, 0.0)
            .otherwise(F.var_samp(value))
            .alias("sample_variance"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def apply_random_projection(
    vectors: DataFrame, width: int, size: int = 256, n_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Replace ``features`` with ``reduced``, a ``size``-dimensional vector that roughly preserves pairwise distances.

    This is the sparse Johnson-Lindenstrauss transform (Kane and Nelson, 2014): each feature is added,
    with a random sign, to one bucket in each of ``n_segments`` equal segments of the output. The mapping
    depends only on the seed, so results are comparable across runs.
    """
    if size % n_segments:
        raise ValueError(f"size {size} is not a multiple of {n_segments} copies")
    segment_size = size // n_segments
    # Unlike the newer generators, RandomState guarantees the same sequence across NumPy releases.
    hashes = np.random.RandomState(seed).randint(
        2 * segment_size, size=(width, n_segments), dtype=np.uint16
    )

    def project(matrix: np.ndarray, hashes: np.ndarray) -> list[pa.Array]:
        reduced = np.empty((len(matrix), size))
        for row, output in zip(matrix, reduced):
            nonzero = np.flatnonzero(row)
            signed_buckets = hashes[nonzero] + np.arange(n_segments) * 2 * segment_size
            sums = np.bincount(
                signed_buckets.ravel(),
                np.repeat(row[nonzero], n_segments),
                minlength=2 * size,
            )
            output[:] = (sums[0::2] - sums[1::2]) / math.sqrt(n_segments)
        return [to_arrays(reduced)]

    return FeatureMatrix(vectors, width).map(project, "reduced array<double>", hashes)
