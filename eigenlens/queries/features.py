"""Validation and summary statistics for stored features, and dimensionality reduction of full-width features."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens.operators import features
from eigenlens.operators.batches import ARRAY
from eigenlens.operators.diagnostics import second_moments
from eigenlens.operators.moments import compute_global_moments
from eigenlens.plans.extraction import validate_vectors
from eigenlens.queries.inputs import (
    ARCHIVE_WIDTH,
    read_archive,
    empty_on_insufficient_rows,
    read_flattened_maps,
)
from eigenlens.sources.tables import table_path
from eigenlens.storage import create_scratch_dir


def flatten_feature_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each complete feature map into one feature vector, without pooling."""
    return read_flattened_maps(spark, data_dir, ARRAY)


def pool_feature_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply per-channel global average and max pooling to each complete feature map."""
    return features.pool_channels(read_flattened_maps(spark, data_dir))


def random_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each complete feature map to 256 dimensions, approximately preserving distances without fitting."""
    return features.apply_random_projection(
        read_flattened_maps(spark, data_dir), features.FULL_WIDTH
    )


def validate_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived row with its dense vector, or the reason it is invalid for model fitting."""
    target = create_scratch_dir(spark)
    valid_rows = validate_vectors(
        spark, table_path(data_dir, "feature_vectors"), ARCHIVE_WIDTH, target
    )
    all_rows = spark.read.schema(
        valid_rows.withColumn("reason", F.lit("")).schema
    ).parquet(target)
    return all_rows.select(
        "image_id",
        F.coalesce("reason", F.lit("ok")).alias("status"),
        "n_features",
        F.when(F.isnull("reason"), vector_to_array(F.col("features"))).alias(
            "dense_features"
        ),
    )


def feature_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each archived feature to identify dead or dominant features."""
    return features.column_statistics(read_archive(spark, data_dir))


@empty_on_insufficient_rows(
    "dim_a int, dim_b int, product_sum double, covariance double, correlation double"
)
def feature_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's uncentered and centered second moments, used by SVD and PCA respectively."""
    return second_moments(spark, compute_global_moments(read_archive(spark, data_dir)))
