"""PCA and uncentered SVD queries on images, the feature archive and full-width feature maps."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens.functions.paths import extract_tree
from eigenlens.functions.vectors import score_columns
from eigenlens.operators import diagnostics
from eigenlens.operators.decomposition import (
    APPROX_TOLERANCE,
    PCAFit,
    fit_axes,
    fit_matrix,
)
from eigenlens.operators.features import FULL_WIDTH
from eigenlens.operators.inference import Network
from eigenlens.operators.matrix import FeatureMatrix
from eigenlens.operators.moments import compute_global_moments
from eigenlens.operators.skew import lookup_join
from eigenlens.plans.analysis import build_run_plane_tables
from eigenlens.plans.learning import fit_archive
from eigenlens.plans.reduction import Run, run_pca, run_svd
from eigenlens.plans.sweep import run_size_sweep
from eigenlens.queries.inputs import (
    ARCHIVE_WIDTH,
    read_archive,
    load_archive_axes,
    empty_on_insufficient_rows,
    read_flattened_maps,
    image_store_path,
    network,
)
from eigenlens.sources.images import scan_images
from eigenlens.sources.networks import onnx_network
from eigenlens.sources.tables import table_path
from eigenlens.storage import materialize, create_scratch_dir

IMAGE_SCORES_SCHEMA = "path string, f1 double, f2 double"
NUMBERED_SCORES_SCHEMA = "row_no bigint, f1 double, f2 double, path string"
MAP_SCORES_SCHEMA = "map_id bigint, path string, f1 double, f2 double"
MANY_COMPONENTS = 20


def _expand_scores(projection_df: DataFrame, components: int = 2) -> DataFrame:
    return projection_df.select("*", *score_columns(F.col("scores"), components)).drop(
        "scores"
    )


def _worker_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.executor.instances", "1"))


def _create_temp_run(spark: SparkSession, data_dir: str) -> Run:
    nb_images = scan_images(spark, image_store_path(data_dir), with_bytes=False).count()
    return Run(create_scratch_dir(spark), nb_images, _worker_count(spark))


def _compute_pca_scores(
    spark: SparkSession, data_dir: str, extractor: Network
) -> DataFrame:
    return _expand_scores(
        run_pca(
            spark,
            image_store_path(data_dir),
            extractor,
            _create_temp_run(spark, data_dir),
        ).projection
    )


@empty_on_insufficient_rows(IMAGE_SCORES_SCHEMA)
def image_pca_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each image's features and project them onto the first two principal axes."""
    return _compute_pca_scores(spark, data_dir, network(spark, data_dir))


@empty_on_insufficient_rows(IMAGE_SCORES_SCHEMA)
def image_pca_job_full_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``image_pca_job`` pipeline with 100,352 features per image."""
    return _compute_pca_scores(spark, data_dir, network(spark, data_dir, "wide"))


@empty_on_insufficient_rows(IMAGE_SCORES_SCHEMA)
def pretrained_network_job(
    spark: SparkSession, data_dir: str, pretrained: Network | None = None
) -> DataFrame:
    """Run the ``image_pca_job`` pipeline with a custom network, such as a pretrained, headless ResNet-50.

    If ``pretrained`` is omitted, the network is loaded from ``network.onnx`` in ``data_dir``.
    """
    return _compute_pca_scores(
        spark, data_dir, pretrained or onnx_network(spark, f"{data_dir}/network.onnx")
    )


def _compute_svd_scores(
    spark: SparkSession, data_dir: str, extractor: Network
) -> DataFrame:
    result = run_svd(
        spark, image_store_path(data_dir), extractor, _create_temp_run(spark, data_dir)
    )
    return _expand_scores(result.projection).select("row_no", "f1", "f2", "path")


@empty_on_insufficient_rows(NUMBERED_SCORES_SCHEMA)
def image_svd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each image onto the first two uncentered SVD axes and return the rows exported to CSV."""
    return _compute_svd_scores(spark, data_dir, network(spark, data_dir))


@empty_on_insufficient_rows(NUMBERED_SCORES_SCHEMA)
def image_svd_job_full_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``image_svd_job`` pipeline with 100,352 features per image."""
    return _compute_svd_scores(spark, data_dir, network(spark, data_dir, "wide"))


@empty_on_insufficient_rows(
    "method string, path string, label string, legend_no int, x double, y double, boundary double"
)
def image_plane_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the PCA and SVD jobs and build labelled first-plane plot data from their output files."""
    images_path = image_store_path(data_dir)
    extractor = network(spark, data_dir)
    run = _create_temp_run(spark, data_dir)
    run_pca(spark, images_path, extractor, run)
    run_svd(spark, images_path, extractor, run)
    plane_tables = build_run_plane_tables(
        spark, run.target, images_path, create_scratch_dir(spark)
    )
    points_df = lookup_join(
        plane_tables.points,
        plane_tables.limits.select("output", "boundary"),
        ["output"],
        "path",
    )
    method = (
        F.when(F.col("output").endswith(".csv"), "svd").otherwise("pca").alias("method")
    )
    return points_df.select(method, "path", "label", "legend_no", "x", "y", "boundary")


def size_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the PCA job on each input directory tree and return its status and elapsed time."""
    extractor = network(spark, data_dir)
    summary_df = run_size_sweep(
        spark,
        image_store_path(data_dir),
        extractor,
        _worker_count(spark),
        create_scratch_dir(spark),
    )
    return summary_df.drop("reason")


def _fit_archive_axes(
    spark: SparkSession, data_dir: str, components: int = 2, center: bool = True
) -> PCAFit:
    return fit_axes(read_archive(spark, data_dir), ARCHIVE_WIDTH, components, center)


def _compute_axis_weights(
    spark: SparkSession, data_dir: str, center: bool
) -> DataFrame:
    vectors_path = table_path(data_dir, "feature_vectors")
    return diagnostics.axis_weights(
        spark,
        fit_archive(
            spark, vectors_path, ARCHIVE_WIDTH, create_scratch_dir(spark), 2, center
        ),
    )


@empty_on_insufficient_rows("component int, dim int, weight double, eigenvalue double")
def pca_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA on the archive and return the weights of the first two axes."""
    return _compute_axis_weights(spark, data_dir, center=True).drop("singular_value")


@empty_on_insufficient_rows(
    "component int, dim int, weight double, singular_value double"
)
def svd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an uncentered SVD on the archive and return the weights of the first two axes."""
    return _compute_axis_weights(spark, data_dir, center=False).drop("eigenvalue")


@empty_on_insufficient_rows(
    "image_id bigint, path string, label string, f1 double, f2 double"
)
def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each archived image onto the first two principal axes."""
    vectors_df = read_archive(spark, data_dir, "image_id", "path", "label")
    return _expand_scores(_fit_archive_axes(spark, data_dir).axes.project(vectors_df))


@empty_on_insufficient_rows("image_id bigint, path string, f1 double, f2 double")
def svd_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each archived image onto the first two uncentered SVD axes."""
    vectors_df = read_archive(spark, data_dir, "image_id", "path")
    return _expand_scores(
        _fit_archive_axes(spark, data_dir, center=False).axes.project(vectors_df)
    )


def matrix_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each archived image onto four previously saved axes."""
    return _expand_scores(
        load_archive_axes(spark, data_dir, 4).project(
            read_archive(spark, data_dir, "image_id", "path")
        ),
        4,
    )


def _reduce_maps(spark: SparkSession, data_dir: str, center: bool) -> DataFrame:
    with FeatureMatrix.hold(read_flattened_maps(spark, data_dir), FULL_WIDTH) as matrix:
        return _expand_scores(
            materialize(fit_matrix(matrix, center=center).axes.project(matrix.rows))
        )


@empty_on_insufficient_rows(MAP_SCORES_SCHEMA)
def pca_full_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each full-width feature map onto the first two principal axes."""
    return _reduce_maps(spark, data_dir, center=True)


@empty_on_insufficient_rows(MAP_SCORES_SCHEMA)
def svd_full_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each full-width feature map onto the first two uncentered SVD axes."""
    return _reduce_maps(spark, data_dir, center=False)


@empty_on_insufficient_rows(
    "component int, axis_variance double, weights array<double>"
)
def approx_pca_full_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top 20 principal axes of the full-width feature maps and their variances in a few passes."""
    with FeatureMatrix.hold(read_flattened_maps(spark, data_dir), FULL_WIDTH) as matrix:
        fit = fit_matrix(
            matrix, MANY_COMPONENTS, tolerance=APPROX_TOLERANCE, min_rows=2
        )
    variance = F.element_at(F.lit(np.asarray(fit.variances)), F.col("component"))
    axes_df = fit.axes.to_table(spark, "pca").filter(F.col("component") < fit.count)
    return axes_df.select("component", variance.alias("axis_variance"), "weights")


@empty_on_insufficient_rows(
    "component int, eigenvalue double, variance_share double, cumulative_share double"
)
def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained variance ratios of the archive's top 20 components, to help choose how many to keep."""
    return diagnostics.explained_variance(
        spark, _fit_archive_axes(spark, data_dir, MANY_COMPONENTS)
    )


@empty_on_insufficient_rows(
    "image_id bigint, centre_distance double, residual_2 double, residual_20 double"
)
def pca_reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reconstruction errors with 2 and 20 components, to find poorly represented images in the archive."""
    fit = _fit_archive_axes(spark, data_dir, MANY_COMPONENTS)
    return diagnostics.reconstruction_errors(
        read_archive(spark, data_dir, "image_id"), fit, (2, MANY_COMPONENTS)
    )


def pca_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA per class and project each labelled image onto its class's first two axes."""
    scores_df = diagnostics.project_within_groups(
        read_archive(spark, data_dir, "image_id", "label"), "label", "image_id"
    )
    return _expand_scores(scores_df.select("image_id", "label", "scores"))


@empty_on_insufficient_rows(
    "tree string, n_rows bigint, eigenvalue_1 double, eigenvalue_2 double, cosine_1 double, cosine_2 double"
)
def pca_tree_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each input directory tree's axes with the full archive's, to find a sufficient sample size."""
    vectors_df = read_archive(spark, data_dir, "path").withColumn(
        "tree", extract_tree(F.col("path"))
    )
    return diagnostics.group_stability(vectors_df, "tree").select(
        "tree",
        "n_rows",
        *score_columns(F.col("variances"), 2, "eigenvalue_"),
        *score_columns(F.col("cosines"), 2, "cosine_"),
    )


@empty_on_insufficient_rows(
    "dim int, corr_f1 double, corr_f2 double, plane_share double"
)
def axis_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archived feature's correlation with the first two principal components."""
    return diagnostics.feature_correlations(
        spark, compute_global_moments(read_archive(spark, data_dir))
    )
