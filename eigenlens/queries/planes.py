"""Queries that read and export saved projections and build their plot data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens.functions.vectors import score_columns
from eigenlens.operators import planes, separation
from eigenlens.plans import analysis, exports
from eigenlens.queries.inputs import load_archive_axes, output_store_path
from eigenlens.sources.tables import read_table, table_path
from eigenlens.storage import create_scratch_dir

AXIS_PAIRS = ((0, 1), (2, 3))

# Viewport covering the typical range of uncentered scores on the first plane.
VIEWS = {planes.FIRST_PLANE: planes.View(x_limits=(170, 420), y_limits=(-300, 400))}


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "projected_points")


def scan_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all projection files, in any of the three supported layouts, into one table of points."""
    points_df = analysis.consolidate_projections(
        spark, output_store_path(data_dir), create_scratch_dir(spark)
    )
    x = F.col("scores")[0].alias("x")
    y = F.col("scores")[1].alias("y")
    return points_df.select("file_path", "layout", "row_no", x, y, "path", "label")


def factorial_plane_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each projection file's first-plane points with their label, legend number and visibility flag."""
    return analysis.build_plane_tables(
        spark, output_store_path(data_dir), create_scratch_dir(spark), views=VIEWS
    ).drop("plane")


def export_projection_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive's scores on two saved axes to CSV with a contiguous index and return the written rows."""
    vectors_path = table_path(data_dir, "feature_vectors")
    axes = load_archive_axes(spark, data_dir, 2)
    exported_df = exports.export_scores_csv(
        spark, vectors_path, axes, create_scratch_dir(spark)
    )
    return exported_df.select("row_no", *score_columns(F.col("scores"), 2), "path")


def export_projection_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all valid points to Parquet with a vector column and return the written rows."""
    exported_df = exports.export_points_parquet(
        spark, table_path(data_dir, "projected_points"), create_scratch_dir(spark)
    )
    return exported_df.withColumnRenamed("scores", "pca_features")


def attach_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing point paths from the run manifests by row number and flag unmatched rows."""
    return planes.reconcile_with_manifests(
        _read_points(spark, data_dir), read_table(spark, data_dir, "run_manifests")
    )


def label_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point with its class label and its first four scores as columns."""
    return planes.label_points(_read_points(spark, data_dir), components=4)


def factorial_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's coordinates on the F1_F2 and F3_F4 planes, with its class label and name."""
    return planes.build_scatter_points(_read_points(spark, data_dir), AXIS_PAIRS)


def class_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's centroid and bounding box per run and plane."""
    return planes.compute_class_extents(_read_points(spark, data_dir), AXIS_PAIRS)


def plane_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plane's axis limits and count the points within them."""
    return planes.compute_axis_limits(_read_points(spark, data_dir), AXIS_PAIRS, VIEWS)


def class_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's classes in legend order."""
    return planes.build_run_legends(_read_points(spark, data_dir))


def plane_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each run's first plane into grid cells with their most frequent class, for plotting large datasets."""
    return planes.build_density_grid(_read_points(spark, data_dir), cell_side=10)


def class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class separation on each run's first plane."""
    return separation.compute_class_separation(_read_points(spark, data_dir))


def class_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possibly mislabelled images that lie far from their class centroid on the first plane."""
    return separation.find_outliers(_read_points(spark, data_dir), radii=2.5)


def axis_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom five images on each run's first two axes, to help interpret the axes."""
    return planes.find_axis_extremes(
        _read_points(spark, data_dir), components=2, count=5
    )


def repeat_run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each image's coordinates are consistent across repeated runs."""
    return planes.compute_run_agreement(_read_points(spark, data_dir), tolerance=0.0001)


def approx_axis_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's score quantiles for use as outlier-robust axis limits."""
    return planes.estimate_axis_quantiles(_read_points(spark, data_dir))


def approx_distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct images and runs per class."""
    return planes.estimate_distinct_counts(_read_points(spark, data_dir))


def plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a stratified sample of up to 25 points per run and class, keeping rare classes visible in scatter plots."""
    return planes.sample_classes(_read_points(spark, data_dir), size=25)
