"""Jobs that export projections and timings to files. Each reads back and returns what it wrote."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens.functions.vectors import all_finite
from eigenlens.operators.axes import Axes
from eigenlens.operators.features import filter_valid_vectors
from eigenlens.operators.ordering import add_row_numbers
from eigenlens.operators.points import deduplicate_points
from eigenlens.operators.timings import add_output_names
from eigenlens.sinks import files
from eigenlens.sources.archives import read_features
from eigenlens.sources.tables import read_parquet


def export_scores_csv(
    spark: SparkSession,
    vectors_path: str,
    axes: Axes,
    target: str,
    key: str | None = None,
) -> DataFrame:
    """Project a feature table onto ``axes`` and overwrite ``target`` with CSV rows numbered by path, then key."""
    components, width = axes.weights.shape
    vectors, key = read_features(spark, vectors_path, width, key)
    scores = axes.project(filter_valid_vectors(vectors.drop("label"), width))
    files.write_projection_csv(
        add_row_numbers(scores, list(dict.fromkeys(["path", key]))), target, components
    )
    return files.read_projection_csv(spark, target, components)


def export_points_parquet(
    spark: SparkSession, points_path: str, target: str
) -> DataFrame:
    """Overwrite ``target`` with the deduplicated saved points that have at least two scores, all finite."""
    scores = F.col("scores")
    points = read_parquet(spark, points_path, "projected_points")
    valid_points = points.filter((F.array_size(scores) >= 2) & all_finite(scores))
    return files.write_projection_parquet(deduplicate_points(valid_points), target)


def export_reports_csv(
    spark: SparkSession, reports_path: str, folder: str
) -> DataFrame:
    """Append runs not yet exported to ``folder``, with their run stamps and output names."""
    return files.append_new_csv(
        add_output_names(read_parquet(spark, reports_path, "run_reports")),
        folder,
        "run_id",
    )
