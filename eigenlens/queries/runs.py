"""Queries on the artifacts, timings and scalability of previous runs."""

from pyspark.sql import DataFrame, SparkSession

from eigenlens.operators import timings
from eigenlens.plans import analysis, exports
from eigenlens.queries.inputs import output_store_path
from eigenlens.sources.artifacts import read_report_lines, read_store
from eigenlens.sources.tables import read_table, table_path
from eigenlens.storage import create_scratch_dir

SLOW_FACTOR = 1.5

# The largest standard run configuration, whose two charts are the most frequently requested.
CHART_IMAGES, CHART_WORKERS = 512, 3


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_reports")


def gather_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all report files in the output store into one table."""
    return analysis.compact_reports(
        spark, output_store_path(data_dir), create_scratch_dir(spark)
    )


def scan_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all timing report files into one typed table, including each run's start timestamp."""
    return read_report_lines(spark, output_store_path(data_dir)).select(
        "file_path", *timings.RUN_CONFIG_KEY, "elapsed", "run_ts"
    )


def union_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the historical timing table with the newer report files."""
    return timings.union_reports(
        _read_reports(spark, data_dir),
        read_report_lines(spark, output_store_path(data_dir)),
    )


def filter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the runs for the two scalability charts: those with 512 images and those with three workers."""
    runs_df = timings.select_chart_runs(
        union_run_reports(spark, data_dir), CHART_IMAGES, CHART_WORKERS
    )
    return runs_df.select(
        "series", "group_value", "x_value", "elapsed", "origin", "run_id", "run_ts"
    )


def scalability_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build series of elapsed time versus workers per image count, and versus images per worker count."""
    return timings.build_series_lists(
        analysis.report_scalability(
            spark, output_store_path(data_dir), create_scratch_dir(spark)
        )
    )


def scalability_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per data point of both scalability charts, from the timing table and the report files."""
    return timings.build_series_points(
        timings.filter_timed_runs(union_run_reports(spark, data_dir))
    )


def run_artifact_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all runs and flag those with a missing report or incomplete results."""
    return timings.build_run_catalog(read_store(spark, output_store_path(data_dir)))


def export_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each run's elapsed time, timestamp and output names to a CSV directory and return its contents."""
    return exports.export_reports_csv(
        spark,
        table_path(data_dir, "run_reports"),
        f"{create_scratch_dir(spark)}/reports",
    )


def worker_scalability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elapsed time, speedup and parallel efficiency by worker count for each image count."""
    return timings.compute_speedups(_read_reports(spark, data_dir))


def image_scalability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of elapsed time (startup cost plus per-image cost) for each worker count."""
    return timings.fit_linear_costs(_read_reports(spark, data_dir))


def run_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs for every combination of image count and worker count, to show which have no timing yet."""
    return timings.compute_grid_coverage(_read_reports(spark, data_dir))


def slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that took more than ``SLOW_FACTOR`` times the median for their configuration."""
    return timings.find_slow_runs(_read_reports(spark, data_dir), SLOW_FACTOR)
