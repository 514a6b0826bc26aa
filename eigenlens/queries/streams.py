"""Queries that run a streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens.functions.vectors import score_columns
from eigenlens.plans.learning import train_final_model
from eigenlens.queries.inputs import (
    ARCHIVE_WIDTH,
    load_archive_axes,
    empty_on_insufficient_rows,
    image_store_path,
    network,
    output_store_path,
)
from eigenlens.sources.artifacts import read_report_lines
from eigenlens.sources.tables import stream_parquet, table_path
from eigenlens.storage import create_scratch_dir
from eigenlens.streaming import features, reports, uploads


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), name)


def stream_featurize_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate upload events and extract features from each uploaded image."""
    output_dir = create_scratch_dir(spark)
    events_df = _read_stream(spark, data_dir, "image_uploads")
    uploads.featurize_uploads(
        events_df, network(spark, data_dir), output_dir
    ).awaitTermination()
    return uploads.read_upload_features(spark, output_dir)


@empty_on_insufficient_rows(
    "event_id bigint, path string, event_time timestamp_ntz, label string, predicted_label string"
)
def classify_uploads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the image store, save it and predict the class of each uploaded image."""
    output_dir = create_scratch_dir(spark)
    extractor = network(spark, data_dir)
    model = train_final_model(
        spark, image_store_path(data_dir), extractor, create_scratch_dir(spark)
    )
    uploads.classify_uploads(
        _read_stream(spark, data_dir, "image_uploads"), extractor, model, output_dir
    ).awaitTermination()
    return uploads.read_upload_predictions(spark, output_dir).drop("confidence")


def stream_image_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded files that remain after applying all put and delete events."""
    output_dir = create_scratch_dir(spark)
    uploads.maintain_catalog(
        _read_stream(spark, data_dir, "image_uploads"), output_dir
    ).awaitTermination()
    return uploads.read_catalog(spark, output_dir)


def stream_upload_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate upload events by class and hourly window, including a count of late arrivals."""
    output_dir = create_scratch_dir(spark)
    uploads.maintain_windows(
        _read_stream(spark, data_dir, "image_uploads"), output_dir
    ).awaitTermination()
    return uploads.read_windows(spark, output_dir)


def stream_class_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's daily centroid on two saved axes, to monitor drift."""
    output_dir = create_scratch_dir(spark)
    vectors_df = _read_stream(spark, data_dir, "feature_vectors")
    features.maintain_class_positions(
        vectors_df, load_archive_axes(spark, data_dir, 2), output_dir
    ).awaitTermination()
    return features.read_class_positions(spark, output_dir)


def stream_pca_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how the archive's total variance and top eigenvalues converge as daily data accumulates."""
    output_dir = create_scratch_dir(spark)
    features.maintain_axes(
        _read_stream(spark, data_dir, "feature_vectors"), ARCHIVE_WIDTH, output_dir
    ).awaitTermination()
    history_df = features.read_variance_history(spark, output_dir)
    return history_df.select(
        "*", *score_columns(F.col("variances"), 2, "eigenvalue_")
    ).drop("variances")


def stream_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate elapsed times per run configuration from all available report files."""
    output_dir = create_scratch_dir(spark)
    lines_df = read_report_lines(spark, output_store_path(data_dir), streaming=True)
    reports.maintain_timings(lines_df, output_dir).awaitTermination()
    return reports.read_timings(spark, output_dir)
