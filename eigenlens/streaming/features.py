"""Streaming jobs over newly extracted feature vectors. Late rows are attributed to their extraction day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eigenlens.operators.axes import Axes
from eigenlens.operators.decomposition import MIN_ROWS, fit_moments
from eigenlens.operators.diagnostics import variance_history
from eigenlens.operators.features import filter_valid_vectors
from eigenlens.operators.moments import (
    merge_moments,
    compute_partial_moments,
    reduce_moments,
)
from eigenlens.sinks.files import write_table
from eigenlens.sinks.merged import BucketedTable, aggregate_by
from eigenlens.streaming.batches import start

DAY_COLUMN = "extraction_day"
POSITIONS_SCHEMA = (
    f"{DAY_COLUMN} date, label string, n_rows bigint, sum_f1 double, sum_f2 double"
)
MOMENTS_SCHEMA = f"{DAY_COLUMN} date, moments binary"


def _with_extraction_day(vectors_df: DataFrame, n_features: int) -> DataFrame:
    return filter_valid_vectors(vectors_df, n_features).withColumn(
        DAY_COLUMN, F.col("extracted_at").cast("date")
    )


def _positions_table(spark: SparkSession, target: str) -> BucketedTable:
    return BucketedTable(
        spark, f"{target}/positions", POSITIONS_SCHEMA, F.col(DAY_COLUMN)
    )


def maintain_class_positions(
    vectors_df: DataFrame, axes: Axes, target: str, interval: str | None = None
) -> StreamingQuery:
    """Append each row's scores to ``<target>/projection``, and sum them per day and class in ``<target>/positions``."""
    measures = {
        "n_rows": F.lit(1).cast("bigint"),
        "sum_f1": F.col("scores")[0],
        "sum_f2": F.col("scores")[1],
    }
    merge_strategy = aggregate_by(
        [DAY_COLUMN, "label"], **{name: F.sum(name) for name in measures}
    )

    def process_batch(scores_df: DataFrame, batch_id: int) -> None:
        write_table(scores_df, f"{target}/projection/batch={batch_id}")
        changes_df = scores_df.withColumns(measures).select(
            DAY_COLUMN, "label", *measures
        )
        _positions_table(scores_df.sparkSession, target).merge(
            changes_df, merge_strategy, batch_id
        )

    return start(
        axes.project(_with_extraction_day(vectors_df, axes.weights.shape[1])),
        process_batch,
        target,
        interval,
    )


def read_class_positions(spark: SparkSession, target: str) -> DataFrame:
    """Return each class's daily centroid on the first two components."""
    means = (
        (F.col(f"sum_{axis}") / F.col("n_rows")).alias(f"mean_{axis}")
        for axis in ("f1", "f2")
    )
    return (
        _positions_table(spark, target)
        .read()
        .select(DAY_COLUMN, "label", "n_rows", *means)
    )


def _daily_moments_table(spark: SparkSession, target: str) -> BucketedTable:
    return BucketedTable(spark, f"{target}/moments", MOMENTS_SCHEMA, F.col(DAY_COLUMN))


def maintain_axes(
    vectors_df: DataFrame,
    n_features: int,
    target: str,
    components: int = 2,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the principal axes of all rows seen so far in ``<target>/axes``, as basis "pca".

    Each micro-batch is merged into per-day moments, so no row is read twice and the axes are exact.
    """

    def process_batch(partial_moments_df: DataFrame, batch_id: int) -> None:
        table = _daily_moments_table(partial_moments_df.sparkSession, target)
        table.merge(
            partial_moments_df,
            lambda existing_df, changes_df: merge_moments(
                existing_df.unionByName(changes_df), DAY_COLUMN
            ),
            batch_id,
        )
        total_moments = reduce_moments(table.read())
        if total_moments and total_moments.count >= MIN_ROWS:
            fit_moments(total_moments, components).axes.save(
                partial_moments_df.sparkSession, f"{target}/axes", "pca"
            )

    return start(
        compute_partial_moments(
            _with_extraction_day(vectors_df, n_features), DAY_COLUMN
        ),
        process_batch,
        target,
        interval,
    )


def read_variance_history(
    spark: SparkSession, target: str, components: int = 2
) -> DataFrame:
    """Return the daily history of the total variance and the variances of the leading components."""
    return variance_history(
        _daily_moments_table(spark, target).read(), DAY_COLUMN, components
    )
