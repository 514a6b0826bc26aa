"""Shared helpers for loading query inputs from a data directory."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from eigenlens.operators.axes import Axes
from eigenlens.operators.batches import SPARSE, Layout
from eigenlens.operators.decomposition import InsufficientRowsError
from eigenlens.operators.features import flatten_maps, filter_valid_vectors
from eigenlens.operators.inference import Network
from eigenlens.sources.networks import layered_network
from eigenlens.sources.tables import create_empty_df, read_table, table_path

ARCHIVE_WIDTH = 128

Query = Callable[..., DataFrame]


def image_store_path(data_dir: str) -> str:
    return table_path(data_dir, "image_files")


def output_store_path(data_dir: str) -> str:
    return table_path(data_dir, "run_artifacts")


def network(spark: SparkSession, data_dir: str, name: str = "compact") -> Network:
    return layered_network(read_table(spark, data_dir, "model_layers"), name)


def read_archive(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``columns`` and ``features`` from the valid rows of the feature archive."""
    return filter_valid_vectors(
        read_table(spark, data_dir, "feature_vectors"), ARCHIVE_WIDTH
    ).select(*columns, "features")


def load_archive_axes(spark: SparkSession, data_dir: str, components: int) -> Axes:
    saved_axes = read_table(spark, data_dir, "saved_axes")
    return Axes.from_table(saved_axes, "archive", components).require_width(
        ARCHIVE_WIDTH
    )


def read_flattened_maps(
    spark: SparkSession, data_dir: str, layout: Layout = SPARSE
) -> DataFrame:
    return flatten_maps(read_table(spark, data_dir, "feature_maps"), layout=layout)


def empty_on_insufficient_rows(schema: str) -> Callable[[Query], Query]:
    """Decorate a query to return an empty DataFrame with ``schema`` when there are too few rows to fit its model."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return query(spark, *args, **kwargs)
            except InsufficientRowsError:
                return create_empty_df(spark, schema)

        return wrapper

    return decorator
