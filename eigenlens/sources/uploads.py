"""Read an image store's put and delete events so they can be selected without shuffling their payloads.

An event may have many duplicates. ``origin`` identifies one copy by file and row index, so a job can select
copies using only the metadata columns and then fetch exactly those rows from the source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens.operators.skew import lookup_join
from eigenlens.sources.tables import (
    LARGE_ROW_SCAN_SETTINGS,
    SCHEMAS,
    scan_with_settings,
)

# Broadcast limit: about four million keys, or terabytes of photos. Above it, the payloads are shuffled once.
MAX_SELECTION_BYTES = 256 << 20


def origin() -> Column:
    return F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("origin")


def read_uploads(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read upload events from one or more Parquet files or directories, adding an ``origin`` column."""
    source_paths = [paths] if isinstance(paths, str) else paths
    return scan_with_settings(
        spark,
        LARGE_ROW_SCAN_SETTINGS,
        lambda reader: reader.schema(SCHEMAS["image_uploads"])
        .parquet(*source_paths)
        .select("*", origin()),
    )


def fetch_selected_uploads(uploads_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the rows of ``uploads_df`` that match ``selected_df`` on ``event_id`` and ``origin``."""
    join_keys = ["event_id", "origin"]
    return lookup_join(
        uploads_df,
        selected_df.select(join_keys),
        join_keys,
        "origin",
        max_broadcast_bytes=MAX_SELECTION_BYTES,
    )
