"""Convert a directory tree into a listing table that all other jobs can read instead of the tree."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.sinks.files import write_table
from eigenlens.sources.folders import list_files


def list_store(
    spark: SparkSession, root: str, target: str, prefix: str | None = None
) -> DataFrame:
    """Overwrite ``target`` with one row per file under ``root``, including empty and hidden files, and return it.

    Each row has path, modification_time, length, the raw bytes as ``content`` and, if valid UTF-8, the text as
    ``body``, so the table works as both an image store and an output store. Each path is ``prefix`` plus the
    file's path relative to the root. The default prefix uses the root as the bucket, ``store://<root name>/``;
    if the root directly contains class folders, pass a prefix like ``store://bucket/tree/``. ``target`` must
    end in ``.parquet`` for other jobs to recognize it as a listing.
    """
    prefix = (
        prefix or f"store://{storage.qualify_path(spark, root).rpartition('/')[2]}/"
    )
    listing = list_files(spark, root).select(
        F.concat(F.lit(prefix), "relative_path").alias("path"),
        "modification_time",
        "length",
        "content",
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )
    return write_table(listing, target, bulky=True)
