"""Read directory trees as DataFrames with one row per file."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.functions.jvm import call_java_udf
from eigenlens.session import MAX_TASK_WAVES, get_parallelism
from eigenlens.sources.tables import (
    create_file_stream_reader,
    scan_with_settings,
    create_local_df,
)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# The default open cost limits a task to 32 files, however small they are.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}

# Target input size per task, and the estimated cost of opening a file (128 kB).
TASK_BYTES, OPENING_BYTES = 128 << 20, 128 << 10

_LISTING_RESULT_SCHEMA = "entries array<struct<path: string, is_folder: boolean, length: bigint, millis: bigint>>, content binary"


def _relative_path(spark: SparkSession, root: str) -> Column:
    return F.substr("path", F.lit(len(storage.qualify_path(spark, root)) + 2)).alias(
        "relative_path"
    )


def _to_utc_timestamp_ntz(timestamp: Column) -> Column:
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def read_folder(
    spark: SparkSession, root: str, glob: str = "*", streaming: bool = False
) -> DataFrame:
    """Recursively read files whose name matches ``glob`` as path, relative_path, modification_time, length and content.

    Spark skips empty and hidden files, and opens a file only if ``content`` is selected.
    """
    read_options = {
        "format": "binaryFile",
        "schema": BINARY_FILE_SCHEMA,
        "recursiveFileLookup": True,
        "pathGlobFilter": glob,
    }
    if streaming:
        files_df = create_file_stream_reader(spark).load(root, **read_options)
    else:
        files_df = scan_with_settings(
            spark, SMALL_FILE_SETTINGS, lambda reader: reader.load(root, **read_options)
        )
    return files_df.select(
        "path",
        _relative_path(spark, root),
        _to_utc_timestamp_ntz(F.col("modificationTime")).alias("modification_time"),
        "length",
        "content",
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files, including empty and hidden ones, with the same columns as ``read_folder``.

    Executors traverse the tree breadth-first, with each level's directories split across tasks, so the
    listing is never collected on one node. A file is opened only if ``content`` is selected.
    """

    def read_path(is_folder: bool) -> Column:
        return call_java_udf(
            spark,
            "StoreReader",
            _LISTING_RESULT_SCHEMA,
            F.col("path"),
            F.lit(is_folder),
        )

    folders_df = create_local_df(
        spark, [{"path": storage.qualify_path(spark, root)}], "path string"
    )
    n_folders = 1
    level_dfs, total_bytes = [], 0
    while n_folders:
        repartitioned_df = folders_df.select("path").repartition(
            min(n_folders, MAX_TASK_WAVES * get_parallelism(spark)), "path"
        )
        level_dfs.append(
            storage.materialize(
                repartitioned_df.select(F.inline(read_path(True)["entries"]))
            )
        )
        n_folders, level_bytes = (
            level_dfs[-1]
            .agg(F.count_if("is_folder"), F.sum(F.col("length") + OPENING_BYTES))
            .first()
        )
        folders_df = level_dfs[-1].filter("is_folder")
        total_bytes = total_bytes + (level_bytes or 0)
    files_df = reduce(DataFrame.union, level_dfs).filter(~F.col("is_folder"))
    return files_df.repartition(
        max(get_parallelism(spark), total_bytes // TASK_BYTES), "path"
    ).select(
        "path",
        _relative_path(spark, root),
        _to_utc_timestamp_ntz(F.timestamp_millis("millis")).alias("modification_time"),
        "length",
        read_path(False)["content"].alias("content"),
    )
