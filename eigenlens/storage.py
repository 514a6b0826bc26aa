"""Helpers for the shared checkpoint directory and small-file I/O on any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as file scans report it: absolute, with a scheme and no trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subdirectories of ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return [
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    ]


def read_bytes(spark: SparkSession, path: str, max_bytes: int = 1 << 20) -> bytes:
    """Read a file's content, raising ``ValueError`` if it is larger than ``max_bytes``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    size = fs.getFileStatus(hadoop_path).getLen()
    if size > max_bytes:
        raise ValueError(f"{path} has {size} bytes; at most {max_bytes} are allowed")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors reach and none takes with it.

    Only a local session may leave the setting out; it then gets a temporary folder until it ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="eigenlens-")
        fs, hadoop_path = _get_fs_and_path(spark, checkpoint_dir)
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the checkpoint directory. It is deleted when the application exits."""
    path = f"{get_checkpoint_dir(spark)}/eigenlens-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving partitioning and row order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, for compression and column pruning.

    Use this for iterative joins. A checkpoint keeps its plan's size estimate, which every join multiplies
    until planning takes longer than execution; a table reports its actual size.
    """
    path = f"{create_scratch_dir(rows.sparkSession)}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def collect_model(rows: DataFrame, row_bytes: Column, max_bytes: int) -> pa.Table:
    """Collect a saved model as an Arrow table, raising ``ValueError`` if it is larger than ``max_bytes``.

    The size is computed on the executors before any model rows are collected.
    """
    size = rows.coalesce(1).agg(F.sum(row_bytes.cast("bigint"))).collect()[0][0] or 0
    if size > max_bytes:
        raise ValueError(
            f"the model has {size} bytes; at most {max_bytes} can be broadcast"
        )
    return rows.toArrow()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disk for the duration of a ``with`` block. Lost partitions are recomputed.

    Wide rows would fragment the heap; on disk, the page cache serves them nearly as fast.
    """
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()
