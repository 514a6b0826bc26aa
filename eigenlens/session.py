"""SparkSession builders tuned for image processing. The library also works with any existing session."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every Column operator takes longer than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Concurrent writers let a task write accepted and quarantined rows without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Use RocksDB because the deduplication state holds every event ID seen and would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_TASK_WAVES = 8
MIN_TASK_BYTES = 128 << 20


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit --conf`` override ``DEFAULT_SETTINGS``."""
    spark = (
        SparkSession.builder.appName("eigenlens")
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def build_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # Unix domain sockets avoid TCP's delayed ACK, which adds about 40 ms to every Python task.
        "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
    }
    return build_session({**local_settings, **(settings or {})})


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count needed to saturate the cluster, even before dynamic allocation has scaled it up."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_aggregation_tasks(
    df: DataFrame, min_task_bytes: int = MIN_TASK_BYTES
) -> int:
    """Estimate the task count for a pass over ``df`` in which each task emits one large partial aggregate.

    Large inputs run in several task waves, which limits the delay from a straggler or failed task and leaves
    work for executors added later. The wave count is capped to bound the number of partial aggregates.
    """
    parallelism = get_parallelism(df.sparkSession)
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return parallelism * min(
        MAX_TASK_WAVES, int(size_bytes) // (parallelism * min_task_bytes) + 1
    )
