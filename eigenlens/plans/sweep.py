"""Benchmark image dimensionality reduction on each input size in a store."""

import json
import logging
import time

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.functions.encoded import TOO_LARGE, decode_image
from eigenlens.operators.decomposition import InsufficientRowsError
from eigenlens.operators.inference import Network
from eigenlens.plans.reduction import Run, reduce_by_pca
from eigenlens.sinks.files import write_table
from eigenlens.sources.images import iter_sized_trees
from eigenlens.sources.tables import create_local_df

LOG = logging.getLogger(__name__)

NAME_CLAIM_PATH_TEMPLATE = "_sweep/names/%s"
SUMMARY_SCHEMA = (
    "tree string, nb_images int, n_images bigint, status string, var_f1 double, var_f2 double, "
    "elapsed double, reason string"
)


def _read_sweep_state(spark: SparkSession, path: str) -> str:
    """Read the state a previous sweep saved at ``path``, or return an empty string if there is none."""
    return (
        storage.read_bytes(spark, path).decode() if storage.exists(spark, path) else ""
    )


def _get_or_create_run(
    spark: SparkSession, state_dir: str, target: str, size: int, nb_workers: int
) -> Run:
    """Get or create a tree's run. Its stamp persists across restarts, so a retry overwrites the previous attempt."""
    if stamp := _read_sweep_state(spark, f"{state_dir}/stamp"):
        return Run(target, size, nb_workers, stamp)
    # data_16 and data_016 have the same size, and their run names must not collide even if the first fails.
    while storage.exists(
        spark, (run := Run(target, size, nb_workers)).output(NAME_CLAIM_PATH_TEMPLATE)
    ):
        time.sleep(0.1)
    storage.write_bytes(spark, run.output(NAME_CLAIM_PATH_TEMPLATE))
    storage.write_bytes(spark, f"{state_dir}/stamp", run.stamp.encode())
    return run


def _count_images(files: DataFrame) -> int | None:
    """Count a failed run's valid images, including oversized ones. Return None if the files cannot be read."""
    reason = decode_image(files.sparkSession, F.col("content"))["reason"]
    try:
        return files.filter(F.coalesce(reason == TOO_LARGE, F.lit(True))).count()
    except (PySparkException, Py4JJavaError):
        LOG.exception("the images of the failed run could not be counted")
        return None


def _try_run_pca(images: DataFrame, network: Network, run: Run) -> dict:
    try:
        result = reduce_by_pca(images, network, run, 2, time.perf_counter())
    except InsufficientRowsError as error:
        return {"status": "failed", "n_images": error.count, "reason": str(error)}
    except (ArithmeticError, ValueError, PySparkException, Py4JJavaError) as error:
        LOG.exception("the run on %d images failed", run.nb_images)
        return {
            "status": "failed",
            "n_images": _count_images(images),
            "reason": str(error),
        }
    variance_exprs = (
        F.var_samp(F.col("scores")[axis]).alias(f"var_f{axis + 1}") for axis in range(2)
    )
    variances = result.projection.agg(*variance_exprs).collect()[0].asDict()
    return {
        "status": "ok",
        "n_images": result.fit.count,
        "elapsed": result.elapsed,
        **variances,
    }


def run_size_sweep(
    spark: SparkSession, store_root: str, network: Network, nb_workers: int, target: str
) -> DataFrame:
    """Run the PCA job on each ``data_<n>`` tree, smallest first, and write one row per tree to ``sweep_summary``.

    Runs execute sequentially so they do not compete for cluster resources while being timed. Failed trees are
    recorded with the failure reason and retried on restart; completed trees are skipped.
    """
    rows = []
    for tree, size, images in iter_sized_trees(spark, store_root):
        state_dir = f"{target}/_sweep/{nb_workers}/{tree}"
        result = json.loads(_read_sweep_state(spark, f"{state_dir}/finished") or "{}")
        if not result:
            result = _try_run_pca(
                images,
                network,
                _get_or_create_run(spark, state_dir, target, size, nb_workers),
            )
            if result["status"] == "ok":
                storage.write_bytes(
                    spark, f"{state_dir}/finished", json.dumps(result).encode()
                )
        rows.append({"tree": tree, "nb_images": size, **result})
    return write_table(
        create_local_df(spark, rows, SUMMARY_SCHEMA).coalesce(1),
        f"{target}/sweep_summary_{nb_workers}",
    )
