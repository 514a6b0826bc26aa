"""Jobs that process the timing reports and saved projections in the output store of previous runs."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.functions.paths import LABEL_SEGMENT, file_name
from eigenlens.operators.planes import (
    FIRST_PLANE,
    AxisPair,
    View,
    is_visible,
    build_legend,
    explode_planes,
    compute_plane_limits,
)
from eigenlens.operators.skew import lookup_join
from eigenlens.operators.timings import select_chart_runs, build_series_points
from eigenlens.sinks.files import (
    read_projection_csv,
    read_projection_parquet,
    write_table,
)
from eigenlens.sinks.merged import BucketedTable, estimate_bucket_count, upsert_by
from eigenlens.sinks.quarantine import write_with_quarantine
from eigenlens.sources.artifacts import (
    read_projection_lines,
    read_report_lines,
    read_store,
)
from eigenlens.sources.images import resolve_image_label

COMPACTED_REPORTS_SCHEMA = "path string, file_name string, modification_time timestamp_ntz, body string, n_bytes bigint"
RUN_OUTPUT_PATTERN = r"results_.*|pca_.*\.csv"


def compact_reports(
    spark: SparkSession, store_root: str, target: str, buckets: int | None = None
) -> DataFrame:
    """Compact all ``report_*`` files in a store into one bucketed table and return it.

    Reruns upsert only new and changed files. Reports deleted from the store are retained. Unless ``buckets``
    is given, the bucket count is estimated from the total report size on the initial load.
    """
    reports = read_store(spark, store_root, "report_").select(
        "path",
        file_name(F.col("path")).alias("file_name"),
        "modification_time",
        "body",
        F.octet_length("body").cast("bigint").alias("n_bytes"),
    )
    table = BucketedTable(spark, target, COMPACTED_REPORTS_SCHEMA, F.col("path"))
    if table.n_merges():
        row_hash = F.xxhash64("modification_time", "body", "n_bytes").alias("state")
        changed = reports.select("*", row_hash).join(
            table.read().select("path", row_hash), ["path", "state"], "left_anti"
        )
        table.merge(storage.materialize(changed.drop("state")), upsert_by("path"))
    else:
        total_bytes = F.sum(F.octet_length("path") + F.zeroifnull("n_bytes"))
        buckets = buckets or estimate_bucket_count(
            reports.agg(total_bytes).first()[0] or 0
        )
        BucketedTable(
            spark, target, COMPACTED_REPORTS_SCHEMA, F.col("path"), buckets
        ).merge(reports, lambda _, new: new)
    return table.read()


def report_scalability(
    spark: SparkSession,
    report_root: str,
    target: str,
    nb_images: int | None = None,
    nb_workers: int | None = None,
) -> DataFrame:
    """Write the points of both scalability charts to ``<target>/series``, partitioned by series, and return them.

    Parsed report lines are written to ``<target>/lines``, with invalid lines quarantined.
    If ``nb_images`` or ``nb_workers`` is given, the runs for that chart are also written to ``<target>/chart``.
    """
    lines = read_report_lines(spark, report_root).drop("modification_time")
    reports = write_with_quarantine(lines, f"{target}/lines")
    if (nb_images, nb_workers) != (None, None):
        write_table(
            select_chart_runs(reports.drop("line"), nb_images, nb_workers),
            f"{target}/chart",
        )
    return write_table(
        build_series_points(reports), f"{target}/series", partition_by="series"
    )


def consolidate_projections(
    spark: SparkSession, store_root: str, target: str
) -> DataFrame:
    """Write the points of all saved projections and maps to one table, regardless of file layout."""
    return write_with_quarantine(read_projection_lines(spark, store_root), target)


def build_plane_tables(
    spark: SparkSession,
    store_root: str,
    target: str,
    pairs: Sequence[AxisPair] = (FIRST_PLANE,),
    views: Mapping[AxisPair, View] | None = None,
    components: int = 2,
    label_segment: int = LABEL_SEGMENT,
) -> DataFrame:
    """Label the points of every ``;F1;F2;Path`` projection and emit their coordinates for each plane in ``pairs``.

    Writes ``lines`` (with quarantined rows), ``legends`` and ``points`` under ``target``, and returns the points.
    """
    lines = read_projection_lines(
        spark, store_root, components, label_segment, layouts=["wide"]
    )
    parsed = write_with_quarantine(lines.drop("layout"), f"{target}/lines")
    legends = write_table(build_legend(parsed, "file_path"), f"{target}/legends")
    with_legend = lookup_join(
        parsed, legends.drop("n_points"), ["file_path", "label"], "row_no", "left"
    )
    points = explode_planes(with_legend, pairs).withColumn(
        "visible", is_visible(views or {})
    )
    columns = [
        "file_path",
        "row_no",
        "plane",
        "x",
        "y",
        "path",
        "label",
        "legend_no",
        "visible",
    ]
    return write_table(points.select(*columns), f"{target}/points")


class PlaneTables(NamedTuple):
    """The tables written for class plots. Their ``output`` column identifies the source run output."""

    points: DataFrame
    legends: DataFrame
    limits: DataFrame


def list_run_outputs(spark: SparkSession, location: str) -> list[str]:
    """List the ``results_<run>`` and ``pca_<run>.csv`` folders directly under ``location``, or itself if it is one."""
    location = location.rstrip("/")
    if re.fullmatch(RUN_OUTPUT_PATTERN, location.rpartition("/")[2]):
        return [location]
    names = (
        storage.list_subfolders(spark, location)
        if storage.exists(spark, location)
        else []
    )
    if not (
        outputs := [
            f"{location}/{name}"
            for name in sorted(names)
            if re.fullmatch(RUN_OUTPUT_PATTERN, name)
        ]
    ):
        raise FileNotFoundError(f"{location} holds no output of a run")
    return outputs


def _read_output(spark: SparkSession, output: str) -> DataFrame:
    if not storage.exists(spark, f"{output}/_SUCCESS"):
        raise FileNotFoundError(f"the output {output} is missing or unfinished")
    reader = read_projection_csv if output.endswith(".csv") else read_projection_parquet
    return reader(spark, output).select(
        F.lit(output.rpartition("/")[2]).alias("output"), "path", "scores"
    )


def build_run_plane_tables(
    spark: SparkSession,
    outputs: str,
    image_root: str,
    target: str,
    pairs: Sequence[AxisPair] = (FIRST_PLANE,),
    views: Mapping[AxisPair, View] | None = None,
) -> PlaneTables:
    """Build plot tables from ``run_pca`` and ``run_svd`` outputs for each plane in ``pairs``, labelled by class folder.

    ``outputs`` is a single run output or the output folder of runs on ``image_root``. Labels are resolved
    relative to that root, so they do not depend on its location. Writes ``points``, ``legends`` and
    ``limits`` under ``target``. Raises ``FileNotFoundError`` if an output is missing or incomplete.
    """
    scores = reduce(
        DataFrame.union,
        (_read_output(spark, output) for output in list_run_outputs(spark, outputs)),
    )
    labelled = scores.withColumn(
        "label", resolve_image_label(spark, image_root, F.col("path"))
    )
    legends = write_table(build_legend(labelled, "output"), f"{target}/legends")
    with_legend = lookup_join(
        labelled, legends.drop("n_points"), ["output", "label"], "path", "left"
    )
    exploded = explode_planes(with_legend, pairs).select(
        "output", "plane", "path", "label", "legend_no", "x", "y"
    )
    points = write_table(
        exploded.withColumn("visible", is_visible(views or {})), f"{target}/points"
    )
    return PlaneTables(
        points,
        legends,
        write_table(
            compute_plane_limits(points, "output", views or {}), f"{target}/limits"
        ),
    )
