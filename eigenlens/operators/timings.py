"""Scalability tables built from run reports. A *run configuration* is an (image count, worker count) pair."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eigenlens.functions.stamps import (
    STAMP_PATTERN,
    format_stamp,
    output_names,
    parse_stamp,
    run_name,
)
from eigenlens.functions.vectors import finite_or_null, is_finite
from eigenlens.operators.ordering import compute_exact_median
from eigenlens.operators.skew import lookup_join
from eigenlens.session import get_parallelism
from eigenlens.storage import cached, materialize

RUN_CONFIG_KEY = ("nb_images", "nb_slaves")
REPORT_COLUMNS = ("run_id", *RUN_CONFIG_KEY, "elapsed", "run_ts")
MAX_BROADCAST_COUNTS = 1 << 20

# Each scalability chart holds one configuration column fixed and plots elapsed time against the other.
CHARTS = {"by_workers": RUN_CONFIG_KEY, "by_images": RUN_CONFIG_KEY[::-1]}


def _has_valid_elapsed() -> Column:
    return (F.col("elapsed") > 0) & is_finite(F.col("elapsed"))


def _chart_coordinates(chart: str) -> Column:
    group, x = CHARTS[chart]
    return F.struct(
        F.lit(chart).alias("series"),
        F.col(group).alias("group_value"),
        F.col(x).alias("x_value"),
    )


def filter_timed_runs(reports: DataFrame) -> DataFrame:
    """Keep reports whose image count, worker count and elapsed time are all finite and positive."""
    return reports.filter(
        (F.col("nb_images") > 0) & (F.col("nb_slaves") > 0) & _has_valid_elapsed()
    )


def select_runs(
    reports: DataFrame, nb_images: int | None = None, nb_workers: int | None = None
) -> DataFrame:
    """Filter reports by image count, worker count or both to get the points of one scalability chart."""
    for column, value in zip(RUN_CONFIG_KEY, (nb_images, nb_workers)):
        if value is not None:
            reports = reports.filter(F.col(column) == value)
    return reports


def select_chart_runs(
    reports: DataFrame, nb_images: int | None = None, nb_workers: int | None = None
) -> DataFrame:
    """Select the runs for the chart with a fixed image count, the chart with a fixed worker count, or both.

    Configuration columns become series, group_value and x_value. Rows with invalid elapsed times are kept.
    """
    filters = {
        name: value
        for name, value in zip(CHARTS, (nb_images, nb_workers))
        if value is not None
    }
    if not filters:
        raise ValueError("name an image count or a worker count")
    conditions = {
        name: F.col(CHARTS[name][0]) == value for name, value in filters.items()
    }
    coords = F.array_compact(
        F.array(
            *(
                F.when(cond, _chart_coordinates(name))
                for name, cond in conditions.items()
            )
        )
    )
    return (
        reports.filter(reduce(or_, conditions.values()))
        .select(F.inline(coords), "*")
        .drop(*RUN_CONFIG_KEY)
    )


def union_reports(table: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Union a report table with parsed report file lines by column name, keeping duplicates."""
    combined = table.withColumn("origin", F.lit("table")).unionByName(
        file_lines.withColumn("origin", F.lit("file")), allowMissingColumns=True
    )
    return combined.select("origin", *REPORT_COLUMNS)


def add_output_names(reports: DataFrame) -> DataFrame:
    """Add the run stamp and output names to each distinct run with a non-null configuration and start time."""
    valid_runs = reports.dropna(subset=[*RUN_CONFIG_KEY, "run_ts"]).distinct()
    elapsed = finite_or_null(F.col("elapsed"))
    stamp = format_stamp(F.col("run_ts"))
    stamped = valid_runs.select(
        "run_id", *RUN_CONFIG_KEY, elapsed.alias("elapsed"), stamp.alias("run_stamp")
    )
    return stamped.select(
        "*", *output_names(run_name(*map(F.col, (*RUN_CONFIG_KEY, "run_stamp"))))
    )


def build_series_points(reports: DataFrame) -> DataFrame:
    """Build the points of both scalability charts: elapsed time by worker count and by image count.

    Runs with the same configuration and elapsed time are aggregated into one row and counted in ``n_runs``.
    """
    run_counts = reports.groupBy(*RUN_CONFIG_KEY, "elapsed").agg(
        F.count("*").alias("n_runs")
    )
    return run_counts.select(
        F.inline(F.array(*map(_chart_coordinates, CHARTS))), "elapsed", "n_runs"
    )


def build_series_lists(points: DataFrame) -> DataFrame:
    """Collect the times from ``build_series_points`` into one ascending array per configuration, for plotting.

    Each array has one element per run; use the points directly for configurations with millions of runs.
    """
    time_counts = F.sort_array(
        F.collect_list(F.struct("elapsed", F.col("n_runs").cast("int").alias("n_runs")))
    )
    values = F.flatten(
        F.transform(
            time_counts, lambda entry: F.array_repeat(entry["elapsed"], entry["n_runs"])
        )
    )
    by_workers = points.filter(F.col("series") == "by_workers")
    grouped = by_workers.withColumnsRenamed(
        dict(zip(("group_value", "x_value"), RUN_CONFIG_KEY))
    ).groupBy(*RUN_CONFIG_KEY)
    lists = grouped.agg(F.sum("n_runs").alias("n_runs"), values.alias("elapsed_values"))
    return lists.select(
        F.inline(F.array(*map(_chart_coordinates, CHARTS))), "n_runs", "elapsed_values"
    )


def compute_speedups(reports: DataFrame) -> DataFrame:
    """Compute min, exact median and max time per configuration, plus speedup and efficiency versus one worker."""
    renames = {
        "n": "n_runs",
        "min": "min_elapsed",
        "median": "median_elapsed",
        "max": "max_elapsed",
    }
    stats = compute_exact_median(
        filter_timed_runs(reports), RUN_CONFIG_KEY, "elapsed"
    ).withColumnsRenamed(renames)
    baseline = select_runs(stats, nb_workers=1).select(
        "nb_images", F.col("median_elapsed").alias("alone")
    )
    speedup = F.col("alone") / F.col("median_elapsed")
    joined = stats.join(baseline, "nb_images", "left")
    return joined.withColumns(
        {"speedup": speedup, "efficiency": speedup / F.col("nb_slaves")}
    ).drop("alone")


def fit_linear_costs(reports: DataFrame) -> DataFrame:
    """Estimate startup and per-image cost for each worker count by a least-squares fit of time on image count."""
    images = F.col("nb_images")
    elapsed = F.col("elapsed")
    sizes_differ = F.min(images) < F.max(images)
    times_differ = F.min(elapsed) < F.max(elapsed)
    covariance = F.covar_pop(elapsed, images)
    slope = F.when(
        sizes_differ,
        F.when(times_differ, covariance / F.var_pop(images)).otherwise(0.0),
    )
    r_squared = F.when(
        times_differ, F.try_divide(slope * covariance, F.var_pop(elapsed))
    )
    return (
        filter_timed_runs(reports)
        .groupBy("nb_slaves")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_distinct(images).alias("n_sizes"),
            slope.alias("seconds_per_image"),
            (F.avg(elapsed) - slope * F.avg(images)).alias("startup_seconds"),
            r_squared.alias("r_squared"),
            (F.sum(images) / F.sum(elapsed)).alias("images_per_second"),
        )
    )


def compute_median_times(runs: DataFrame) -> DataFrame:
    """Eagerly compute the timed run count ``n`` and exact ``median`` elapsed time per configuration."""
    with cached(runs.select(*RUN_CONFIG_KEY, "elapsed")) as times:
        return compute_exact_median(times, RUN_CONFIG_KEY, "elapsed").select(
            *RUN_CONFIG_KEY, "n", "median"
        )


def find_slow_runs(reports: DataFrame, factor: float) -> DataFrame:
    """Return runs that took more than ``factor`` times the exact median for their configuration."""
    runs = filter_timed_runs(reports).select(
        "run_id", *RUN_CONFIG_KEY, "run_ts", "elapsed"
    )
    elapsed = F.col("elapsed")
    median = F.col("median")
    return (
        lookup_join(
            runs, compute_median_times(runs.distinct()), RUN_CONFIG_KEY, "run_id"
        )
        .filter(elapsed > factor * median)
        .select(
            *runs.columns,
            median.alias("median_elapsed"),
            (elapsed / median).alias("slowdown"),
        )
        .distinct()
    )


def compute_grid_coverage(
    reports: DataFrame, max_broadcast: int = MAX_BROADCAST_COUNTS
) -> DataFrame:
    """Compute run count, timed run count and latest start time for every configuration, including those never run.

    Only distinct image and worker counts are cross joined. Up to ``max_broadcast`` worker counts are broadcast.
    """
    runs = reports.select(
        "run_id", *RUN_CONFIG_KEY, _has_valid_elapsed().alias("timed"), "run_ts"
    ).distinct()
    stats = materialize(
        runs.groupBy(*RUN_CONFIG_KEY).agg(
            F.count("*").alias("n_runs"),
            F.count_if("timed").alias("n_timed"),
            F.max("run_ts").alias("last_run"),
        )
    )
    sizes, workers = (
        stats.select(column).filter(F.col(column) > 0).distinct()
        for column in RUN_CONFIG_KEY
    )
    join_hint = (
        "broadcast" if workers.count() <= max_broadcast else "shuffle_replicate_nl"
    )
    grid = sizes.repartition(
        get_parallelism(reports.sparkSession), "nb_images"
    ).crossJoin(workers.hint(join_hint))
    return grid.join(stats, list(RUN_CONFIG_KEY), "left").fillna(
        0, ["n_runs", "n_timed"]
    )


def build_run_catalog(store: DataFrame) -> DataFrame:
    """List the runs parsed from a store's file names, with the presence and completion status of their outputs."""
    path = F.col("relative_path")
    run_pattern = rf"[0-9]{{1,9}}_[0-9]{{1,9}}_{STAMP_PATTERN}"
    outputs = store.filter(
        path.rlike(
            rf"\A((report|pca)_{run_pattern}\.csv|results_{run_pattern}/[^/]+)\z"
        )
    )
    kind, nb_images, nb_workers, day, time = (
        F.col("fields")[index] for index in range(5)
    )
    in_results = kind == "results"
    results_state = (
        F.when(F.bool_or(path.endswith("/_SUCCESS")), "complete")
        .when(F.bool_or(in_results), "unfinished")
        .otherwise("none")
    )
    return (
        outputs.withColumn("fields", F.split(F.translate(path, "./", "__"), "_", 6))
        .groupBy(
            nb_images.cast("int").alias("nb_images"),
            nb_workers.cast("int").alias("nb_slaves"),
            F.concat_ws("_", day, time).alias("run_ts"),
        )
        .agg(
            F.bool_or(kind == "report").alias("has_report"),
            F.bool_or(kind == "pca").alias("has_projection"),
            F.count_if(path.endswith(".parquet")).alias("n_result_files"),
            results_state.alias("results_state"),
            F.max("modification_time").alias("last_modified"),
        )
        .withColumn("run_ts", parse_stamp(F.col("run_ts")))
        .filter(F.isnotnull("run_ts"))
    )
