"""Factorial plane tables for scatter plots of saved projections.

A point has a ``path`` and ``scores``, and may have duplicate rows. Each operator selects only the data
it needs before deduplicating.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eigenlens.functions.paths import file_name, extract_label
from eigenlens.functions.vectors import is_finite, score_at, score_columns
from eigenlens.operators.batches import blocks
from eigenlens.operators.points import (
    POINT_KEY,
    group_by_bitmap_word,
    count_distinct_points,
    deduplicate_points,
    bitmap_cardinality,
    bitmap_agg,
)

AxisPair = tuple[int, int]
Limits = tuple[float, float]

FIRST_PLANE = (0, 1)
BOUNDARY_MARGIN = 1.1


@dataclass(frozen=True)
class View:
    """The visible region of a plane. An axis without limits is unbounded."""

    x_limits: Limits | None = None
    y_limits: Limits | None = None

    def shows(self, x: Column, y: Column) -> Column:
        """Return whether a point lies within the limits, inclusive."""
        within_x = x.between(*self.x_limits) if self.x_limits else F.lit(True)
        within_y = y.between(*self.y_limits) if self.y_limits else F.lit(True)
        return within_x & within_y


def plane_name(pair: AxisPair) -> str:
    return f"F{pair[0] + 1}_F{pair[1] + 1}"


def _case_by_plane(
    values_by_plane: Mapping[AxisPair, Column], default: Column
) -> Column:
    cases = (
        F.when(F.col("plane") == plane_name(pair), value)
        for pair, value in values_by_plane.items()
    )
    return F.coalesce(*cases, default)


def is_visible(viewports: Mapping[AxisPair, View]) -> Column:
    """Return whether a row's x and y lie within its plane's viewport, or true if the plane has none."""
    return _case_by_plane(
        {
            pair: viewport.shows(F.col("x"), F.col("y"))
            for pair, viewport in viewports.items()
        },
        F.lit(True),
    )


def explode_planes(df: DataFrame, pairs: Sequence[AxisPair]) -> DataFrame:
    """Explode ``scores`` into plane, x and y, with one row per zero-based axis pair that has two finite scores."""
    if not pairs or min(map(min, pairs)) < 0:
        raise ValueError(
            f"need at least one pair of axes counted from 0, not {pairs!r}"
        )
    scores = F.col("scores")
    coordinates = [
        F.struct(
            F.lit(plane_name(pair)).alias("plane"),
            score_at(scores, pair[0]).alias("x"),
            score_at(scores, pair[1]).alias("y"),
        )
        for pair in dict.fromkeys(pairs)
    ]
    return (
        df.select("*", F.inline(F.array(*coordinates)))
        .drop("scores")
        .where(F.isnotnull("x") & F.isnotnull("y"))
    )


def _with_label(points: DataFrame) -> DataFrame:
    return points.withColumn("label", extract_label(F.col("path")))


def select_plane_points(
    points: DataFrame, pairs: Sequence[AxisPair], *columns: str | Column
) -> DataFrame:
    """Explode rows by plane and select the point key, plane, x, y and ``columns``, which may use path and label."""
    return explode_planes(_with_label(points), pairs).select(
        *POINT_KEY, "plane", "x", "y", *columns
    )


def select_first_plane(points: DataFrame, *columns: str | Column) -> DataFrame:
    """Apply ``select_plane_points`` to the first two axes only."""
    return select_plane_points(points, [FIRST_PLANE], *columns).drop("plane")


def label_points(points: DataFrame, components: int) -> DataFrame:
    """Return each point with its class label, score count and first ``components`` scores as f1, f2, etc."""
    scores = F.col("scores")
    n_components = F.coalesce(F.array_size(scores), F.lit(0)).alias("n_components")
    columns = ["path", "label", n_components, *score_columns(scores, components)]
    return _with_label(points).select(*POINT_KEY, *columns).distinct()


def build_scatter_points(points: DataFrame, pairs: Sequence[AxisPair]) -> DataFrame:
    """Build scatter plot data with each point's coordinates, class label and name on each plane."""
    return select_plane_points(
        points, pairs, "label", file_name(F.col("path")).alias("point_name")
    ).distinct()


def compute_class_extents(points: DataFrame, pairs: Sequence[AxisPair]) -> DataFrame:
    """Compute the point count, centroid and bounding box per run, plane and class."""
    return (
        deduplicate_points(select_plane_points(points, pairs, "label"))
        .groupBy("run_id", "plane", "label")
        .agg(
            F.count("*").alias("n_points"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            F.min("x").alias("min_x"),
            F.max("x").alias("max_x"),
            F.min("y").alias("min_y"),
            F.max("y").alias("max_y"),
        )
    )


def compute_axis_limits(
    points: DataFrame, pairs: Sequence[AxisPair], viewports: Mapping[AxisPair, View]
) -> DataFrame:
    """Compute axis limits and total and visible point counts per run and plane.

    An axis with no limits in ``viewports`` spans -boundary to boundary, slightly beyond the farthest point.
    """
    plane_stats = (
        group_by_bitmap_word(select_plane_points(points, pairs), ["run_id", "plane"])
        .agg(
            F.max(F.greatest(F.abs("x"), F.abs("y"))).alias("farthest"),
            bitmap_agg(F.lit(True)).alias("present"),
            bitmap_agg(is_visible(viewports)).alias("visible"),
        )
        .groupBy("run_id", "plane")
        .agg(
            (F.max("farthest") * BOUNDARY_MARGIN).alias("boundary"),
            bitmap_cardinality("present").alias("n_points"),
            bitmap_cardinality("visible").alias("n_visible"),
        )
    )
    return _with_limits(plane_stats, "run_id", viewports)


def compute_plane_limits(
    plane_points: DataFrame, group_col: str, viewports: Mapping[AxisPair, View]
) -> DataFrame:
    """Like ``compute_axis_limits``, but per group, for points already exploded by plane and deduplicated."""
    plane_stats = plane_points.groupBy(group_col, "plane").agg(
        (F.max(F.greatest(F.abs("x"), F.abs("y"))) * BOUNDARY_MARGIN).alias("boundary"),
        F.count("*").alias("n_points"),
        F.count_if(is_visible(viewports)).alias("n_visible"),
    )
    return _with_limits(plane_stats, group_col, viewports)


def _with_limits(
    plane_stats: DataFrame, group_col: str, viewports: Mapping[AxisPair, View]
) -> DataFrame:
    def build_limit_cols(
        axis: str, limits: Mapping[AxisPair, Limits | None]
    ) -> list[Column]:
        mins = {
            pair: F.lit(float(bounds[0])) for pair, bounds in limits.items() if bounds
        }
        maxes = {
            pair: F.lit(float(bounds[1])) for pair, bounds in limits.items() if bounds
        }
        boundary = F.col("boundary")
        return [
            _case_by_plane(mins, -boundary).alias(f"{axis}_min"),
            _case_by_plane(maxes, boundary).alias(f"{axis}_max"),
        ]

    x_limit_cols = build_limit_cols(
        "x", {pair: viewport.x_limits for pair, viewport in viewports.items()}
    )
    y_limit_cols = build_limit_cols(
        "y", {pair: viewport.y_limits for pair, viewport in viewports.items()}
    )
    return plane_stats.select(
        group_col,
        "plane",
        "boundary",
        *x_limit_cols,
        *y_limit_cols,
        "n_points",
        "n_visible",
    )


def _number_labels(counts: DataFrame, group_col: str) -> DataFrame:
    legend_no = F.row_number().over(
        Window.partitionBy(group_col).orderBy(F.asc_nulls_last("label"))
    )
    return counts.select(
        group_col, "label", legend_no.alias("legend_no"), "n_points"
    ).where(F.isnotnull("label"))


def build_legend(df: DataFrame, group_col: str) -> DataFrame:
    """Return each group's labels with their row counts, numbered from 1 in code point order."""
    return _number_labels(
        df.groupBy(group_col, "label").agg(F.count("*").alias("n_points")), group_col
    )


def build_run_legends(points: DataFrame) -> DataFrame:
    """Build each run's legend, counting distinct points regardless of their scores."""
    return _number_labels(
        count_distinct_points(_with_label(points), ["run_id", "label"], "n_points"),
        "run_id",
    )


def build_density_grid(points: DataFrame, cell_side: float) -> DataFrame:
    """Bin each run's first plane into square cells and return each cell's point count and most frequent class."""
    scaled_x = F.col("x") / cell_side
    scaled_y = F.col("y") / cell_side
    fits_64_bits = (F.least(scaled_x, scaled_y) >= -(2.0**63)) & (
        F.greatest(scaled_x, scaled_y) < 2.0**63
    )
    cell_cols = {"cell_x": F.floor(scaled_x), "cell_y": F.floor(scaled_y)}
    binned_df = (
        select_first_plane(points, "label").where(fits_64_bits).withColumns(cell_cols)
    )
    counts = count_distinct_points(binned_df, ["run_id", *cell_cols, "label"], "n")
    top_class = F.min(
        F.when(F.isnotnull("label"), F.struct((-F.col("n")).alias("rarity"), "label"))
    )
    return counts.groupBy("run_id", *cell_cols).agg(
        F.sum("n").alias("n_points"),
        top_class["label"].alias("top_label"),
        F.coalesce(-top_class["rarity"], F.lit(0)).alias("n_top"),
    )


def _select_extreme_candidates(
    points: DataFrame, components: int, count: int
) -> DataFrame:
    """Select each batch's top and bottom ``count`` points per run and axis, with path and scores f1, f2, etc."""
    scores_df = points.select(
        *POINT_KEY, "path", *score_columns(F.col("scores"), components)
    )

    def filter_batch_extremes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            scores = (
                batch.drop_columns("path")
                .to_pandas()
                .drop_duplicates(list(POINT_KEY))
                .sort_values("row_no")
            )
            scores_by_run = scores.drop(columns="row_no").groupby("run_id")
            rank = np.fmin(
                scores_by_run.rank(method="first"),
                scores_by_run.rank(method="first", ascending=False),
            )
            yield batch.take(scores.index[(rank <= count).any(axis=1)].to_numpy())

    return scores_df.mapInArrow(filter_batch_extremes, scores_df.schema)


def find_axis_extremes(points: DataFrame, components: int, count: int) -> DataFrame:
    """Return the top and bottom ``count`` points on each run's first ``components`` axes.

    Only each batch's local extremes are shuffled.
    """
    scores = F.array(*(f"f{axis + 1}" for axis in range(components)))
    sort_key = F.when(F.col("side") == "high", -F.col("score")).otherwise(
        F.col("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("run_id", "axis", "side").orderBy(sort_key, "row_no")
    )
    return (
        _select_extreme_candidates(points, components, count)
        .distinct()
        .select(*POINT_KEY, "path", F.posexplode(scores).alias("axis", "score"))
        .where(F.isnotnull("score"))
        .withColumn("side", F.explode(F.lit(["high", "low"])))
        .withColumns({"component": F.col("axis") + 1, "rank_no": rank})
        .where(F.col("rank_no") <= count)
        .select("run_id", "component", "side", "rank_no", "row_no", "path", "score")
    )


def estimate_axis_quantiles(
    points: DataFrame, percentiles: Sequence[int] = (1, 50, 99), accuracy: int = 1000
) -> DataFrame:
    """Compute approximate quantiles per run and axis, with a relative rank error of at most 1/``accuracy``."""
    sketch = F.percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], accuracy
    )
    quantiles = (
        sketch[index].alias(f"p{percentile:02}")
        for index, percentile in enumerate(percentiles)
    )
    return (
        deduplicate_points(points.select(*POINT_KEY, "scores"))
        .select("run_id", F.posexplode("scores").alias("axis", "score"))
        .where(is_finite(F.col("score")))
        .groupBy("run_id", (F.col("axis") + 1).alias("component"))
        .agg(F.count("*").alias("n_points"), *quantiles)
    )


def estimate_distinct_counts(points: DataFrame, lg_sketch_size: int = 14) -> DataFrame:
    """Return the row count and approximate distinct image and run counts per class.

    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect the estimate.
    """

    def estimate_distinct(column: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(F.xxhash64(column), lg_sketch_size)
        )

    return (
        _with_label(points.where(F.isnotnull("path")))
        .groupBy("label")
        .agg(
            F.count("*").alias("n_rows"),
            estimate_distinct("path").alias("approx_images"),
            estimate_distinct("run_id").alias("approx_runs"),
        )
    )


def sample_classes(points: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` points per run and class. The result is independent of row order."""
    class_cols = {
        "labelled": F.isnotnull("label"),
        "label": F.coalesce("label", F.lit("")),
    }
    plane_points = select_first_plane(points, "label").withColumns(class_cols)
    keys = ["run_id", *class_cols]
    window = Window.partitionBy(*keys).orderBy(
        F.xxhash64(*POINT_KEY, F.lit(seed)), "row_no"
    )
    sampled_df = (
        deduplicate_points(plane_points)
        .withColumn("draw", F.row_number().over(window))
        .where(F.col("draw") <= size)
    )
    joined_df = sampled_df.join(
        count_distinct_points(plane_points, keys, "n_group"), keys
    )
    return joined_df.select(
        *POINT_KEY,
        F.when(F.col("labelled"), F.col("label")).alias("label"),
        "x",
        "y",
        "n_group",
    )


def compute_run_agreement(points: DataFrame, tolerance: float) -> DataFrame:
    """Compute the spread of each image's first-plane coordinates across runs, ignoring axis sign flips."""
    spreads = (
        explode_planes(points.where(F.isnotnull("path")), [FIRST_PLANE])
        .groupBy("path")
        .agg(
            F.count_distinct("run_id").alias("n_runs"),
            (F.max(F.abs("x")) - F.min(F.abs("x"))).alias("spread_f1"),
            (F.max(F.abs("y")) - F.min(F.abs("y"))).alias("spread_f2"),
        )
    )
    return spreads.where(F.col("n_runs") > 1).withColumn(
        "agrees", F.greatest("spread_f1", "spread_f2") <= tolerance
    )


def reconcile_with_manifests(points: DataFrame, manifests: DataFrame) -> DataFrame:
    """Fill missing paths from the manifest entry with the same point key, and add a match ``status``.

    Grouping the union acts as a full outer join and deduplicates in the same shuffle.
    """
    point_rows = points.select(
        *POINT_KEY,
        "path",
        *score_columns(F.col("scores"), 2),
        F.lit(True).alias("is_point"),
    )
    manifest_rows = manifests.select(*POINT_KEY, F.col("path").alias("listed_path"))
    merged_df = (
        point_rows.unionByName(manifest_rows, allowMissingColumns=True)
        .groupBy(*POINT_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("path", "listed_path", "f1", "f2", "is_point")
            )
        )
    )
    status = (
        F.when(F.isnull("is_point"), "no_point")
        .when(F.isnotnull("path"), "own")
        .when(F.isnotnull("listed_path"), "attached")
        .otherwise("no_path")
    )
    path = F.coalesce("path", "listed_path")
    return merged_df.select(
        *POINT_KEY, path.alias("path"), "f1", "f2", status.alias("status")
    )
