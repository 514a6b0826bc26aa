"""Class separation metrics and outlier detection on the first plane of each run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eigenlens.operators.planes import select_first_plane
from eigenlens.operators.points import (
    POINT_KEY,
    count_distinct_points,
    deduplicate_points,
)
from eigenlens.operators.skew import lookup_join
from eigenlens.storage import materialize

CLASS_KEY = ("run_id", "label")
CENTRES_PER_PAGE = 256


def _clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to [low, high]. Applied to means so that the mean of identical values is exact."""
    return F.least(F.greatest(value, low), high)


def _squared_distance(point: Column, other: Column) -> Column:
    dx = point["x"] - other["x"]
    dy = point["y"] - other["y"]
    return dx * dx + dy * dy


def _select_labelled_points(points: DataFrame, *columns: str) -> DataFrame:
    return select_first_plane(points, "label", *columns).filter(F.isnotnull("label"))


def _compute_class_centroids(labelled_df: DataFrame) -> DataFrame:
    """Compute the point count, centroid and mean squared distance to the centroid per run and label."""
    centroid = F.struct(
        *(_clamp(F.avg(axis), F.min(axis), F.max(axis)).alias(axis) for axis in "xy")
    )
    variances = (
        F.when(F.min(axis) == F.max(axis), 0.0).otherwise(F.var_pop(axis))
        for axis in "xy"
    )
    return (
        deduplicate_points(labelled_df)
        .groupBy(*CLASS_KEY)
        .agg(
            F.count("*").alias("n"),
            centroid.alias("centre"),
            sum(variances).alias("variance"),
        )
    )


def find_outliers(
    points: DataFrame, radii: float, min_radius: float = 1e-9
) -> DataFrame:
    """Return points farther from their class centroid than ``radii`` times the class's RMS radius."""
    labelled_df = _select_labelled_points(points, "path")
    class_stats = _compute_class_centroids(labelled_df.drop("path")).withColumn(
        "class_radius", F.sqrt("variance")
    )
    # Skip classes too small to have outliers: none of n points can be more than sqrt(n) radii from the centroid.
    candidate_classes = class_stats.filter(
        (F.col("class_radius") >= min_radius) & (F.col("n") > radii**2)
    ).drop("n", "variance")
    distance = F.sqrt(_squared_distance(F.struct("x", "y"), F.col("centre")))
    return (
        lookup_join(labelled_df, materialize(candidate_classes), CLASS_KEY, "row_no")
        .select(
            *POINT_KEY,
            "path",
            "label",
            distance.alias("centre_distance"),
            "class_radius"
        )
        .filter(F.col("centre_distance") > radii * F.col("class_radius"))
        .distinct()
    )


def _compute_between_class_variance_ratio(centroids: DataFrame) -> DataFrame:
    window = Window.partitionBy("run_id")
    n = F.col("n")
    centroid = F.col("centre")

    def compute_run_mean(axis: str) -> Column:
        mean = F.sum(n * centroid[axis]).over(window) / F.sum(n).over(window)
        return _clamp(
            mean, F.min(centroid[axis]).over(window), F.max(centroid[axis]).over(window)
        ).alias(axis)

    between_sum_sq = F.sum(n * _squared_distance(centroid, F.col("mean")))
    return (
        centroids.withColumn("mean", F.struct(*map(compute_run_mean, "xy")))
        .groupBy("run_id")
        .agg(
            F.sum(n).alias("n_points"),
            F.count("*").alias("n_classes"),
            F.try_divide(
                between_sum_sq, between_sum_sq + F.sum(n * F.col("variance"))
            ).alias("between_share"),
        )
    )


def _count_misclassified_points(
    labelled_df: DataFrame, centroids: DataFrame, page_size: int
) -> DataFrame:
    """Count the points per run that are strictly closer to another class's centroid than to their own.

    Each run's centroids are joined as arrays of at most ``page_size`` elements, usually a single array,
    which each point scans in place. This avoids creating a row for every point-centroid pair.
    """
    point = F.struct("x", "y")
    page = F.ceil(
        F.row_number().over(Window.partitionBy("run_id").orderBy("label")) / page_size
    )
    pages = (
        centroids.withColumn("page", page)
        .groupBy("run_id", "page")
        .agg(F.collect_list("centre").alias("centres"))
    )
    own_distance_sq = _squared_distance(point, F.col("centre"))
    distances_df = lookup_join(
        labelled_df, centroids.select(*CLASS_KEY, "centre"), CLASS_KEY, "row_no"
    ).select(
        *POINT_KEY,
        "x",
        "y",
        own_distance_sq.alias("to_own"),
        F.sqrt(own_distance_sq).alias("reach")
    )

    def is_closer(centroid: Column) -> Column:
        """Check the x distance first, as it is cheaper and rules out most centroids."""
        within_x_range = F.abs(centroid["x"] - F.col("x")) <= F.col("reach")
        return within_x_range & (_squared_distance(point, centroid) < F.col("to_own"))

    misclassified_df = lookup_join(
        distances_df, materialize(pages), ["run_id"], "row_no"
    ).filter(F.exists("centres", is_closer))
    return count_distinct_points(misclassified_df, ["run_id"], "n_strays")


def compute_class_separation(
    points: DataFrame, page_size: int = CENTRES_PER_PAGE
) -> DataFrame:
    """Compute each run's between-class variance ratio and count of points nearest their own centroid.

    Runs with fewer than two classes are excluded.
    """
    labelled_df = _select_labelled_points(points)
    centroids = materialize(_compute_class_centroids(labelled_df))
    run_stats = _compute_between_class_variance_ratio(centroids).filter(
        F.col("n_classes") > 1
    )
    joined_df = run_stats.join(
        _count_misclassified_points(labelled_df, centroids, page_size), "run_id", "left"
    )
    return joined_df.withColumn(
        "n_nearest_own", F.col("n_points") - F.zeroifnull("n_strays")
    ).drop("n_strays")
