"""PCA diagnostics: component weights, explained variance, reconstruction error and stability across groups."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens.operators.batches import (
    blocks,
    replace_columns,
    to_arrays,
    to_matrix,
    to_packed,
)
from eigenlens.operators.decomposition import (
    MIN_ROWS,
    EPSILON,
    PCAFit,
    fit_moments,
    require_rows,
)
from eigenlens.operators.matrix import FeatureMatrix
from eigenlens.operators.moments import (
    Moments,
    compute_group_moments,
    merge_moments,
    deserialize_moments,
    reduce_moments,
)
from eigenlens.operators.skew import MAX_BROADCAST_BYTES, salted_join
from eigenlens.session import get_parallelism
from eigenlens.storage import materialize

# Norms below this threshold are treated as rounding error.
NEGLIGIBLE_LENGTH = 1e-5


def _zero_below_threshold(
    values: np.ndarray, threshold: float | np.ndarray = EPSILON
) -> np.ndarray:
    return np.where(np.abs(values) < threshold, 0.0, values)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray | float) -> np.ndarray:
    """Divide element-wise, returning NaN where the denominator is 0."""
    return numerator / np.where(denominator == 0, np.nan, denominator)


def _to_arrow_column(values: np.ndarray) -> pa.Array:
    """Convert to an Arrow array, mapping NaN to null and signed integers to int32."""
    return pa.array(
        values,
        pa.int32() if values.dtype.kind == "i" else pa.float64(),
        from_pandas=True,
    )


def _table(spark: SparkSession, **columns: np.ndarray) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: _to_arrow_column(values) for name, values in columns.items()})
    )


def second_moments(spark: SparkSession, moments: Moments | None) -> DataFrame:
    """Return the product sum, sample covariance and correlation of each feature pair ``dim_a <= dim_b``."""
    require_rows(moments.count if moments else 0, 2)
    a, b = np.triu_indices(moments.width)
    centered_norms = np.sqrt(np.diag(moments.scatter))
    norms = np.sqrt(np.diag(moments.products))
    return _table(
        spark,
        dim_a=a,
        dim_b=b,
        # Remove rounding error so that features that are never non-zero together get an exact 0.
        product_sum=_zero_below_threshold(
            moments.products[a, b], 1e-13 * norms[a] * norms[b]
        ),
        covariance=moments.scatter[a, b] / (moments.count - 1),
        correlation=_safe_divide(
            moments.scatter[a, b], centered_norms[a] * centered_norms[b]
        ).clip(-1, 1),
    )


def axis_weights(spark: SparkSession, fit: PCAFit) -> DataFrame:
    """Return one row per component and feature, with the weight and the component's eigenvalue and singular value."""
    axis, dim = np.indices(fit.axes.weights.shape).reshape(2, -1)
    return _table(
        spark,
        component=axis + 1,
        dim=dim,
        weight=_zero_below_threshold(fit.axes.weights.ravel()),
        eigenvalue=fit.variances[axis],
        singular_value=fit.singular_values[axis],
    )


def explained_variance(spark: SparkSession, fit: PCAFit) -> DataFrame:
    """Return each component's variance and its individual and cumulative explained variance ratios."""
    variances = _zero_below_threshold(fit.variances)
    ratios = _safe_divide(variances, fit.total_variance)
    component = np.arange(len(variances)) + 1
    return _table(
        spark,
        component=component,
        eigenvalue=variances,
        variance_share=ratios,
        cumulative_share=ratios.cumsum(),
    )


def feature_correlations(spark: SparkSession, moments: Moments | None) -> DataFrame:
    """Return each feature's correlation with the first two components and the fraction of its variance they explain."""
    fit = fit_moments(moments)
    score_norms = np.where(
        fit.variances < EPSILON, np.nan, np.sqrt(fit.sums_of_squares)
    )
    corr_f1, corr_f2 = _safe_divide(
        fit.axes.weights * score_norms[:, None], np.sqrt(np.diag(moments.scatter))
    ).clip(-1, 1)
    explained_ratio = (corr_f1**2 + corr_f2**2).clip(0, 1)
    return _table(
        spark,
        dim=np.arange(moments.width),
        corr_f1=corr_f1,
        corr_f2=corr_f2,
        plane_share=explained_ratio,
    )


def reconstruction_errors(
    vectors: DataFrame, fit: PCAFit, component_counts: Sequence[int]
) -> DataFrame:
    """Replace ``features`` with their distance from the fit's origin and the residual norm for each component count."""
    if max(component_counts) > len(fit.axes.weights):
        raise ValueError(f"the fit has only {len(fit.axes.weights)} components")

    def compute_residual_norms(
        matrix: np.ndarray, origin: np.ndarray, weights: np.ndarray
    ) -> list[pa.Array]:
        deviations = matrix - origin
        scores = deviations @ weights.T
        residuals = (
            deviations - scores[:, :k] @ weights[:k] for k in (0, *component_counts)
        )
        return [
            pa.array(
                _zero_below_threshold(
                    np.linalg.norm(residual, axis=1), NEGLIGIBLE_LENGTH
                )
            )
            for residual in residuals
        ]

    output_schema = ", ".join(
        ["centre_distance double", *(f"residual_{k} double" for k in component_counts)]
    )
    return FeatureMatrix(vectors, len(fit.origin)).map(
        compute_residual_norms, output_schema, fit.origin, fit.axes.weights
    )


def fit_group_axes(moments_df: DataFrame, n_components: int = 2) -> DataFrame:
    """Fit PCA to each group with at least ``MIN_ROWS`` rows, replacing ``moments`` with n_rows, variances and axes.

    ``axes`` holds the float64 weights packed as bytes. The weights of a zero-variance axis are NaN.
    """

    def fit_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        fits = [
            fit_moments(moments, n_components, min_rows=1)
            for moments in deserialize_moments(batch["moments"])
        ]
        counts = np.array([fit.count for fit in fits])
        variances = _zero_below_threshold(
            np.array([fit.sums_of_squares for fit in fits])
            / (counts[:, None] - 1).clip(1)
        )
        weights = np.where(
            variances[:, :, None] > 0, [fit.axes.weights for fit in fits], np.nan
        )
        return [
            pa.array(counts),
            to_arrays(variances),
            to_packed(weights.reshape(len(fits), -1)),
        ]

    output_schema = "n_rows bigint, variances array<double>, axes binary"
    fitted_df = replace_columns(
        moments_df, ["moments"], output_schema, lambda: fit_batch, max_rows=16
    )
    return fitted_df.where(F.col("n_rows") >= MIN_ROWS)


def project_within_groups(
    vectors: DataFrame,
    group_col: str,
    key_col: str,
    n_components: int = 2,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Replace ``features`` with ``scores`` on the principal axes of each row's group.

    Rows whose group is null or too small are dropped. Axes small enough to broadcast are looked up per batch.
    Otherwise they are joined to the rows, salting by the row key ``key_col`` to spread skewed groups across tasks.
    """

    def compute_scores(batch: pa.RecordBatch, group_axes: pa.Array) -> list[pa.Array]:
        weights = to_matrix(group_axes, np.float64).reshape(
            batch.num_rows, n_components, -1
        )
        return [
            to_arrays(
                np.einsum(
                    "rcf,rf->rc",
                    weights,
                    to_matrix(batch["features"]).astype(np.float64),
                )
            )
        ]

    def project_joined(batch: pa.RecordBatch) -> list[pa.Array]:
        return compute_scores(batch, batch["axes"])

    def project_with_broadcast(batch: pa.RecordBatch) -> list[pa.Array]:
        return compute_scores(
            batch,
            axes_bc.value["axes"].take(
                pc.index_in(batch[group_col], axes_bc.value[group_col])
            ),
        )

    non_null_df = vectors.where(F.isnotnull(group_col))
    output_schema = "scores array<double>"
    axes_df = materialize(
        fit_group_axes(
            compute_group_moments(non_null_df, group_col), n_components
        ).select(group_col, "axes")
    )
    if (
        axes_df.agg(F.sum(F.octet_length("axes") + F.octet_length(group_col))).first()[
            0
        ]
        or 0
    ) > max_broadcast_bytes:
        return replace_columns(
            salted_join(non_null_df, axes_df, [group_col], key_col),
            ["features", "axes"],
            output_schema,
            lambda: project_joined,
        )
    axes_bc = vectors.sparkSession.sparkContext.broadcast(axes_df.toArrow())
    matched_df = non_null_df.join(
        F.broadcast(axes_df.select(group_col)), group_col, "left_semi"
    )
    return replace_columns(
        matched_df, ["features"], output_schema, lambda: project_with_broadcast
    )


def group_stability(
    vectors: DataFrame, group_col: str, n_components: int = 2
) -> DataFrame:
    """Return each non-null group's n_rows, variances and absolute cosine similarities of its axes to the global axes."""
    moments_df = materialize(compute_group_moments(vectors, group_col))
    global_weights = fit_moments(reduce_moments(moments_df), n_components).axes.weights

    def compute_cosines(batch: pa.RecordBatch) -> list[pa.Array]:
        weights = to_matrix(batch["axes"], np.float64).reshape(
            -1, *global_weights.shape
        )
        return [to_arrays(np.abs((weights * global_weights).sum(axis=2)).clip(0, 1))]

    fitted_df = fit_group_axes(moments_df.where(F.isnotnull(group_col)), n_components)
    return replace_columns(
        fitted_df, ["axes"], "cosines array<double>", lambda: compute_cosines
    )


def _cumulative_moments(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Compute cumulative ``moments`` per day, initializing each month with the totals of prior months and years."""

    def accumulate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_month = cumulative = None
        for row in blocks(batches, max_rows=1):
            (moments,) = deserialize_moments(row["moments"])
            cumulative = (
                cumulative + moments if row["month"][0] == current_month else moments
            )
            current_month = row["month"][0]
            if row["day"][0].is_valid:
                yield pa.record_batch(
                    {date_col: row["day"], "moments": [cumulative.to_bytes()]}
                )

    days_df = daily_df.select(
        F.trunc(date_col, "month").alias("month"),
        F.col(date_col).alias("day"),
        "moments",
    )
    months_df = materialize(
        merge_moments(days_df, "month").withColumn("year", F.trunc("month", "year"))
    )
    years_df = merge_moments(months_df, "year").withColumnRenamed("year", "earlier")
    calendar_df = months_df.select("year", "month")
    prior_months_df = calendar_df.join(
        months_df.withColumnRenamed("month", "earlier"), "year"
    ).where("earlier < month")
    distinct_years = F.array(
        *(F.lit(year) for (year,) in calendar_df.select("year").distinct().collect())
    ).cast("array<date>")
    prior_year_keys_df = calendar_df.withColumn(
        "earlier", F.explode(distinct_years)
    ).where("earlier < year")
    prior_years_df = years_df.join(F.broadcast(prior_year_keys_df), "earlier")
    combined_df = days_df.unionByName(
        prior_months_df.unionByName(prior_years_df).select("month", "moments"),
        allowMissingColumns=True,
    )
    sorted_df = combined_df.repartition(
        get_parallelism(daily_df.sparkSession), "month"
    ).sortWithinPartitions("month", "day")
    return sorted_df.mapInArrow(accumulate, f"{date_col} date, moments binary")


def variance_history(
    daily_df: DataFrame, date_col: str, n_components: int = 2
) -> DataFrame:
    """Return n_rows, total_variance and the leading variances of all rows up to and including each day.

    ``daily_df`` has one row of moments per date. Merging is partitioned by month and fitting by day.
    """

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in blocks(batches, max_rows=1):
            (cumulative,) = deserialize_moments(row["moments"])
            if cumulative.count >= MIN_ROWS:
                fit = fit_moments(cumulative, n_components)
                total_variance, *variances = _zero_below_threshold(
                    np.array([fit.total_variance, *fit.variances])
                )
                yield pa.record_batch(
                    {
                        date_col: row[date_col],
                        "n_rows": [fit.count],
                        "total_variance": [total_variance],
                        "variances": [variances],
                    }
                )

    schema = f"{date_col} date, n_rows bigint, total_variance double, variances array<double>"
    return (
        _cumulative_moments(daily_df, date_col)
        .repartition(get_parallelism(daily_df.sparkSession), date_col)
        .mapInArrow(fit_partition, schema)
    )
