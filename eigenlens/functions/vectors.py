"""Column expressions for numeric values and arrays."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. Returns false for NaN, which Spark orders above infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def all_finite(values: Column) -> Column:
    """Return true if all array elements are finite, else false or null. Unlike a lambda, this supports codegen."""
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(values, F.lit(x).cast("float"))
        for x in (math.nan, math.inf, -math.inf)
    )
    return ~(has_nan | has_pos_inf | has_neg_inf)


def is_valid_vector(values: Column, width: int) -> Column:
    """Check whether an array has exactly ``width`` elements, all finite."""
    return (F.array_size(values) == width) & all_finite(values)


def vector_status(values: Column, width: int) -> Column:
    """Return the first of "missing", "wrong_width", "null_value" and "not_finite" that applies, else "ok"."""
    return (
        F.when(values.isNull(), "missing")
        .when(F.array_size(values) != width, "wrong_width")
        .when(all_finite(values), "ok")
        .when(F.exists(values, F.isnull), "null_value")
        .otherwise("not_finite")
    )


def score_at(scores: Column, axis: int) -> Column:
    """Return the score for a 0-based axis, or null if it is missing or not finite."""
    return finite_or_null(F.get(scores, axis))


def score_columns(scores: Column, n_axes: int, prefix: str = "f") -> list[Column]:
    """Expand the first ``n_axes`` scores into separate columns, named f1, f2 and so on by default."""
    return [
        score_at(scores, axis).alias(f"{prefix}{axis + 1}") for axis in range(n_axes)
    ]


def norm(values: Column) -> Column:
    """Compute the L2 norm of an array in double precision."""
    return F.sqrt(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
