"""Exact order statistics that never sort a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eigenlens.operators.skew import lookup_join
from eigenlens.storage import cached, materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
ROW_BITS = 33

# Median histogram resolution: buckets per factor of e in the first pass, then sub-buckets per refinement pass.
LOG_STEPS = 1 << 10
FINE_STEPS = 1 << 20


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Add consecutive zero-based row numbers, sorted by ``order_by`` ascending with nulls last.

    Rows are range-partitioned and checkpointed, so the numbers are stable after executor loss; only
    partition sizes are collected. Tied rows share a partition, so end ``order_by`` with a unique key.
    """
    # Cache because a sort reads its input twice, first to sample the range boundaries.
    with cached(df):
        sorted_df = df.orderBy(*map(F.asc_nulls_last, order_by))
        indexed_df = materialize(
            sorted_df.withColumn(output_col, F.monotonically_increasing_id())
        )
    partition_id = F.shiftright(output_col, ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = F.get(
        F.from_json(F.lit(str(list(offsets))), "array<bigint>"), partition_id
    )
    return indexed_df.withColumn(
        output_col, offset + F.col(output_col) % (1 << ROW_BITS)
    )


def _compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value: Column, bucket: Column
) -> DataFrame:
    """Compute n, min, max and median bounds per group from a histogram over ``bucket``.

    ``bucket`` must be non-decreasing in ``value``. If ``lower <= upper``, the bounds are the two middle
    values. Otherwise both middle values lie between ``upper`` and ``lower``, inclusive.
    """
    histogram = df.groupBy(*keys, bucket.alias("step")).agg(
        F.count("*").alias("n"), F.min(value).alias("min"), F.max(value).alias("max")
    )
    window = Window.partitionBy(*keys)
    cumulative_df = histogram.withColumn(
        "past_half",
        2 * F.sum("n").over(window.orderBy("step")) - F.sum("n").over(window),
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.min(F.when(F.col("past_half") >= 0, F.col("max"))).alias("lower"),
        F.min(F.when(F.col("past_half") > 0, F.col("min"))).alias("upper"),
    )


def compute_exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Eagerly compute n, min, exact median and max per group. Keys must be non-null and values finite.

    Spark's ``median`` holds all values of a group in one buffer. Instead, each pass here builds a bounded
    histogram, and the next subdivides the bucket containing the median. Two passes are usually enough.
    """
    value = F.col(value_col)
    lower = F.col("lower")
    upper = F.col("upper")
    log_bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * LOG_STEPS)
    fine_bucket = (
        F.when(value < upper, -1)
        .when(value > lower, FINE_STEPS + 1)
        .otherwise(F.floor((value - upper) / (lower - upper) * FINE_STEPS))
    )
    bounds_df = materialize(_compute_median_bounds(df, keys, value, log_bucket))
    while not (
        unresolved_df := bounds_df.filter(lower > upper).select(*keys, lower, upper)
    ).isEmpty():
        refined_df = _compute_median_bounds(
            lookup_join(df.select(*keys, value), unresolved_df, keys, value),
            keys,
            value,
            fine_bucket,
        )
        bounds_df = materialize(
            bounds_df.filter(lower <= upper).unionByName(refined_df)
        )
    median = F.when(lower == upper, lower).otherwise(lower / 2 + upper / 2)
    return bounds_df.select(*keys, "n", "min", median.alias("median"), "max")
