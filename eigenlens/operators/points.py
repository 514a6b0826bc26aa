"""Deduplication and distinct counts for saved projections. A *point* is a distinct (run_id, row_no).

Both operations bucket adjacent row numbers. This spreads a large run across tasks, keeps a small run
co-located for the downstream aggregation, and merges duplicate rows before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

POINT_KEY = ("run_id", "row_no")

# A page (deduplication bucket) holds at most 2^10 points; a bitmap word covers 2^6 points, one bit each.
PAGE_BITS = 10
WORD_BITS = 6


def deduplicate_points(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, keeping each page's rows adjacent. Assumes only a few rows per point."""
    row_struct = F.struct(*(name for name in df.columns if name != "run_id"))
    pages = df.groupBy("run_id", F.shiftright("row_no", PAGE_BITS)).agg(
        F.collect_set(row_struct).alias("page")
    )
    return pages.select("run_id", F.inline("page"))


def group_by_bitmap_word(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group rows by ``keys`` and the bitmap word index of ``row_no``. The keys must identify the run."""
    return df.groupBy(*keys, F.shiftright("row_no", WORD_BITS))


def bitmap_agg(condition: Column) -> Column:
    """Aggregate the points matching ``condition`` into a bitmap word. Use with ``group_by_bitmap_word``."""
    bit_position = F.pmod("row_no", F.lit(1 << WORD_BITS)).cast("int")
    return F.bit_or(
        F.call_function("shiftleft", condition.cast("bigint"), bit_position)
    )


def bitmap_cardinality(bitmap_col: str) -> Column:
    """Sum the set bits in a column of ``bitmap_agg`` results to get the exact point count."""
    return F.sum(F.bit_count(bitmap_col))


def count_distinct_points(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Count distinct points per group, shuffling one bit per point instead of a row."""
    bitmaps = group_by_bitmap_word(df, keys).agg(
        bitmap_agg(F.lit(True)).alias(output_col)
    )
    return bitmaps.groupBy(*keys).agg(bitmap_cardinality(output_col).alias(output_col))
