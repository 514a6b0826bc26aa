"""Tests that each point is counted once, regardless of its row number or duplicate count."""

from collections import Counter

import pytest

from eigenlens.operators.planes import find_axis_extremes
from eigenlens.operators.points import count_distinct_points, deduplicate_points
from eigenlens.queries import planes_sql
from eigenlens.sources.tables import read_table
from tests.tables import assert_same_rows, run_sql, write_rows

ROW_NUMBERS = [
    -(2**63),
    -1025,
    -65,
    -64,
    -1,
    0,
    1,
    31,
    32,
    63,
    64,
    1023,
    1024,
    2**40,
    2**63 - 1,
]
POINTS = {
    (run_id, row_no, (None, "", "pear")[row_no % 3])
    for run_id in (1, 2)
    for row_no in ROW_NUMBERS
}


@pytest.fixture
def stored(spark):
    rows = [*POINTS, *POINTS, *[(1, 63, None)] * 100]
    return spark.createDataFrame(
        rows, "run_id bigint, row_no bigint, label string"
    ).repartition(5)


def test_removes_duplicates_across_partitions(stored):
    assert Counter(map(tuple, deduplicate_points(stored).collect())) == Counter(POINTS)


def test_bitmap_distinct_count_is_exact(stored):
    counts = count_distinct_points(stored, ["run_id", "label"], "n").collect()
    assert {(run_id, label): n for run_id, label, n in counts} == Counter(
        (run_id, label) for run_id, _, label in POINTS
    )


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_find_axis_extremes_handles_ties_and_duplicates(
    spark, tmp_path, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    tied_rows = [
        (1, row_no, None, [float(row_no % 2), (0.0, -0.0, None)[row_no % 3]])
        for row_no in range(40, 0, -1)
    ]
    write_rows(
        tmp_path,
        "projected_points",
        [*[(1, 99, "top", [9.0, -9.0])] * 30, *tied_rows, (2, 0, "none", None)],
    )
    extremes_df = find_axis_extremes(
        read_table(spark, str(tmp_path), "projected_points"), components=2, count=5
    )
    assert_same_rows(extremes_df, run_sql(planes_sql.AXIS_EXTREMES, tmp_path))
