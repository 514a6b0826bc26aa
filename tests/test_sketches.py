"""Test approximate aggregates and samples of saved projections against exact results."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from eigenlens.operators.planes import (
    estimate_axis_quantiles,
    estimate_distinct_counts,
    sample_classes,
)
from eigenlens.queries import planes
from eigenlens.sources.tables import read_table
from tests.tables import collect_by_key, read_rows


def _read_deduplicated_points(data_dir):
    return {
        (row["run_id"], row["row_no"]): row
        for row in read_rows(data_dir, "projected_points")
    }.values()


def _extract_label(row):
    segments = (row["path"] or "").split("/")
    return segments[4] if len(segments) > 5 else None


def _create_large_run_df(spark, num_rows):
    path = F.format_string("s://b/t/pear/%d.jpg", "id").alias("path")
    scores = F.array((F.col("id") * 7919 % num_rows).cast("double")).alias("scores")
    return spark.range(0, num_rows, 1, 13).select(
        F.lit(1).alias("run_id"), F.col("id").alias("row_no"), path, scores
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, any_dir):
    scores_by_component = defaultdict(list)
    for point in _read_deduplicated_points(any_dir):
        for axis, score in enumerate(np.array(point["scores"] or [], float)):
            if np.isfinite(score):
                scores_by_component[point["run_id"], axis + 1].append(score)
    quantile_rows = planes.approx_axis_quantiles(spark, any_dir).collect()
    assert len(quantile_rows) == len(scores_by_component)
    for run_id, component, count, *estimates in quantile_rows:
        sorted_scores = np.sort(scores_by_component[run_id, component])
        assert count == len(sorted_scores) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            assert (
                np.abs(
                    np.flatnonzero(sorted_scores == estimate) + 1 - quantile * count
                ).min()
                <= 0.005 * count + 1
            )


def test_approx_quantiles_stay_accurate_when_run_exceeds_sketch_size(spark):
    (row,) = estimate_axis_quantiles(_create_large_run_df(spark, 300_000)).collect()
    np.testing.assert_allclose(
        [row.p01, row.p50, row.p99], [3000, 150_000, 297_000], atol=600
    )


def test_approx_distinct_counts_are_exact_for_small_classes(spark, any_dir):
    rows_by_label = defaultdict(list)
    for row in read_rows(any_dir, "projected_points"):
        if row["path"] is not None:
            rows_by_label[_extract_label(row)].append(row)
    expected = {
        (
            label,
            len(rows),
            len({row["path"] for row in rows}),
            len({row["run_id"] for row in rows}),
        )
        for label, rows in rows_by_label.items()
    }
    assert (
        set(map(tuple, planes.approx_distinct_images(spark, any_dir).collect()))
        == expected
    )


def test_large_approx_distinct_count_is_within_tolerance_and_ignores_duplicates(spark):
    points_df = _create_large_run_df(spark, 200_000)
    input_dfs = points_df.coalesce(1), points_df.union(points_df)
    baseline, duplicated = (
        collect_by_key(estimate_distinct_counts(df), "label")["pear"]
        for df in input_dfs
    )
    assert (
        baseline["approx_images"] == duplicated["approx_images"]
        and abs(baseline["approx_images"] - 200_000) < 6000
    )


def test_stratified_sample_is_correctly_sized_unbiased_and_deterministic(
    spark, any_dir
):
    groups = defaultdict(list)
    for point in _read_deduplicated_points(any_dir):
        coords = np.array(point["scores"] or [], float)[:2]
        if np.isfinite(coords).sum() == 2:
            groups[point["run_id"], _extract_label(point)].append(
                (point["row_no"], *coords)
            )
    sample = planes.plot_sample(spark, any_dir).collect()
    sizes = Counter((row.run_id, row.label) for row in set(sample))
    assert len(set(sample)) == len(sample) and sizes == {
        key: min(25, len(group)) for key, group in groups.items()
    }
    percentile_ranks = []
    for row in sample:
        group = sorted(groups[row.run_id, row.label])
        assert row.n_group == len(group)
        rank = group.index((row.row_no, row.x, row.y))
        percentile_ranks += [(rank + 0.5) / len(group)] * (len(group) > 25)
    assert abs(np.mean(percentile_ranks) - 0.5) < 1.2 / np.sqrt(len(percentile_ranks))
    reordered_df = (
        read_table(spark, any_dir, "projected_points")
        .repartition(5)
        .sortWithinPartitions(F.desc("path"))
    )
    assert set(sample_classes(reordered_df, 25).collect()) == set(sample)
