"""Scalability tests for operators on large, skewed data: fallbacks, physical plans and durable storage."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.operators.matrix import FeatureMatrix
from eigenlens.operators.ordering import compute_exact_median, add_row_numbers
from eigenlens.operators.separation import compute_class_separation
from eigenlens.operators.skew import lookup_join, salted_join, repartition_small_scan
from eigenlens.operators.timings import compute_grid_coverage
from eigenlens.queries import planes, planes_sql, runs, runs_sql
from eigenlens.session import (
    MAX_TASK_WAVES,
    estimate_aggregation_tasks,
    get_parallelism,
)
from eigenlens.sources.tables import read_table
from tests.tables import assert_same_rows, get_physical_plan, run_sql

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _create_skewed_df(spark, num_rows):
    """Create a DataFrame with half of its rows in group 0 and a few with a null group key."""
    group = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 1001 != 0, F.col("id") % 7
    )
    return spark.range(0, num_rows, 1, 5).withColumn("group", group)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_avoids_skew_above_broadcast_limit(spark, configure, how):
    configure(LARGE_DATA_CONF)
    df = _create_skewed_df(spark, 20_000)
    summary_df = df.where("group != 3").groupBy("group").count()
    broadcast_df, shuffled_df = (
        lookup_join(df, summary_df, ["group"], "id", how, limit) for limit in (1000, 10)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    expected = df.join(summary_df, "group", how).toArrow()
    assert_same_rows(broadcast_df, expected)
    assert_same_rows(shuffled_df, expected)
    partition_sizes = [
        row["count"]
        for row in shuffled_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.3 * expected.num_rows / 8


def test_salted_join_distributes_identical_rows_by_input_partition(spark, configure):
    configure(LARGE_DATA_CONF)
    df = spark.range(0, 64_000, 1, 64).select(
        F.signum(F.col("id") + 1).cast("bigint").alias("group")
    )
    joined_df = salted_join(
        df,
        spark.createDataFrame([(1, "one")], "group int, name string"),
        ["group"],
        "group",
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) <= 16_000


def test_row_numbers_are_contiguous_across_balanced_range_partitions(spark, configure):
    configure(LARGE_DATA_CONF)
    numbered_df = add_row_numbers(_create_skewed_df(spark, 20_000), ["group", "id"])
    rows = sorted(
        numbered_df.collect(),
        key=lambda row: (row.group is None, row.group or 0, row.id),
    )
    assert [row.row_no for row in rows] == list(range(20_000))
    assert (
        max(
            row["count"]
            for row in numbered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 4000
    )
    assert add_row_numbers(_create_skewed_df(spark, 0), ["id"]).isEmpty()


@pytest.mark.parametrize(
    "value", ["exp(randn(1) * 3)", "double(id % 4)", "double(id)", "1e308"]
)
def test_median_is_exact_for_groups_exceeding_sketch_size(spark, value):
    df = _create_skewed_df(spark, 400_000).dropna().withColumn("value", F.expr(value))
    pandas_df = df.toPandas()
    for group, count, minimum, median, maximum in compute_exact_median(
        df, ["group"], "value"
    ).collect():
        values = pandas_df.value[pandas_df.group == group]
        assert (count, minimum, median, maximum) == (
            len(values),
            values.min(),
            np.median(values / 2) * 2,
            values.max(),
        )


def test_median_is_exact_for_floating_point_edge_cases(spark):
    groups = {
        "neighbours": [1 + step * 2.0**-52 for step in range(7)]
        + [1 + 1e-11, 1 + 1e-5],
        "around zero": [-5e-324, -0.0, 0.0, 5e-324, 1e-300],
        "far apart": [-1e308, -3.0, 5.0, 1e308],
        "negative": [-2.0001, -2.0002, -2.0003, -2.0004],
        "alone": [7.0],
    }
    df = spark.createDataFrame(
        [(name, value) for name in groups for value in groups[name]], ["group", "value"]
    )
    medians = {
        row.group: row["median"]
        for row in compute_exact_median(df, ["group"], "value").collect()
    }
    assert medians == {name: np.median(values) for name, values in groups.items()}


def test_paging_does_not_change_results(spark, odd_dir, configure):
    configure(LARGE_DATA_CONF)
    points_df = read_table(spark, odd_dir, "projected_points")
    reports_df = read_table(spark, odd_dir, "run_reports")
    assert_same_rows(
        compute_class_separation(points_df, page_size=2),
        run_sql(planes_sql.CLASS_SEPARATION, odd_dir),
    )
    assert_same_rows(
        compute_grid_coverage(reports_df, max_broadcast=2),
        run_sql(runs_sql.RUN_GRID_COVERAGE, odd_dir),
    )


def test_grid_coverage_uses_broadcast_cross_join(spark, data_dir):
    assert "BroadcastNestedLoopJoin" in get_physical_plan(
        runs.run_grid_coverage(spark, data_dir)
    )


def test_large_aggregation_uses_multiple_task_waves(spark):
    waves = [
        estimate_aggregation_tasks(spark.range(num_rows)) / get_parallelism(spark)
        for num_rows in (1000, 300_000_000, 10**13)
    ]
    assert waves == [1, 3, MAX_TASK_WAVES]


def test_model_size_is_checked_before_collect(spark):
    df = spark.range(3).withColumn("weights", F.raise_error("collected"))
    with pytest.raises(ValueError, match="has 30 bytes"):
        storage.collect_model(df, F.lit(10), 29)


def test_only_small_scans_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    large_df = spark.range(0, 1000, 1, 2 * cores)
    assert repartition_small_scan(large_df) is large_df
    assert (
        repartition_small_scan(spark.range(0, 1000, 1, 1)).rdd.getNumPartitions()
        == cores
    )


@pytest.mark.parametrize("query", [planes.axis_extremes, planes.plot_sample])
def test_rankings_apply_window_group_limit_before_shuffle(spark, data_dir, query):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_physical_plan(query(spark, data_dir)).split("\n")
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    assert "body" not in get_physical_plan(runs.run_artifact_catalog(spark, data_dir))
    assert "scores" not in get_physical_plan(planes.class_legend(spark, data_dir))
    assert "path:" not in get_physical_plan(planes.plane_bounds(spark, data_dir))
    assert "GreaterThan(nb_images,0)" in get_physical_plan(
        runs.image_scalability(spark, data_dir)
    )


def test_checkpoints_and_scratch_dirs_use_shared_storage(spark):
    checkpoint_dir = storage.qualify_path(spark, storage.get_checkpoint_dir(spark))
    materialized_df = storage.materialize(spark.range(3))
    assert (
        materialized_df._jdf.queryExecution()
        .logical()
        .rdd()
        .getCheckpointFile()
        .get()
        .startswith(checkpoint_dir)
    )
    assert storage.qualify_path(spark, storage.create_scratch_dir(spark)).startswith(
        checkpoint_dir
    )


def test_matrix_sum_recovers_from_cache_loss(spark):
    df = spark.range(0, 100, 1, 4).select(
        F.array("id", F.lit(1)).cast("array<float>").alias("features")
    )
    with FeatureMatrix.hold(df, 2) as matrix:
        for _ in range(2):
            assert matrix.sum(lambda block: [block.sum(axis=0)], [(2,)])[
                0
            ].tolist() == [4950, 100]
            (cached_id,) = spark.sparkContext._jsc.getPersistentRDDs()
            spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                cached_id, True
            )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
