"""Tests for incrementally updating the feature table from upload events."""

import numpy as np
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from eigenlens.plans.refresh import FeatureTable
from eigenlens.sources.tables import table_path
from eigenlens.sources.uploads import read_uploads
from eigenlens.storage import materialize
from tests.networks import identity_network
from tests.odd_rows import PATHS
from tests.tables import collect_by_key, read_rows, get_exchange_columns


def _replay_events(data_dir):
    """Replay upload events in order and return each file's final timestamp, event ID and content."""
    files = {
        row["path"]: (row["modification_time"], None, row["content"])
        for row in read_rows(data_dir, "image_files")
    }
    snapshot = dict(files)
    for event in sorted(
        read_rows(data_dir, "image_uploads"),
        key=lambda event: (event["event_time"], event["event_id"]),
    ):
        if (
            event["path"] not in snapshot
            or event["event_time"] > snapshot[event["path"]][0]
        ):
            content = event["content"] if event["event_kind"] == "put" else None
            files[event["path"]] = (
                event["event_time"],
                event["event_id"],
                content or b"",
            )
    return files


def test_refresh_featurizes_only_new_content_and_is_order_independent(
    spark, odd_dir, tmp_path
):
    uploads_df = read_uploads(spark, table_path(odd_dir, "image_uploads"))
    store = table_path(odd_dir, "image_files")
    inference_count = spark.sparkContext.accumulator(0)
    table = FeatureTable(
        spark, f"{tmp_path}/at once", identity_network(4, inference_count)
    )
    table.load(store)
    initial_count = inference_count.value
    assert initial_count == table.features().count()

    for _ in range(2):
        table.load(store)
        table.apply(uploads_df)
        assert inference_count.value == initial_count + 3
    current_features = collect_by_key(table.features(), "path")
    assert current_features[PATHS[4]]["event_id"] == 5
    reasons = {
        path: row["reason"]
        for path, row in collect_by_key(table.quarantine(), "path").items()
    }
    assert (reasons[PATHS[5]], reasons[PATHS[6]]) == (
        "empty",
        "unknown_format",
    ) and PATHS[2] not in reasons

    out_of_order_table = FeatureTable(
        spark, f"{tmp_path}/backwards", identity_network(), buckets=3
    )
    out_of_order_table.load(store)
    is_late = F.col("event_id").isin(11, 12)
    out_of_order_table.apply(uploads_df.filter(~is_late))
    out_of_order_table.apply(uploads_df.filter(is_late))
    assert collect_by_key(out_of_order_table.features(), "path") == current_features


def test_merge_does_not_shuffle_payloads_or_rewrite_files_on_rerun(
    spark, odd_dir, tmp_path
):
    uploads_df = read_uploads(spark, table_path(odd_dir, "image_uploads"))
    table = FeatureTable(spark, str(tmp_path), identity_network())
    table.load(table_path(odd_dir, "image_files"))
    changes_df = table.changes(uploads_df)
    assert "path" in get_exchange_columns(changes_df)
    for df in (changes_df, table.new_rows(uploads_df, materialize(changes_df))):
        assert not {"content", "features"} & get_exchange_columns(df)
    table.apply(uploads_df)
    initial_files = set(tmp_path.glob("*/*/part-*"))
    table.apply(uploads_df)
    assert set(tmp_path.glob("*/*/part-*")) == initial_files
