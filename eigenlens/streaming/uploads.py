"""Streaming jobs for put and delete events on an image store. Events may be late, duplicated or out of order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eigenlens import storage
from eigenlens.functions.paths import is_image_name, extract_label, url_to_path
from eigenlens.operators.classification import Classifier
from eigenlens.operators.inference import Network, featurize
from eigenlens.sinks.files import write_table
from eigenlens.sinks.merged import BucketedTable, aggregate_by
from eigenlens.sinks.quarantine import read_accepted, write_with_quarantine
from eigenlens.sources.tables import create_empty_df, scan_parquet
from eigenlens.sources.uploads import fetch_selected_uploads, origin, read_uploads
from eigenlens.streaming.batches import deduplicate_events, start

BATCHES_PER_COMPACTION = 32

FEATURES_SCHEMA = (
    "event_id bigint, path string, event_time timestamp_ntz, features array<float>"
)
PREDICTIONS_SCHEMA = "event_id bigint, path string, event_time timestamp_ntz, label string, predicted_label string, confidence double"
CATALOG_SCHEMA = "path string, event_id bigint, event_time timestamp_ntz, event_kind string, n_bytes bigint"
WINDOWS_SCHEMA = "window_start timestamp_ntz, label string, n_puts bigint, n_deletes bigint, put_bytes bigint, n_late bigint"


def _is_put() -> Column:
    return F.col("event_kind") == "put"


def _process_new_images(
    uploads: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    target: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``batch_handler`` with the event_id, path, event_time and content of each micro-batch's new images.

    ``uploads`` is a stream of Parquet files. Events are deduplicated by ID without reading image content.
    The batch's files are then read again, so each selected image is processed by the task that reads it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        glob_escaped_path = F.regexp_replace(
            url_to_path(F.col("file_path")), r"[\\*?{}\[\]]", r"\\$0"
        )
        if files := [
            row[0]
            for row in batch_df.select("file_path")
            .distinct()
            .select(glob_escaped_path)
            .collect()
        ]:
            images = fetch_selected_uploads(
                read_uploads(batch_df.sparkSession, files), batch_df
            )
            batch_handler(
                images.select("event_id", "path", "event_time", "content"), batch_id
            )

    puts = uploads.filter(_is_put() & is_image_name(F.col("path")))
    return start(
        deduplicate_events(puts.select("event_id", origin(), "_metadata.file_path")),
        process_batch,
        target,
        interval,
    )


def featurize_uploads(
    uploads: DataFrame, network: Network, target: str, interval: str | None = None
) -> StreamingQuery:
    """Append each uploaded image's features, or its rejection reason, to ``<target>/features``."""
    network = network.shared(uploads.sparkSession)

    def write_batch(images: DataFrame, batch_id: int) -> None:
        write_with_quarantine(
            featurize(images, network), f"{target}/features/batch={batch_id}"
        )

    return _process_new_images(uploads, write_batch, target, interval)


def read_upload_features(spark: SparkSession, target: str) -> DataFrame:
    return read_accepted(spark, f"{target}/features", FEATURES_SCHEMA, bulky=True)


def classify_uploads(
    uploads: DataFrame,
    network: Network,
    model_path: str,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each uploaded image's predicted class, or its rejection reason, to ``<target>/predictions``.

    The first run snapshots the saved model to ``<target>/model``, and restarts reuse that snapshot.
    """
    spark = uploads.sparkSession
    snapshot_path = f"{target}/model"
    is_restart = storage.exists(spark, f"{snapshot_path}/_SUCCESS")
    classifier = Classifier.load(
        spark, snapshot_path if is_restart else model_path
    ).require_width(network.n_features)
    if not is_restart:
        classifier.save(spark, snapshot_path)
    network = network.shared(spark)

    def write_batch(images: DataFrame, batch_id: int) -> None:
        with storage.cached(
            featurize(images.withColumn("label", extract_label(F.col("path"))), network)
        ) as features_df:
            predictions_df = classifier.predict(features_df.filter(F.isnull("reason")))
            rejected_df = features_df.filter(F.isnotnull("reason")).drop("features")
            output_df = predictions_df.unionByName(
                rejected_df, allowMissingColumns=True
            )
            write_with_quarantine(output_df, f"{target}/predictions/batch={batch_id}")

    return _process_new_images(uploads, write_batch, target, interval)


def read_upload_predictions(spark: SparkSession, target: str) -> DataFrame:
    return read_accepted(spark, f"{target}/predictions", PREDICTIONS_SCHEMA)


def _catalog_table(
    spark: SparkSession, target: str, buckets: int | None = None
) -> BucketedTable:
    return BucketedTable(
        spark, f"{target}/catalog", CATALOG_SCHEMA, F.col("path"), buckets
    )


def _get_latest_events(events: DataFrame) -> DataFrame:
    latest = F.max(F.struct("event_time", "event_id", "event_kind", "n_bytes")).alias(
        "event"
    )
    return events.groupBy("path").agg(latest).select("path", "event.*")


def _read_uncompacted_changes(
    spark: SparkSession, target: str, n_compactions: int
) -> DataFrame:
    """Read the changes not covered by the first ``n_compactions`` compactions. Older partitions are pruned."""
    if not storage.exists(spark, f"{target}/changes"):
        return create_empty_df(spark, CATALOG_SCHEMA)
    changes = scan_parquet(
        spark, f"{target}/changes", f"{CATALOG_SCHEMA}, batch bigint"
    )
    return changes.filter(
        F.col("batch") > (n_compactions - 1) * BATCHES_PER_COMPACTION
    ).drop("batch")


def maintain_catalog(
    uploads: DataFrame,
    target: str,
    buckets: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the latest event per path under ``target``. Deletes are kept as tombstones to suppress older puts.

    Each batch appends to ``changes``, so its cost depends only on its size. The first batch and every
    ``BATCHES_PER_COMPACTION``-th after it also compact the changes into ``catalog``; ``read_catalog`` reads both.
    """

    def write_batch(events: DataFrame, batch_id: int) -> None:
        spark, (version, batches_since_compaction) = events.sparkSession, divmod(
            batch_id, BATCHES_PER_COMPACTION
        )
        write_table(_get_latest_events(events), f"{target}/changes/batch={batch_id}")
        if not batches_since_compaction:
            changes = _read_uncompacted_changes(spark, target, version)
            _catalog_table(spark, target, buckets).merge(
                changes,
                lambda old, new: _get_latest_events(old.unionByName(new)),
                version,
            )

    uploads_with_size = uploads.withColumn(
        "n_bytes", F.octet_length("content").cast("bigint")
    )
    return start(
        uploads_with_size.select(
            "path", "event_id", "event_time", "event_kind", "n_bytes"
        ),
        write_batch,
        target,
        interval,
    )


def read_catalog(spark: SparkSession, target: str) -> DataFrame:
    """Return the files that currently exist, i.e. those whose latest event is a put."""
    catalog = _catalog_table(spark, target)
    active_files = _get_latest_events(
        _read_uncompacted_changes(spark, target, catalog.n_merges()).unionByName(
            catalog.read()
        )
    ).filter(_is_put())
    return active_files.select(
        "path",
        extract_label(F.col("path")).alias("label"),
        "event_id",
        "event_time",
        "n_bytes",
    )


def _windows(spark: SparkSession, target: str) -> BucketedTable:
    return BucketedTable(
        spark, f"{target}/windows", WINDOWS_SCHEMA, F.col("window_start").cast("date")
    )


def maintain_windows(
    uploads: DataFrame,
    target: str,
    window_duration: str = "1 hour",
    late_minutes: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Count puts, deletes, bytes and late arrivals per class and event-time window in ``<target>/windows``.

    Windows are never finalized: a late event updates the window it belongs to.
    """
    deadline = F.timestamp_add("MINUTE", F.lit(late_minutes), F.col("event_time"))
    metrics = {
        "n_puts": _is_put(),
        "n_deletes": ~_is_put(),
        "put_bytes": F.zeroifnull(F.when(_is_put(), F.octet_length("content"))),
        "n_late": F.col("arrived_at") > deadline,
    }
    sum_metrics = aggregate_by(
        ["window_start", "label"], **{name: F.sum(name) for name in metrics}
    )

    def merge_batch(events: DataFrame, batch_id: int) -> None:
        _windows(events.sparkSession, target).merge(
            events.drop("event_id"), sum_metrics, batch_id
        )

    events = uploads.select(
        "event_id",
        F.window("event_time", window_duration)["start"].alias("window_start"),
        extract_label(F.col("path")).alias("label"),
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
    )
    return start(deduplicate_events(events), merge_batch, target, interval)


def read_windows(spark: SparkSession, target: str) -> DataFrame:
    return _windows(spark, target).read()
