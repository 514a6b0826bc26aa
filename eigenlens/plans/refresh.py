"""Incrementally apply image inserts, updates and deletes to a feature table without re-featurizing unchanged images."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens.functions.paths import is_image_name
from eigenlens.operators.inference import Network, featurize
from eigenlens.operators.skew import lookup_join, repartition_small_scan
from eigenlens.sinks.merged import BucketedTable, estimate_bucket_count, upsert_by
from eigenlens.sources.images import read_image_files
from eigenlens.sources.uploads import fetch_selected_uploads, read_uploads
from eigenlens.storage import materialize

SCHEMA = "path string, event_id bigint, modified_at timestamp_ntz, digest string, features array<float>, reason string"
DELETED = "deleted"


def _digest() -> Column:
    return F.sha2("content", 256).alias("digest")


def _get_latest_events(uploads: DataFrame) -> DataFrame:
    """Return the latest event per path, without content. Partial aggregation reduces hot keys before the shuffle."""
    is_put = F.col("event_kind") == "put"
    derived_columns = [
        is_put.alias("is_put"),
        F.when(is_put, _digest()).alias("digest"),
    ]
    event = F.struct(
        F.col("event_time").alias("modified_at"), "event_id", "origin", *derived_columns
    )
    return (
        uploads.groupBy("path")
        .agg(F.max(event).alias("event"))
        .select("path", "event.*")
    )


class FeatureTable:
    """Image features keyed by path, with each row's modification time and source event ID, if any.

    Deleted and undecodable files keep a tombstone row with null features, so stale events cannot revert them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        network: Network,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._path = path
        self._network = network
        self._buckets = buckets

    @property
    def _table(self) -> BucketedTable:
        return BucketedTable(
            self._spark,
            self._path,
            SCHEMA,
            F.col("path"),
            self._buckets,
            self._network.is_wide,
        )

    def features(self) -> DataFrame:
        return (
            self._table.read()
            .filter(F.isnull("reason"))
            .select("path", "event_id", "modified_at", "features")
        )

    def quarantine(self) -> DataFrame:
        """Return the files whose current content cannot be decoded, with the failure reason."""
        return (
            self._table.read()
            .filter(F.col("reason") != DELETED)
            .select("path", "event_id", "reason")
        )

    def load(self, image_root: str) -> None:
        """Run the initial load from an image store, if not already done. Its size sets the default bucket count."""
        if self._table.n_merges():
            return
        n_files = read_image_files(self._spark, image_root, with_bytes=False).count()
        self._buckets = self._buckets or estimate_bucket_count(
            4 * self._network.n_features * n_files
        )
        images = read_image_files(self._spark, image_root).select(
            "path", "modification_time", "content"
        )
        files = repartition_small_scan(images).select(
            "path",
            F.lit(None).cast("bigint").alias("event_id"),
            F.col("modification_time").alias("modified_at"),
            _digest(),
            "content",
        )
        self._table.merge(
            files, lambda _, new: featurize(new, self._network), version=0
        )

    def apply(self, uploads: DataFrame) -> None:
        """Upsert events from ``read_uploads``. Events may arrive out of order, and stale ones rewrite no files.

        Changes are detected using only timestamps, IDs and digests. Only new content is fetched, and it is decoded
        in the task that reads it. Stored features are neither joined with the events nor shuffled.
        """
        uploads = uploads.filter(is_image_name(F.col("path")))
        updates = materialize(
            self.new_rows(uploads, materialize(self.changes(uploads)))
        )
        self._table.merge(updates, upsert_by("path"), compact=False)

    def changes(self, uploads: DataFrame) -> DataFrame:
        """Return each path's latest event if it is newer than any stored row, with a ``same_content`` flag."""
        old = F.col("old")
        versions = self._table.read().select(
            "path", F.struct("modified_at", "event_id", "digest").alias("old")
        )
        # Rows from the initial load have a null event_id, so they take precedence over events with the same timestamp.
        is_newer = (F.col("modified_at") > old["modified_at"]) | (
            (F.col("modified_at") == old["modified_at"])
            & (F.col("event_id") > old["event_id"])
        )
        newer = (
            _get_latest_events(uploads)
            .join(versions, "path", "left")
            .filter(old.isNull() | is_newer)
        )
        return newer.withColumn(
            "same_content", F.coalesce(F.col("digest") == old["digest"], F.lit(False))
        ).drop("old")

    def new_rows(self, uploads: DataFrame, changes: DataFrame) -> DataFrame:
        """Build upsert rows for ``changes``: featurize new content, reuse unchanged features and tombstone deletes."""
        version_columns = ["path", "event_id", "modified_at", "digest"]
        files = fetch_selected_uploads(
            uploads, changes.filter("is_put AND NOT same_content")
        )
        files = files.select(
            "path",
            "event_id",
            F.col("event_time").alias("modified_at"),
            _digest(),
            "content",
        )
        existing = self._table.read().select("path", "features", "reason")
        unchanged = lookup_join(
            existing,
            changes.filter("same_content").select(version_columns),
            ["path"],
            "path",
        )
        deleted = changes.filter("NOT is_put").select(
            *version_columns, F.lit(DELETED).alias("reason")
        )
        return (
            featurize(files, self._network)
            .unionByName(unchanged)
            .unionByName(deleted, allowMissingColumns=True)
        )


def refresh_features(
    spark: SparkSession,
    image_root: str,
    uploads_path: str,
    network: Network,
    target: str,
    buckets: int | None = None,
) -> DataFrame:
    """Create a store's feature table if it does not exist, merge the upload events and return the features."""
    table = FeatureTable(spark, target, network, buckets)
    table.load(image_root)
    table.apply(read_uploads(spark, uploads_path))
    return table.features()
