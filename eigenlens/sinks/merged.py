"""Crash-safe merges into a Parquet table, with each batch of changes applied exactly once."""

from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.operators.skew import lookup_join
from eigenlens.sinks.files import LARGE_ROW_PARQUET_OPTIONS
from eigenlens.sources.tables import create_empty_df, scan_parquet

MergeStrategy = Callable[[DataFrame, DataFrame], DataFrame]

TARGET_BUCKET_BYTES = 32 << 20


def estimate_bucket_count(n_bytes: int) -> int:
    """Return a bucket count such that one change to a table of this size rewrites about ``TARGET_BUCKET_BYTES``."""
    return n_bytes // TARGET_BUCKET_BYTES + 1


def upsert_by(key: str) -> MergeStrategy:
    """Return a merge strategy that upserts on ``key``. The changes must be materialized."""

    def upsert(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        flagged_df = lookup_join(
            existing_df,
            changes_df.select(key, F.lit(True).alias("_changed")),
            [key],
            key,
            "left",
        )
        return (
            flagged_df.filter(F.isnull("_changed"))
            .drop("_changed")
            .unionByName(changes_df)
        )

    return upsert


def aggregate_by(keys: Sequence[str], **aggregates: Column) -> MergeStrategy:
    """Return a merge strategy that aggregates existing and new rows by ``keys``. Their columns must match."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        lambda existing_df, changes_df: existing_df.unionByName(changes_df)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


class BucketedTable:
    """A plain Parquet table in ``<path>/rows``, partitioned by a hash of ``bucket_by``.

    A merge rewrites only the affected buckets. It stages them in ``<path>/staged`` and then publishes
    them, writing a marker to ``<path>/log`` after each step; the next merge completes an interrupted
    publish. A bucket is a directory with any number of files, so it need not fit in one task.
    The first merge fixes the bucket count (default: one per core). Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        bucket_by: Column,
        buckets: int | None = None,
        bulky: bool = False,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._bulky = bulky
        self._bucket_by = bucket_by
        self._buckets = buckets or spark.sparkContext.defaultParallelism

    def read(self) -> DataFrame:
        """Read the table as of the last merge."""
        if not self._is_marked(0, "done"):
            return create_empty_df(self._spark, self._schema)
        return self._scan("rows").drop("bucket")

    def merge(
        self,
        changes_df: DataFrame,
        strategy: MergeStrategy,
        version: int | None = None,
        compact: bool = True,
    ) -> None:
        """Overwrite the affected buckets with ``strategy(existing_df, changes_df)``. Empty input rewrites no data.

        ``strategy`` must keep a row for every key, using tombstones for deletes. ``version`` numbers merges
        from 0, like a streaming batch ID; an already applied version is skipped. If ``compact`` is false,
        rows are not shuffled by bucket before the write, which produces more files.
        """
        next_version = self._recover()
        if version is not None and version < next_version:
            return
        if version is not None and version > next_version:
            raise ValueError(
                f"{self._path} has not had merge {next_version}, so it cannot take merge {version}"
            )
        if next_version:
            self._buckets = int(
                storage.read_bytes(self._spark, f"{self._path}/log/buckets")
            )
        bucket = F.pmod(F.hash(self._bucket_by), F.lit(self._buckets))

        def write_merged(existing_df: DataFrame, subdir: str) -> None:
            merged_df = strategy(existing_df, changes_df).withColumn("bucket", bucket)
            self._write(
                merged_df.hint("rebalance", "bucket") if compact else merged_df, subdir
            )

        if not next_version:
            storage.write_bytes(
                self._spark, f"{self._path}/log/buckets", str(self._buckets).encode()
            )
            write_merged(self.read(), "rows")
        elif affected_buckets := [
            row[0] for row in changes_df.select(bucket).distinct().collect()
        ]:
            write_merged(
                self._scan("rows")
                .filter(F.col("bucket").isin(affected_buckets))
                .drop("bucket"),
                "staged",
            )
            self._mark(next_version, "staged")
            self._publish()
        self._mark(next_version, "done")

    def n_merges(self) -> int:
        """Return the number of completed merges."""
        upper_bound = 1
        while self._is_marked(upper_bound, "done"):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            key=lambda version: not self._is_marked(version, "done"),
        )

    def _recover(self) -> int:
        """Complete any merge that was staged but not published, and return the next version."""
        next_version = self.n_merges()
        if not self._is_marked(next_version, "staged"):
            return next_version
        self._publish()
        self._mark(next_version, "done")
        return next_version + 1

    def _publish(self) -> None:
        self._write(self._scan("staged"), "rows", replace="dynamic")

    def _scan(self, subdir: str) -> DataFrame:
        return scan_parquet(
            self._spark,
            f"{self._path}/{subdir}",
            f"{self._schema}, bucket int",
            self._bulky,
        )

    def _write(self, df: DataFrame, subdir: str, replace: str = "static") -> None:
        writer = df.write.options(
            partitionOverwriteMode=replace, **LARGE_ROW_PARQUET_OPTIONS
        )
        writer.parquet(f"{self._path}/{subdir}", mode="overwrite", partitionBy="bucket")

    def _is_marked(self, version: int, step: str) -> bool:
        return storage.exists(self._spark, f"{self._path}/log/{version}.{step}")

    def _mark(self, version: int, step: str) -> None:
        storage.write_bytes(self._spark, f"{self._path}/log/{version}.{step}")
