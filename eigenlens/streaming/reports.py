"""Maintain a scalability summary table as report files arrive in an output store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eigenlens.operators.timings import RUN_CONFIG_KEY
from eigenlens.sinks.merged import BucketedTable, aggregate_by
from eigenlens.sinks.quarantine import write_with_quarantine
from eigenlens.streaming.batches import start

SUMMARY_SCHEMA = (
    "nb_images int, nb_slaves int, n_runs bigint, min_elapsed double, sum_elapsed double, max_elapsed double, "
    "last_landed timestamp_ntz"
)


def _summary_table(spark: SparkSession, target: str) -> BucketedTable:
    return BucketedTable(
        spark, f"{target}/summary", SUMMARY_SCHEMA, F.col("nb_images"), buckets=1
    )


def maintain_timings(
    report_lines_df: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate a stream of report lines by run configuration into ``<target>/summary``.

    The individual lines, both accepted and quarantined, are appended to ``<target>/lines``.
    """
    merge_strategy = aggregate_by(
        RUN_CONFIG_KEY,
        n_runs=F.sum("n_runs"),
        min_elapsed=F.min("min_elapsed"),
        sum_elapsed=F.sum("sum_elapsed"),
        max_elapsed=F.max("max_elapsed"),
        last_landed=F.max("last_landed"),
    )

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        runs_df = write_with_quarantine(
            lines_df, f"{target}/lines/batch={batch_id}"
        ).select(
            *RUN_CONFIG_KEY,
            F.lit(1).alias("n_runs"),
            *(
                F.col("elapsed").alias(f"{stat}_elapsed")
                for stat in ("min", "sum", "max")
            ),
            F.col("modification_time").alias("last_landed"),
        )
        _summary_table(lines_df.sparkSession, target).merge(
            runs_df, merge_strategy, batch_id
        )

    return start(report_lines_df, process_batch, target, interval)


def read_timings(spark: SparkSession, target: str) -> DataFrame:
    """Return the run count, min/mean/max elapsed time and latest report arrival time per run configuration."""
    mean_elapsed = (F.col("sum_elapsed") / F.col("n_runs")).alias("mean_elapsed")
    return (
        _summary_table(spark, target)
        .read()
        .select(
            *RUN_CONFIG_KEY,
            "n_runs",
            "min_elapsed",
            mean_elapsed,
            "max_elapsed",
            "last_landed",
        )
    )
