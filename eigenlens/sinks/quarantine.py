"""Write valid rows and quarantine invalid ones in a single pass.

Rows with a non-null ``reason`` go to ``<target>/outcome=quarantined`` and all others to
``<target>/outcome=accepted``. Nothing is recomputed or cached, and both partitions commit together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.sinks.files import write_table
from eigenlens.sources.tables import create_empty_df, scan_parquet

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def _filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("outcome") == ACCEPTED).drop("outcome", "reason")


def write_with_quarantine(
    df: DataFrame, target: str, bulky: bool = False, codec: str | None = None
) -> DataFrame:
    """Overwrite ``target`` with ``df`` and return the accepted rows as written, without ``reason``."""
    outcome = F.when(F.isnull("reason"), ACCEPTED).otherwise(QUARANTINED)
    return _filter_accepted(
        write_table(
            df.withColumn("outcome", outcome),
            target,
            bulky,
            partition_by="outcome",
            codec=codec,
        )
    )


def read_accepted(
    spark: SparkSession, target: str, schema: str, bulky: bool = False
) -> DataFrame:
    """Read the accepted rows under ``target``. Partition pruning skips the quarantined files."""
    empty_df = create_empty_df(spark, schema)
    if not storage.exists(spark, target):
        return empty_df
    return _filter_accepted(
        scan_parquet(spark, target, f"{schema}, outcome string", bulky)
    ).select(*empty_df.columns)
