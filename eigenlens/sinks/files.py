"""Parquet and CSV writers, with matching readers that round-trip the data exactly."""

import random

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.functions.cells import SEPARATOR
from eigenlens.sources.tables import scan_parquet

# Spark's defaults would trim fields, escape quotes with a backslash and write the empty header field as "".
CSV_DIALECT = {
    "sep": SEPARATOR,
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default, Parquet writes at least 100 rows between page size checks, so large rows can overflow a page.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "64",
}

# Keep part files small: multiline CSV is not splittable, so each file is read by a single task.
CSV_PART_ROWS = 1_000_000

VECTOR_COLUMN = "pcaFeatures"


def write_table(
    df: DataFrame,
    path: str,
    bulky: bool = False,
    partition_by: str | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` and read it back, in small batches if ``bulky`` is set.

    ``codec`` defaults to the session's compression codec.
    """
    writer = df.write.options(
        partitionOverwriteMode="static", **LARGE_ROW_PARQUET_OPTIONS
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_by, compression=codec)
    return scan_parquet(df.sparkSession, path, df.schema, bulky).select(*df.columns)


def _with_scores(df: DataFrame) -> DataFrame:
    return df.withColumn("scores", vector_to_array(F.col(VECTOR_COLUMN))).drop(
        VECTOR_COLUMN
    )


def write_projection_parquet(projection_df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the projection, storing ``scores`` as an MLlib vector, and read it back."""
    vectors_df = projection_df.withColumn(
        VECTOR_COLUMN, array_to_vector(F.col("scores"))
    ).drop("scores")
    return _with_scores(write_table(vectors_df, path))


def read_projection_parquet(spark: SparkSession, path: str) -> DataFrame:
    return _with_scores(spark.read.parquet(path))


def write_indexed_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV directory at ``path``. The first column is the index and gets an empty header field."""
    writer = df.toDF("", *df.columns[1:]).write.option(
        "maxRecordsPerFile", CSV_PART_ROWS
    )
    writer.csv(path, mode="overwrite", **CSV_DIALECT)


def write_projection_csv(indexed_df: DataFrame, path: str, components: int) -> None:
    """Write the row_no, scores and path columns under the header ``;F1;F2;...;Path``."""
    score_cols = (
        F.col("scores")[axis].alias(f"F{axis + 1}") for axis in range(components)
    )
    write_indexed_csv(
        indexed_df.select("row_no", *score_cols, F.col("path").alias("Path")), path
    )


def read_projection_csv(
    spark: SparkSession, path: str, components: int | None = None
) -> DataFrame:
    """Read a projection CSV, inferring the number of ``components`` from the header if omitted."""
    components = components or len(spark.read.csv(path, **CSV_DIALECT).columns) - 2
    score_cols = [f"F{axis + 1}" for axis in range(components)]
    schema = ", ".join(
        ["row_no bigint", *(f"{name} double" for name in score_cols), "path string"]
    )
    csv_df = spark.read.csv(path, schema, multiLine=True, lineSep="\n", **CSV_DIALECT)
    return csv_df.select("row_no", F.array(*score_cols).alias("scores"), "path")


def write_run_report(
    spark: SparkSession, path: str, nb_images: int, nb_workers: int, elapsed: float
) -> None:
    """Write a run's timing report as a single CSV file with one data row."""
    csv_text = f";nb_images;nb_slaves;elapsed\n0;{nb_images};{nb_workers};{elapsed!r}\n"
    storage.write_bytes(spark, path, csv_text.encode())


def append_new_csv(df: DataFrame, path: str, key_col: str) -> DataFrame:
    """Append rows whose unique ``key_col`` value is not yet in the CSV directory and return its full contents.

    The append is idempotent: a rerun adds no duplicates, even after a partial failure.
    """
    reader = df.sparkSession.read.schema(df.schema)
    if storage.exists(df.sparkSession, path):
        df = df.join(reader.csv(path, **CSV_DIALECT), key_col, "left_anti").select(
            *df.columns
        )
    # Use a random attempt ID: with the shared default of 0, files staged by a killed job would be committed too.
    attempt_options = {
        "mapreduce.job.application.attempt.id": random.SystemRandom().randrange(
            1, 2**31
        )
    }
    df.write.options(**attempt_options).mode("append").csv(path, **CSV_DIALECT)
    return reader.csv(path, **CSV_DIALECT)
