"""Schemas and readers for the Parquet tables in a data directory."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from eigenlens import storage

SCHEMAS = {
    "image_files": "path string, modification_time timestamp_ntz, length bigint, content binary",
    "image_uploads": (
        "event_id bigint, path string, event_kind string, event_time timestamp_ntz, "
        "arrived_at timestamp_ntz, content binary"
    ),
    "image_frames": "frame_id bigint, path string, height int, width int, n_channels int, pixels binary",
    "model_layers": (
        "layer_id bigint, model_name string, layer_no int, kernel_size int, stride int, padding int, "
        "in_channels int, out_channels int, residual boolean, weights array<float>, bias array<float>"
    ),
    "saved_axes": "axis_id bigint, basis string, component int, weights array<double>",
    "feature_vectors": (
        "image_id bigint, path string, label string, extracted_at timestamp_ntz, features array<float>"
    ),
    "feature_maps": "map_id bigint, path string, activations array<array<array<float>>>",
    "projected_points": "run_id bigint, row_no bigint, path string, scores array<double>",
    "run_manifests": "run_id bigint, row_no bigint, path string",
    "run_reports": "run_id bigint, nb_images int, nb_slaves int, elapsed double, run_ts timestamp_ntz",
    "run_artifacts": "path string, modification_time timestamp_ntz, body string",
}

# Tables whose rows can decompress to hundreds of kilobytes or more.
LARGE_ROW_TABLES = frozenset(
    {"image_files", "image_uploads", "image_frames", "feature_maps"}
)

# By default a scan decodes 4,096 rows per batch, which takes gigabytes for large rows, and does not split
# files under 4 MB, regardless of their uncompressed size.
LARGE_ROW_SCAN_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.files.openCostInBytes": "128k",
}

DEFAULT_BATCH_BYTES = 256 << 30

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
LARGE_ROW_ARROW_BATCH_SIZE = "4m"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_table(path: str) -> bool:
    """Return whether ``path`` refers to a listing table (one row per file) rather than a directory tree."""
    return path.rstrip("/").endswith(".parquet")


def create_local_df(
    spark: SparkSession, rows: list[dict], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    return create_local_df(spark, [], schema)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` to the clone, leaving the original unchanged."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def scan_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    load: Callable[[DataFrameReader], DataFrame],
) -> DataFrame:
    """Create a scan that uses ``settings``, without changing the caller's session config.

    A scan uses the config of the session that created it, so it is built in a cloned session and then
    attached to the caller's session through a union.
    """
    scan_df = load(clone_session(spark, settings).read)
    return create_empty_df(spark, scan_df.schema).unionByName(scan_df)


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Attach ``df`` to a cloned session with small Arrow batches, unless its session already sets a batch size.

    Large rows fill Spark's default 64 MB batches, and every Python worker holds several batches. The size
    comes from the session that runs the query, so the result stays in the cloned session.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_SETTING, None):
        return df
    cloned_session = clone_session(
        df.sparkSession, {ARROW_BATCH_SETTING: LARGE_ROW_ARROW_BATCH_SIZE}
    )
    return create_empty_df(cloned_session, df.schema).unionByName(df)


def scan_parquet(
    spark: SparkSession, path: str, schema: str | StructType, bulky: bool = False
) -> DataFrame:
    """Read Parquet with an explicit schema. Set ``bulky`` to read large rows in small batches."""

    def load(reader: DataFrameReader) -> DataFrame:
        return reader.schema(schema).parquet(path)

    return (
        scan_with_settings(spark, LARGE_ROW_SCAN_SETTINGS, load)
        if bulky
        else load(spark.read)
    )


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` with the schema of the table ``name``."""
    return scan_parquet(spark, path, SCHEMAS[name], name in LARGE_ROW_TABLES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), name)


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataStreamReader:
    """Create a file stream reader limited to about ``batch_bytes`` per micro-batch.

    ``maxFileAge`` is raised because the default would skip files that arrive a week late.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="365000d"
    )


def stream_parquet(
    spark: SparkSession, path: str, name: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, using the schema of the table ``name``.

    Tables with large rows are streamed in a cloned session with a small reader batch size.
    """
    if name in LARGE_ROW_TABLES:
        spark = clone_session(spark, LARGE_ROW_SCAN_SETTINGS)
    if storage.is_file(spark, path):
        # A file stream requires a directory or a glob, so express a single file as a glob.
        parent_dir, _, file_name = storage.qualify_path(spark, path).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return (
        create_file_stream_reader(spark, batch_bytes)
        .schema(SCHEMAS[name])
        .parquet(path)
    )
