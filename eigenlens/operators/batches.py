"""Convert vectors between Spark columns and NumPy matrices, one Arrow batch at a time.

Spark copies arrays element by element but binary values in bulk, which is several times faster for
wide vectors. A vector column therefore uses one of three layouts, all supported by ``to_matrix``:

* ``ARRAY``: a numeric array that can be queried in SQL.
* ``PACKED``: raw float32 bytes, for storing wide vectors.
* ``SPARSE``: a bitmask plus the bytes of the non-zero values, for caching. Most activations of a
  ReLU network are zero.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Keep a block under 32 MiB when cast to doubles. At that size and above, the allocator maps new pages every time.
BLOCK_BYTES = 12 << 20

BatchFunction = Callable[[pa.RecordBatch], Sequence[pa.Array]]


def _offsets(column: pa.Array) -> np.ndarray:
    is_large = pa.types.is_large_binary(column.type) or pa.types.is_large_list(
        column.type
    )
    offsets = np.frombuffer(
        column.buffers()[1],
        np.int64 if is_large else np.int32,
        column.offset + len(column) + 1,
    )
    return offsets[column.offset :]


def from_binary(column: pa.Array, value_type: type) -> np.ndarray:
    start, end = _offsets(column)[[0, -1]]
    return np.frombuffer(column.buffers()[2][start:end], value_type)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _row_offsets(matrix: np.ndarray) -> np.ndarray:
    return np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]


def _from_sparse(vectors: pa.StructArray) -> np.ndarray:
    masks = to_matrix(vectors.field("mask"), np.uint8)
    width = vectors.field("width")[0].as_py()
    matrix = np.zeros((len(vectors), width), np.float32)
    nonzero_indices = np.flatnonzero(
        np.unpackbits(masks, axis=1, count=width).view(bool)
    )
    matrix.ravel()[nonzero_indices] = from_binary(vectors.field("values"), np.float32)
    return matrix


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, packed_type: type = np.float32
) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    is_sparse = pa.types.is_struct(vectors.type)
    if vectors.null_count or np.ptp(
        vectors.field("width").to_numpy() if is_sparse else np.diff(_offsets(vectors))
    ):
        raise ValueError("vectors must be non-null and of one width")
    if is_sparse:
        return _from_sparse(vectors)
    if pa.types.is_nested(vectors.type):
        return (
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        )
    return from_binary(vectors, packed_type).reshape(len(vectors), -1)


def require_width(matrix: np.ndarray, width: int | None) -> np.ndarray:
    """Validate that ``matrix`` has ``width`` columns, if specified, and return it."""
    if width not in (None, matrix.shape[1]):
        raise ValueError(
            f"vectors must be of one width, not {width} and {matrix.shape[1]}"
        )
    return matrix


def to_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an array column."""
    return pa.ListArray.from_arrays(_row_offsets(matrix), matrix.ravel())


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Pack the rows of a matrix into a binary column."""
    return to_binary(matrix.ravel(), _row_offsets(matrix))


def to_sparse(matrix: np.ndarray) -> pa.Array:
    """Encode each row of a float32 matrix as its width, a bitmask and its non-zero values."""
    mask = matrix != 0
    nonzero_indices = np.flatnonzero(mask)
    widths = pa.array(np.full(len(matrix), matrix.shape[1], np.int32))
    values = to_binary(
        matrix.ravel()[nonzero_indices],
        np.searchsorted(nonzero_indices, _row_offsets(matrix)),
    )
    return pa.StructArray.from_arrays(
        [widths, to_packed(np.packbits(mask, axis=1)), values],
        ["width", "mask", "values"],
    )


class Layout(NamedTuple):
    """The Spark type of a float32 vector column, and the function that encodes a matrix as that type."""

    data_type: str
    encode: Callable[[np.ndarray], pa.Array]


ARRAY = Layout("array<float>", to_arrays)
PACKED = Layout("binary", to_packed)
SPARSE = Layout("struct<width:int,mask:binary,values:binary>", to_sparse)


def rows_per_block(width: int) -> int:
    """Return how many vectors of ``width`` values fill a block of about ``BLOCK_BYTES``, regardless of layout."""
    return max(1, BLOCK_BYTES // (4 * width))


def blocks(
    batches: Iterable[pa.RecordBatch], max_rows: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``max_rows`` rows, or of about ``BLOCK_BYTES`` by default."""
    for batch in batches:
        step = max_rows or max(1, BLOCK_BYTES * batch.num_rows // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def replace_columns(
    df: DataFrame,
    input_columns: Sequence[str],
    output_schema: str,
    make_batch_fn: Callable[[], BatchFunction],
    max_rows: int | None = None,
) -> DataFrame:
    """Replace ``input_columns`` with the ``output_schema`` columns; all other columns pass through.

    ``make_batch_fn`` runs once per non-empty task to load any resources the task needs. It returns the
    function that computes the new columns from a batch.
    """
    passthrough_fields = [
        field for field in df.schema if field.name not in input_columns
    ]
    schema = StructType(passthrough_fields + StructType.fromDDL(output_schema).fields)
    passthrough_names = [field.name for field in passthrough_fields]
    names = schema.names

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_fn = None
        for batch in blocks(batches, max_rows):
            batch_fn = batch_fn or make_batch_fn()
            yield pa.record_batch(
                [*batch.select(passthrough_names).columns, *batch_fn(batch)],
                names=names,
            )

    return df.mapInArrow(transform, schema)


def group_for_cogroup(df: DataFrame, *keys: str) -> GroupedData:
    """Group ``df`` by ``keys``, aliasing every column to avoid ambiguity when both cogroup sides share a source."""
    return df.select(*(F.col(name).alias(name) for name in df.columns)).groupBy(*keys)


def with_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Convert ``features`` to ``layout``. Arrays of doubles are left unchanged to avoid losing precision."""
    if df.schema["features"].dataType.simpleString() in (
        "array<double>",
        layout.data_type,
    ):
        return df
    encode = layout.encode

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [encode(to_matrix(batch["features"]).astype(np.float32, copy=False))]

    return replace_columns(
        df, ["features"], f"features {layout.data_type}", lambda: encode_batch
    )
