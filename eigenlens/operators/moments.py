"""Single-pass count, mean and scatter matrix of feature vectors, globally or per group.

Each task pre-aggregates its rows into partial moments per group, which merge exactly (Chan, Golub and
LeVeque, 1979). Shuffle size therefore depends on the number of tasks and groups, not on the number of
rows per group.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from math import ceil
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenlens.operators.batches import blocks, require_width, to_matrix
from eigenlens.session import estimate_aggregation_tasks, get_parallelism

# The scatter matrix of this many features takes 32 MiB.
MAX_WIDTH = 2048

TASK_MEMORY_BYTES = 256 << 20
MERGE_FAN_IN = 16


@dataclass(frozen=True)
class Moments:
    """Mergeable summary statistics for ``count`` vectors, never larger than the vectors themselves.

    ``table`` stores the raw vectors while ``count`` is at most the number of features. Otherwise it stores
    their mean, followed by their scatter matrix (the sum of outer products of the centred vectors).
    """

    count: int
    table: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Moments":
        if vectors.shape[1] > MAX_WIDTH:
            raise ValueError(
                f"a scatter matrix takes at most {MAX_WIDTH} features; pool or project them first"
            )
        vectors = vectors.astype(np.float64)
        return cls(
            len(vectors),
            (
                vectors
                if len(vectors) <= vectors.shape[1]
                else _compute_mean_and_scatter(vectors)
            ),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Moments":
        count, width = np.frombuffer(data, np.int64, 2)
        return cls(
            int(count), np.frombuffer(data, np.float64, offset=16).reshape(-1, width)
        )

    def to_bytes(self) -> bytes:
        return (
            np.array([self.count, self.width], np.int64).tobytes()
            + self.table.tobytes()
        )

    @property
    def width(self) -> int:
        return self.table.shape[1]

    @cached_property
    def _condensed(self) -> np.ndarray:
        return (
            _compute_mean_and_scatter(self.table)
            if self.count <= self.width
            else self.table
        )

    @property
    def mean(self) -> np.ndarray:
        return self._condensed[0]

    @property
    def scatter(self) -> np.ndarray:
        return self._condensed[1:]

    @property
    def products(self) -> np.ndarray:
        """The sum of outer products of the uncentred vectors."""
        return self.scatter + self.count * np.outer(self.mean, self.mean)

    def __add__(self, other: "Moments") -> "Moments":
        if self.width != other.width:
            raise ValueError(
                f"vectors must be of one width, not {self.width} and {other.width}"
            )
        count = self.count + other.count
        if count <= self.width:
            return Moments(count, np.vstack([self.table, other.table]))
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        mean = self.mean + delta * (other.count / count)
        return Moments(
            count, np.vstack([mean, self.scatter + other.scatter + between_scatter])
        )


def _compute_mean_and_scatter(vectors: np.ndarray) -> np.ndarray:
    # Shift by the first vector so that constant features have deviations of exactly 0.
    deviations = vectors - vectors[0]
    offset = deviations.mean(axis=0)
    deviations -= offset
    return np.vstack([vectors[0] + offset, deviations.T @ deviations])


def deserialize_moments(column: pa.Array) -> Iterator[Moments]:
    """Deserialize each value of a binary ``moments`` column."""
    return (Moments.from_bytes(value.as_py()) for value in column)


def group_indices_by_value(column: pa.Array) -> Iterator[tuple[object, np.ndarray]]:
    """Return (value, row indices) for each distinct value of a column, including null."""
    encoded = column.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    end_offsets = np.cumsum(np.bincount(codes))
    return zip(
        encoded.dictionary.to_pylist(),
        np.split(np.argsort(codes, kind="stable"), end_offsets[:-1]),
    )


def compute_partial_moments(
    vectors: DataFrame, group_col: str, memory_bytes: int = TASK_MEMORY_BYTES
) -> DataFrame:
    """Pre-aggregate vectors into one (``group_col``, moments) row per task and group.

    A task flushes whenever its buffer exceeds ``memory_bytes``, so it may emit several rows for a group.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: dict[object, Moments] = {}

        def flush(key_type: pa.DataType) -> pa.RecordBatch:
            keys = list(buffer)
            return pa.record_batch(
                {
                    group_col: pa.array(keys, key_type),
                    "moments": [buffer.pop(k).to_bytes() for k in keys],
                }
            )

        for batch in blocks(batches):
            matrix = to_matrix(batch["features"])
            for key, indices in group_indices_by_value(batch[group_col]):
                partial = Moments.of(matrix[indices])
                buffer[key] = buffer[key] + partial if key in buffer else partial
            if sum(moments.table.nbytes for moments in buffer.values()) > memory_bytes:
                yield flush(batch[group_col].type)
        if buffer:
            yield flush(batch[group_col].type)

    key_type = vectors.schema[group_col].dataType.simpleString()
    return vectors.select(group_col, "features").mapInArrow(
        aggregate_partition, f"{group_col} {key_type}, moments binary"
    )


def _merge_groups(partials: DataFrame, *keys: str) -> DataFrame:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in blocks(batches):
            partial = reduce(add, deserialize_moments(batch["moments"]))
            total = partial if total is None else total + partial
        yield batch.select(keys)[:1].append_column("moments", [total.to_bytes()])

    keyed_df = partials.select(*keys, "moments")
    return keyed_df.groupBy(*keys).applyInArrow(merge, keyed_df.schema)


def merge_moments(partials: DataFrame, group_col: str) -> DataFrame:
    """Merge partial moments into one row per group, using two-stage aggregation on large clusters."""
    num_buckets = get_parallelism(partials.sparkSession) // MERGE_FAN_IN
    if num_buckets > 1:
        partials = _merge_groups(
            partials.withColumn("lane", F.spark_partition_id() % num_buckets),
            group_col,
            "lane",
        )
    return _merge_groups(partials, group_col)


def compute_group_moments(vectors: DataFrame, group_col: str) -> DataFrame:
    """Return one (``group_col``, moments) row per group. Null keys form their own group."""
    return merge_moments(compute_partial_moments(vectors, group_col), group_col)


def _tree_aggregate_moments(
    df: DataFrame, to_moments: Callable[[pa.Array], Moments]
) -> Moments | None:
    """Compute moments for each block of a single column, tree-aggregate them and collect the result."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (to_moments(batch[0]) for batch in blocks(batches))
        if first := next(partials, None):
            yield pa.record_batch({"moments": [sum(partials, first).to_bytes()]})

    num_buckets = estimate_aggregation_tasks(df)
    totals = (
        df.coalesce(num_buckets)
        .mapInArrow(aggregate_partition, "moments binary")
        .withColumn("lane", F.spark_partition_id())
    )
    while num_buckets > MERGE_FAN_IN:
        num_buckets = ceil(num_buckets / MERGE_FAN_IN)
        totals = _merge_groups(
            totals.withColumn("lane", F.col("lane") % num_buckets), "lane"
        )
    collected = [Moments.from_bytes(row.moments) for row in totals.collect()]
    return reduce(add, collected) if collected else None


def reduce_moments(moments_df: DataFrame) -> Moments | None:
    """Merge all values of the ``moments`` column, or return None if the DataFrame is empty."""
    return _tree_aggregate_moments(
        moments_df.select("moments"),
        lambda column: reduce(add, deserialize_moments(column)),
    )


def compute_global_moments(
    vectors: DataFrame, width: int | None = None
) -> Moments | None:
    """Compute moments over all vectors, validating them against ``width``. Return None for empty input."""
    return _tree_aggregate_moments(
        vectors.select("features"),
        lambda column: Moments.of(require_width(to_matrix(column), width)),
    )
