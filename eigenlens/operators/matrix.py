"""A distributed matrix backed by a feature column, for multi-pass algorithms."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eigenlens.operators.batches import (
    SPARSE,
    BatchFunction,
    rows_per_block,
    blocks,
    require_width,
    replace_columns,
    to_arrays,
    to_matrix,
    with_layout,
)
from eigenlens.session import MAX_TASK_WAVES, estimate_aggregation_tasks
from eigenlens.storage import cached, materialize_as_table

VALUES_PER_CHUNK = 1 << 16
FAN_IN = 128
MAX_COLLECTED_BYTES = 128 << 20
CHUNK_SCHEMA = "piece int, lane int, sums binary"

# Below this many values, a task spends more time loading operands and sending its result than processing rows.
MIN_TASK_VALUES = 1 << 22


@dataclass(frozen=True)
class FeatureExpansion:
    """A cheap final transform that expands ``n_inputs`` values into a full feature vector.

    Storing the inputs and reapplying the transform on every pass is cheaper than storing the features.
    ``build()`` returns a function that maps a matrix of inputs to one output per row.
    """

    n_inputs: int
    build: Callable[[], Callable[[np.ndarray], np.ndarray]]


def _make_block_reader(
    width: int, head: FeatureExpansion | None
) -> Callable[[pa.RecordBatch], np.ndarray]:
    apply_head = head.build() if head else np.asarray
    return lambda batch: require_width(
        apply_head(to_matrix(batch["features"])).reshape(batch.num_rows, -1), width
    )


def _unflatten(
    values: np.ndarray, shapes: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    parts = np.split(values, np.cumsum([prod(shape) for shape in shapes])[:-1])
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]


def _split_into_chunks(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    for chunk_id, start in enumerate(range(0, len(values), VALUES_PER_CHUNK)):
        sums = values[start : start + VALUES_PER_CHUNK]
        if sums.any():
            yield pa.record_batch(
                {"piece": pa.array([chunk_id], pa.int32()), "sums": [sums.tobytes()]}
            )


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in blocks(batches):
        total = total + to_matrix(batch["sums"], np.float64).sum(axis=0)
    yield pa.record_batch(
        {
            "piece": batch["piece"][:1],
            "lane": batch["lane"][:1],
            "sums": [total.tobytes()],
        }
    )


class FeatureMatrix:
    """A distributed matrix with ``width`` features per row. Only aggregates are collected to the driver.

    If ``head`` is given, the ``features`` column holds the head's inputs.
    """

    def __init__(
        self,
        df: DataFrame,
        width: int,
        head: FeatureExpansion | None = None,
        max_collected_bytes: int = MAX_COLLECTED_BYTES,
    ):
        self.rows = df
        self.width = width
        self._head = head
        self._tasks = 0
        self._max_collected_bytes = max_collected_bytes

    @classmethod
    @contextmanager
    def hold(cls, df: DataFrame, width: int) -> Iterator["FeatureMatrix"]:
        """Yield a matrix over ``df``, cached in the sparse layout for the duration of the ``with`` block."""
        with cached(with_layout(df, SPARSE)) as sparse_df:
            yield cls(sparse_df, width)

    def map(
        self,
        block_fn: Callable[..., Sequence[pa.Array]],
        output_schema: str,
        *operands: np.ndarray
    ) -> DataFrame:
        """Replace ``features`` with the columns returned by ``block_fn(block, *operands)``."""
        operands_bc = self.rows.sparkSession.sparkContext.broadcast(operands)
        width = self.width
        head = self._head

        def make_batch_fn() -> BatchFunction:
            read_block = _make_block_reader(width, head)
            return lambda batch: block_fn(read_block(batch), *operands_bc.value)

        return replace_columns(
            self.rows, ["features"], output_schema, make_batch_fn, rows_per_block(width)
        )

    def sum(
        self,
        block_fn: Callable[..., Sequence],
        shapes: Sequence[tuple[int, ...]],
        *operands: np.ndarray
    ) -> list[np.ndarray]:
        """Sum ``block_fn(block, *operands)``, which returns arrays of the given ``shapes``, over all row blocks.

        The input is coalesced to a few task waves, so task output scales with cluster size rather than row count.
        """
        operands_bc = self.rows.sparkSession.sparkContext.broadcast(operands)
        width = self.width
        head = self._head
        shapes, self._tasks = [(), *shapes], self._tasks or estimate_aggregation_tasks(
            self.rows
        )
        size = sum(map(prod, shapes))

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            read_block = _make_block_reader(width, head)
            acc = np.zeros(size)
            for batch in blocks(batches, rows_per_block(width)):
                for total, block_sum in zip(
                    _unflatten(acc, shapes),
                    (batch.num_rows, *block_fn(read_block(batch), *operands_bc.value)),
                ):
                    total += block_sum
            yield from _split_into_chunks(acc)

        chunks_df = (
            self.rows.select("features")
            .coalesce(self._tasks)
            .mapInArrow(sum_partition, "piece int, sums binary")
        )
        count, *totals = _unflatten(self._gather(chunks_df, size), shapes)
        operands_bc.destroy()
        self._tasks = min(self._tasks, int(count) * width // MIN_TASK_VALUES + 1)
        return totals

    def sum_and_project(
        self,
        directions: np.ndarray,
        block_fn: Callable[..., Sequence],
        shapes: Sequence[tuple[int, ...]],
        *operands
    ) -> tuple[list[np.ndarray], DataFrame]:
        """Compute ``sum`` and, in the same pass, replace ``features`` with their projection onto ``directions``.

        Intended for rows that are expensive to compute. The projected rows are materialized in shared storage.
        """
        sc = self.rows.sparkSession.sparkContext
        width = self.width
        head = self._head
        operands_bc = sc.broadcast((directions, *operands))
        size = sum(map(prod, shapes))
        passthrough_schema, self._tasks = (
            self.rows.drop("features").schema,
            MAX_TASK_WAVES * sc.defaultParallelism,
        )
        schema = StructType(
            passthrough_schema.fields
            + StructType.fromDDL(
                "features array<double>, piece int, sums binary"
            ).fields
        )
        arrow_schema = to_arrow_schema(schema.toNullable())

        def pad_to_schema(batch: pa.RecordBatch) -> pa.RecordBatch:
            columns = dict(zip(batch.column_names, batch.columns))
            return pa.record_batch(
                {
                    field.name: columns.get(
                        field.name, pa.nulls(len(batch), field.type)
                    )
                    for field in arrow_schema
                }
            )

        def sum_and_project_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            read_block, acc, (basis, *operands) = (
                _make_block_reader(width, head),
                np.zeros(size),
                operands_bc.value,
            )
            for batch in blocks(batches, rows_per_block(width)):
                block = read_block(batch)
                for total, block_sum in zip(
                    _unflatten(acc, shapes), block_fn(block, *operands)
                ):
                    total += block_sum
                yield pad_to_schema(
                    batch.drop_columns("features").append_column(
                        "features", to_arrays(block @ basis.T)
                    )
                )
            yield from map(pad_to_schema, _split_into_chunks(acc))

        combined_df = materialize_as_table(
            self.rows.coalesce(self._tasks).mapInArrow(
                sum_and_project_partition, schema.toNullable()
            )
        )
        operands_bc.destroy()
        totals = self._gather(
            combined_df.where(F.isnotnull("piece")).select("piece", "sums"), size
        )
        return _unflatten(totals, shapes), combined_df.where(F.isnull("piece")).drop(
            "piece", "sums"
        )

    def _gather(self, chunks_df: DataFrame, size: int) -> np.ndarray:
        """Merge the tasks' partial sums, each of ``size`` values split into chunks, into one array on the driver.

        While they are too large to collect, matching chunks are tree-reduced on the executors, ``FAN_IN`` at a time.
        """
        chunks_df = chunks_df.withColumn("lane", F.spark_partition_id())
        n_partials = self._tasks
        while n_partials > 1 and n_partials * size * 8 > self._max_collected_bytes:
            n_partials = ceil(n_partials / FAN_IN)
            chunks_df = chunks_df.withColumn(
                "lane", (F.col("lane") / FAN_IN).cast("int")
            )
            chunks_df = chunks_df.groupBy("piece", "lane").applyInArrow(
                _sum_chunks, CHUNK_SCHEMA
            )
        collected = chunks_df.toArrow()
        totals = np.zeros(size)
        for chunk_id, sums in zip(collected["piece"].to_pylist(), collected["sums"]):
            totals[
                chunk_id * VALUES_PER_CHUNK : (chunk_id + 1) * VALUES_PER_CHUNK
            ] += np.frombuffer(sums.as_buffer())
        return totals
