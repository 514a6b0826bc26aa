"""Shared streaming helpers for triggers, checkpointing and event deduplication."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eigenlens.storage import cached


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by event_id. There is no watermark, so duplicates are dropped however late they arrive.

    Spark's streaming deduplication shuffles all copies of an event to one task, so each Arrow batch is
    deduplicated map-side first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["event_id"].to_numpy(), return_index=True)[1]
            )

    return events_df.mapInArrow(deduplicate_batches, events_df.schema).dropDuplicates(
        ["event_id"]
    )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id)`` for each micro-batch.

    The query triggers every ``interval`` or, without one, processes the backlog and stops. Progress is
    stored in ``<target>/checkpoint``. After a restart the last batch may be replayed with the same ID,
    so ``process_batch`` must be idempotent.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Streaming state advances only if the batch is fully consumed, so count it even if ``process_batch`` skips it.
            batch_df.count()
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", f"{target}/checkpoint"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
