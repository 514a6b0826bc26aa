"""Count strings across a corpus and select the most frequent ones within a broadcast size limit."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenlens.llm.documents import sanitize_text
from eigenlens.llm.words import TokenizedTexts, slice_text_batches

# Words repeat more often within large slices, which leaves less data to shuffle or tokenize.
SLICE_BYTES = 4 << 20


def count_words(
    docs: DataFrame, tokenizer: Callable[[pa.Array], TokenizedTexts]
) -> DataFrame:
    """Return each ``word`` from ``tokenizer`` with its ``count``, pre-aggregating in each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            words = tokenizer(batch["text"])
            yield pa.record_batch(
                [words.vocabulary, np.bincount(words.ids)], names=["word", "count"]
            )

    partial_counts = docs.select(sanitize_text()).mapInArrow(
        count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def most_frequent(counts: DataFrame, max_bytes: int) -> DataFrame:
    """Return the highest-count rows that together fit in ``max_bytes``, using a histogram to avoid a global sort."""
    aggregations = F.min("count").alias("least"), F.sum(
        F.octet_length("word") + 12
    ).alias("bytes")
    buckets = sorted(
        counts.groupBy(F.floor(4 * F.log2("count"))).agg(*aggregations).collect(),
        key=lambda bucket: -bucket.least,
    )
    top_buckets = buckets[
        : np.searchsorted(
            np.cumsum([bucket.bytes for bucket in buckets]), max_bytes, "right"
        )
    ]
    return counts.filter(
        F.col("count") >= top_buckets[-1].least if top_buckets else F.lit(False)
    )
