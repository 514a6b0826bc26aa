"""Test that full-width feature maps reach Python in small Arrow batches, regardless of partition size."""

import pytest
from pyspark.sql import functions as F

from eigenlens.operators import features
from eigenlens.operators.batches import SPARSE, blocks

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize(("chosen", "most_rows"), [(None, 11), ("1m", 3)])
def test_pooling_limits_arrow_batch_size(spark, monkeypatch, chosen, most_rows):
    session = spark.newSession()
    oversized_batch_count = spark.sparkContext.accumulator(0)
    if chosen:
        session.conf.set(MAX_BATCH_BYTES_KEY, chosen)

    def blocks_spy(batches):
        for batch in batches:
            oversized_batch_count.add(batch.num_rows > most_rows)
            yield from blocks([batch])

    monkeypatch.setattr(features, "blocks", blocks_spy)
    activations = F.array_repeat(
        F.array_repeat(F.array_repeat(F.col("id").cast("float"), 2048), 7), 7
    )
    maps_df = session.range(0, 60, 1, 1).withColumn("activations", activations)
    pooled_rows = features.pool_channels(
        features.flatten_maps(maps_df, layout=SPARSE)
    ).collect()
    assert pooled_rows == [
        (row_id, [row_id] * 2048, [row_id] * 2048) for row_id in range(60)
    ]
    assert oversized_batch_count.value == 0
    assert session.conf.get(MAX_BATCH_BYTES_KEY, None) == chosen
