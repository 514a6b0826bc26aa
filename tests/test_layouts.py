"""Round-trip tests for the vector column layouts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from eigenlens.operators.batches import (
    ARRAY,
    PACKED,
    SPARSE,
    to_arrays,
    to_matrix,
    with_layout,
)

parametrize_layouts = pytest.mark.parametrize(
    "layout", [ARRAY, PACKED, SPARSE], ids=["array", "packed", "sparse"]
)
FLOAT_STRATEGY = st.just(0.0) | st.floats(width=32)


@parametrize_layouts
@settings(deadline=None, database=None)
@given(
    matrix=arrays(
        np.float32,
        array_shapes(min_dims=2, max_dims=2, max_side=19),
        elements=FLOAT_STRATEGY,
    )
)
def test_full_and_sliced_columns_round_trip(layout, matrix):
    column = layout.encode(matrix)
    start = len(matrix) // 2
    np.testing.assert_array_equal(to_matrix(column), matrix)
    np.testing.assert_array_equal(
        to_matrix(column[start : start + 2]), matrix[start : start + 2]
    )


@parametrize_layouts
def test_to_matrix_rejects_mixed_widths_and_nulls(layout):
    narrow, wide = (layout.encode(np.ones((1, width), np.float32)) for width in (2, 3))
    for invalid_chunk in (wide, pa.nulls(1, narrow.type)):
        with pytest.raises(ValueError, match="one width"):
            to_matrix(pa.chunked_array([narrow, invalid_chunk]))


def test_dataframe_round_trips_through_all_layouts(spark):
    matrix = np.array([[0, 0, 0], [1.5, 0, -2], [0, 1e-45, 3e38]], np.float32)
    df = spark.createDataFrame(
        pa.table({"key": [0, 1, 2], "features": to_arrays(matrix)})
    )
    assert (
        with_layout(with_layout(with_layout(df, SPARSE), PACKED), ARRAY).collect()
        == df.collect()
    )


def test_sparse_layout_uses_one_bit_per_zero():
    assert SPARSE.encode(np.eye(4, 80_000, dtype=np.float32)).nbytes < 4 * 10_100
