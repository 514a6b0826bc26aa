"""Batch inference on images with a headless network."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from eigenlens.operators.axes import Axes
from eigenlens.operators.batches import (
    ARRAY,
    BatchFunction,
    Layout,
    replace_columns,
    to_arrays,
)
from eigenlens.operators.matrix import FeatureExpansion
from eigenlens.operators.pixels import (
    NETWORK_INPUT_SIZE,
    IMAGE_FRAME_COLUMNS,
    IMAGES_PER_BATCH,
    decode,
    iter_rgb_images,
    make_resizer,
    subtract_means,
)

WIDE_FEATURES = 4096

Predictor = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Network:
    """A framework-agnostic feature extractor.

    ``weights`` is broadcast once and must consist of plain Python and NumPy values. Each task calls
    ``build(weights)`` once to get a function that maps a batch of (n, height, width, 3) BGR tensors of
    ``input_size`` to n outputs. After the optional ``head``, each output has ``n_features`` values.

    Input tensors are floats with the channel means subtracted, or raw uint8 if ``subtracts_means`` is set.
    """

    weights: Any
    build: Callable[[Any], Predictor]
    n_features: int
    input_size: tuple[int, int] = NETWORK_INPUT_SIZE
    subtracts_means: bool = False
    head: FeatureExpansion | None = None

    @property
    def is_wide(self) -> bool:
        """Whether the feature vectors are too large to read in batches of thousands of rows."""
        return self.n_features > WIDE_FEATURES

    def shared(self, spark: SparkSession) -> "Network":
        """Return the network with its weights broadcast up front, for jobs that apply it many times."""
        if isinstance(self.weights, Broadcast):
            return self
        return replace(self, weights=spark.sparkContext.broadcast(self.weights))

    @property
    def trunk(self) -> "Network":
        """The network backbone, without its head."""
        return (
            replace(self, n_features=self.head.n_inputs, head=None)
            if self.head
            else self
        )


def _build_feature_extractor(
    network: Network, batch_size: int
) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Build a function that maps up to ``batch_size`` images to their feature matrix."""
    predict = network.build(network.weights)
    resize = make_resizer(network.input_size)
    apply_head = network.head.build() if network.head else np.asarray
    tensors = np.empty(
        (batch_size, *network.input_size, 3),
        np.uint8 if network.subtracts_means else np.float32,
    )

    def extract_features(batch: pa.RecordBatch) -> np.ndarray:
        if not (count := batch.num_rows):
            return np.empty((0, network.n_features), np.float32)
        for rgb, tensor in zip(iter_rgb_images(batch), tensors):
            bgr = resize(rgb[:, :, ::-1])
            if network.subtracts_means:
                tensor[:] = bgr
            else:
                subtract_means(bgr, tensor)
        features = np.array(
            apply_head(predict(tensors[:count])), np.float32, order="C"
        ).reshape(count, -1)
        if features.shape[1] != network.n_features:
            raise ValueError(
                f"the network gave {features.shape[1]} features instead of {network.n_features}"
            )
        return features

    return extract_features


def run_inference(
    images_df: DataFrame,
    network: Network,
    layout: Layout = ARRAY,
    axes: Axes | None = None,
    batch_size: int = IMAGES_PER_BATCH,
) -> DataFrame:
    """Replace the image columns with ``features``, the network's output flattened without pooling.

    Resizing, normalization and inference are fused, so full-size tensors never leave the Python worker.
    If ``axes`` is given, the features are also projected in the worker and the result has ``scores`` instead.
    Rows with null pixels produce null.
    """
    spark = images_df.sparkSession
    encode = layout.encode
    axes_bc = (
        spark.sparkContext.broadcast(axes.require_width(network.n_features).weights.T)
        if axes
        else None
    )
    broadcast_network = network.shared(spark)

    def make_batch_fn() -> BatchFunction:
        projection = axes_bc.value if axes_bc else None
        extract_features = _build_feature_extractor(
            replace(broadcast_network, weights=broadcast_network.weights.value),
            batch_size,
        )

        def predict_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            has_pixels = batch["pixels"].is_valid().to_numpy(zero_copy_only=False)
            features = extract_features(
                batch if has_pixels.all() else batch.filter(has_pixels)
            )
            column = (
                encode(features)
                if projection is None
                else to_arrays(features @ projection)
            )
            return [
                (
                    column
                    if has_pixels.all()
                    else column.take(
                        pa.array(has_pixels.cumsum() - 1, mask=~has_pixels)
                    )
                )
            ]

        return predict_batch

    output_schema = "scores array<double>" if axes else f"features {layout.data_type}"
    return replace_columns(
        images_df, IMAGE_FRAME_COLUMNS, output_schema, make_batch_fn, batch_size
    )


def featurize(
    files_df: DataFrame,
    network: Network,
    layout: Layout = ARRAY,
    axes: Axes | None = None,
) -> DataFrame:
    """Decode image files and apply ``run_inference``. Files that fail to decode are kept, with a ``reason``."""
    return run_inference(decode(files_df), network, layout, axes)
