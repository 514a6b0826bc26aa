"""Apply, tabulate, save and load projection axes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens.operators.batches import to_arrays, to_matrix
from eigenlens.operators.matrix import FeatureMatrix, FeatureExpansion
from eigenlens.storage import collect_model

MAX_AXES_BYTES = 512 << 20


def _dot_products(matrix: np.ndarray, weights: np.ndarray) -> list[pa.Array]:
    return [to_arrays(matrix @ weights.T)]


@dataclass(frozen=True)
class Axes:
    """Directions in feature space: ``weights`` has a row per component and a column per feature."""

    weights: np.ndarray

    def __post_init__(self) -> None:
        if self.weights.nbytes > MAX_AXES_BYTES:
            raise ValueError(
                f"axes of shape {self.weights.shape} are too large to broadcast"
            )

    @classmethod
    def from_table(
        cls, axes_df: DataFrame, basis: str, n_components: int | None = None
    ) -> "Axes":
        """Load the first ``n_components`` axes of ``basis`` (all by default) from a table of saved axes."""
        basis_df = axes_df.filter(F.col("basis") == basis)
        if n_components is not None:
            basis_df = basis_df.filter(F.col("component") <= n_components)
        table = collect_model(
            basis_df.select("component", "weights"),
            8 * F.size("weights"),
            MAX_AXES_BYTES,
        )
        table = table.sort_by("component")
        component_ids = table["component"].to_pylist()
        if not component_ids or component_ids != list(
            range(1, (n_components or len(component_ids)) + 1)
        ):
            raise ValueError(f"basis {basis!r} lacks components; found {component_ids}")
        return cls(to_matrix(table["weights"]))

    def require_width(self, width: int) -> "Axes":
        """Validate that the axes have ``width`` features and return ``self``. Fails before any job starts."""
        if self.weights.shape[1] != width:
            raise ValueError(
                f"the axes have {self.weights.shape[1]} weights but there are {width} features"
            )
        return self

    def project(
        self, vectors: DataFrame, expansion: FeatureExpansion | None = None
    ) -> DataFrame:
        """Replace ``features`` with ``scores``, their dot products with the axes, without mean centering."""
        matrix = FeatureMatrix(vectors, self.weights.shape[1], expansion)
        return matrix.map(_dot_products, "scores array<double>", self.weights)

    def to_table(self, spark: SparkSession, basis: str) -> DataFrame:
        """Return one row per axis, in the schema that ``from_table`` expects."""
        component_ids = np.arange(1, len(self.weights) + 1)
        columns = {
            "axis_id": component_ids,
            "basis": [basis] * len(component_ids),
            "component": component_ids.astype(np.int32),
            "weights": to_arrays(self.weights),
        }
        return spark.createDataFrame(pa.table(columns))

    def save(self, spark: SparkSession, path: str, basis: str) -> None:
        self.to_table(spark, basis).coalesce(1).write.mode("overwrite").parquet(path)
