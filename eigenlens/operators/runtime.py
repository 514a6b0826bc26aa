"""Runtime prediction from image and worker counts, for cluster sizing."""

import json
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.operators.decomposition import require_rows
from eigenlens.operators.skew import lookup_join
from eigenlens.operators.timings import RUN_CONFIG_KEY, compute_median_times

# Runtimes are clamped to this range, in seconds, during fitting so that the sums cannot overflow.
VALID_SECONDS_RANGE = (1e-6, 1e9)


def _cost_terms() -> dict[str, Column]:
    """Return the cost model terms for a distributed job (based on Venkataraman et al., 2016)."""
    num_images, num_workers = (F.col(name).cast("double") for name in RUN_CONFIG_KEY)
    return {
        "startup": F.lit(1.0),
        "serial": num_images,
        "parallel": num_images / num_workers,
        "coordination": num_workers,
    }


def _solve_nnls(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares from the normal equations. There are few terms, so all subsets are tried."""
    scale = np.sqrt(np.diag(gram))
    gram, rhs = gram / np.outer(scale, scale), rhs / scale
    masks = map(np.array, product((0, 1), repeat=len(rhs)))
    solutions = (
        np.linalg.lstsq(gram * np.outer(mask, mask), rhs * mask, rcond=1e-10)[0] * mask
        for mask in masks
    )
    return (
        max((solution for solution in solutions if solution.min() >= 0), key=rhs.dot)
        / scale
    )


@dataclass(frozen=True)
class RuntimeModel:
    """Runtime predictor that uses the median for observed configurations and a fitted cost model otherwise."""

    medians: DataFrame
    costs: dict[str, float]

    @classmethod
    def fit(cls, runs: DataFrame) -> "RuntimeModel":
        """Fit the model to timed runs, using medians so that a few stalled runs do not bias it."""
        medians = compute_median_times(runs)
        low, high = map(F.lit, VALID_SECONDS_RANGE)
        scaled_terms = [
            term / F.least(F.greatest("median", low), high)
            for term in _cost_terms().values()
        ]
        weight = F.sqrt("n")
        num_configs, gram, rhs = medians.agg(
            F.count("*"),
            F.array(
                *(
                    F.sum(weight * left * right)
                    for left, right in product(scaled_terms, repeat=2)
                )
            ),
            F.array(*(F.sum(weight * term) for term in scaled_terms)),
        ).collect()[0]
        require_rows(num_configs, 1)
        costs = _solve_nnls(np.reshape(gram, (len(rhs), -1)), np.array(rhs))
        return cls(medians.drop("n"), dict(zip(_cost_terms(), costs.tolist())))

    def predict(self, configs: DataFrame) -> DataFrame:
        """Add a ``predicted_elapsed`` column. Rows must have positive nb_images and nb_slaves."""
        estimate = sum(self.costs[name] * term for name, term in _cost_terms().items())
        joined_df = lookup_join(
            configs, self.medians, RUN_CONFIG_KEY, F.struct(*configs.columns), "left"
        )
        return joined_df.select(
            *configs.columns, F.coalesce("median", estimate).alias("predicted_elapsed")
        )

    def save(self, path: str) -> None:
        self.medians.write.mode("overwrite").parquet(f"{path}/medians")
        storage.write_bytes(
            self.medians.sparkSession,
            f"{path}/costs.json",
            json.dumps(self.costs).encode(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RuntimeModel":
        medians = spark.read.schema(
            "nb_images int, nb_slaves int, median double"
        ).parquet(f"{path}/medians")
        return cls(medians, json.loads(storage.read_bytes(spark, f"{path}/costs.json")))
