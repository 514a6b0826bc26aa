"""Candidate generation with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a text with a slice of its MinHash signature. Sorting by label gives a flattened prefix trie
in which the texts under a trie node are contiguous. Two texts with Jaccard similarity ``s`` share a prefix of
depth ``d`` in a tree with probability ``s ** d``, so a shorter prefix finds more pairs at a higher cost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.llm.words import from_binary_array
from eigenlens.operators.skew import lookup_join

_VALUE_BYTES = 2
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class LSHForest:
    """A forest of ``trees`` tries with ``max_depth`` MinHash values each. ``recall`` is the target pair recall."""

    trees: int = 32
    max_depth: int = 8
    recall: float = 0.999999
    seed: int = 1

    @property
    def n_values(self) -> int:
        return self.trees * self.max_depth

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a MinHash signature of ``n_values`` 16-bit values for each non-empty segment of shingle hashes."""
        multipliers = np.random.default_rng(self.seed).integers(
            0, 2**32, self.n_values, np.uint32
        ) | np.uint32(1)
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.full((self.n_values, len(offsets) - 1), 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            batch = keys[start : start + _SHINGLE_BATCH_SIZE]
            segments = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, start + len(batch)),
            )
            batch_offsets = np.maximum(offsets[segments] - start, 0)
            batch_minima = [
                np.minimum.reduceat(batch * multiplier, batch_offsets)
                for multiplier in multipliers
            ]
            np.minimum(
                min_hashes[:, segments], batch_minima, out=min_hashes[:, segments]
            )
        return np.ascontiguousarray(min_hashes.T, np.uint16)

    def miss_chance(self, similarity: np.ndarray, depth: int) -> np.ndarray:
        """Return the probability that two texts with this similarity share no prefix of ``depth`` in any tree."""
        return (1 - similarity**depth) ** self.trees

    def _neighbour_agreements(self, signatures: DataFrame) -> dict[int, int]:
        """Count adjacent pairs in the first tree's sort order by their number of matching values in the other trees."""
        n_values = self.n_values
        n_skipped = self.max_depth

        def count_matches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = from_binary_array(batch["signature"], np.uint16)[0].reshape(
                    -1, n_values
                )[:, n_skipped:]
                yield pa.record_batch(
                    [(values[1:] == values[:-1]).sum(axis=1)], names=["agreed"]
                )

        partitioned = signatures.select("signature", "node").repartitionByRange(
            "signature", "node"
        )
        match_counts = partitioned.sortWithinPartitions("signature").mapInArrow(
            count_matches, "agreed long"
        )
        return dict(match_counts.groupBy("agreed").count().collect())

    def choose_depth(self, signatures: DataFrame, threshold: float) -> int:
        """Reduce the prefix depth from ``max_depth`` until the estimated recall on this corpus meets the target.

        Adjacent trie entries estimate the similarity of matching pairs: near-identical pairs tolerate a long
        prefix, while those at the threshold need a short one. Each estimate is lowered by two standard errors,
        and one pair exactly at the threshold is always assumed, so the choice is biased towards recall.
        """
        n_compared = max(1, self.n_values - self.max_depth)
        margin = 2 * math.sqrt(threshold * (1 - threshold) / n_compared)
        histogram = [
            (n_matches / n_compared, count)
            for n_matches, count in self._neighbour_agreements(signatures).items()
        ]
        similar_pairs = [
            (max(threshold, estimate - margin), count)
            for estimate, count in histogram
            if estimate + margin >= threshold
        ]
        similarities, counts = np.array([(threshold, 1), *similar_pairs]).T
        # Less similar pairs are less likely to be adjacent, so apply inverse probability weighting.
        weights = counts / similarities**self.max_depth
        depth = self.max_depth
        while (
            depth > 1
            and np.average(self.miss_chance(similarities, depth), weights=weights)
            > 1 - self.recall
        ):
            depth -= 1
        return depth

    def leaders(self, signatures: DataFrame, depth: int) -> DataFrame:
        """Return each ``node`` with its sorted ``leaders``: the minimum node id under each prefix shared with others.

        Texts that share a prefix share a leader. Similar texts have the same leader in most trees, so
        they are compared a few times rather than once per tree. The tries are range-partitioned by
        prefix and node to spread a skewed prefix across tasks; runs that may have been split at a
        batch or partition boundary are merged afterwards.
        """
        label_bytes = self.max_depth * _VALUE_BYTES
        prefix_bytes = depth * _VALUE_BYTES
        prefixes = [
            F.concat(
                F.lit(tree.to_bytes(2, "big")),
                F.substring("signature", 1 + tree * label_bytes, prefix_bytes),
            )
            for tree in range(self.trees)
        ]
        entries = signatures.select(
            F.explode(F.array(*prefixes)).alias("prefix"), "node"
        )
        tries = entries.repartitionByRange("prefix", "node").sortWithinPartitions(
            "prefix", "node"
        )
        runs = storage.materialize_as_table(
            tries.mapInArrow(
                _find_shared_prefix_runs, "node long, leader long, cut_prefix binary"
            )
        )
        boundary_runs = runs.filter(F.col("cut_prefix").isNotNull())
        merged_runs = boundary_runs.groupBy("cut_prefix").agg(
            F.min("leader").alias("leader"), F.count("*").alias("size")
        )
        merged_runs = storage.materialize(
            merged_runs.filter(F.col("size") > 1).drop("size")
        )
        boundary_assignments = lookup_join(
            boundary_runs.drop("leader"), merged_runs, ["cut_prefix"], "node"
        )
        assignments = runs.filter(F.col("cut_prefix").isNull()).unionByName(
            boundary_assignments
        )
        return assignments.groupBy("node").agg(
            F.sort_array(F.collect_set("leader")).alias("leaders")
        )


def _find_shared_prefix_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the entries that share a prefix or lie on a batch boundary, each with the first node of its run."""
    for batch in filter(len, batches):
        run_ids = batch["prefix"].dictionary_encode().indices.to_numpy()
        sizes = np.bincount(run_ids)
        nodes = batch["node"].to_numpy()
        is_boundary = (run_ids == 0) | (run_ids == run_ids[-1])
        boundary_prefix = batch["prefix"].take(
            pa.array(np.arange(len(run_ids)), mask=~is_boundary)
        )
        columns = [nodes, nodes[np.cumsum(sizes) - sizes][run_ids], boundary_prefix]
        yield pa.record_batch(columns, names=["node", "leader", "cut_prefix"]).filter(
            is_boundary | (sizes[run_ids] > 1)
        )
