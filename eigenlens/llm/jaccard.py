"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated into one node, so extra copies add no comparison cost.
2. An LSH forest assigns leaders to each node. Nodes that share a leader form a neighbourhood.
3. Each neighbourhood is verified exactly, in tiles of bounded size. A tile emits one row per node,
   with its link count and the minimum reachable node, so pairs are never materialized as rows.
4. Connected components define the near-duplicate classes.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.llm.components import connected_components
from eigenlens.llm.documents import (
    select_keyed_texts,
    row_key,
    sanitize_text,
    join_findings,
)
from eigenlens.llm.forest import LSHForest
from eigenlens.llm.words import (
    SPACES,
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    ngram_hashes,
    map_texts,
    concat_ranges,
    split_words,
)
from eigenlens.operators.skew import lookup_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Approximate nodes per block, or fewer if they average over 1,024 shingles. Each tile compares two blocks.
BLOCK_NODES = 1024
_SHINGLES_PER_NODE = 1024
_COLUMN_BATCH_SIZE = 2048


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit shingle hashes and per-text offsets. A text under ``shingle_size`` words forms one shingle."""
    words = split_words(texts, SPACES)
    padded_lengths = np.maximum(words.counts, shingle_size)
    starts = counts_to_offsets(padded_lengths)[:-1]
    counts = padded_lengths - shingle_size + 1
    padded = np.ones(padded_lengths.sum(), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    return ngram_hashes(padded, shingle_size)[
        concat_ranges(starts, counts)
    ], counts_to_offsets(counts)


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256)).substr(1, 16).alias("digest")


def _build_signature_nodes(
    docs: DataFrame, shingle_size: int, forest: LSHForest
) -> DataFrame:
    """Return one row per distinct text: ``node``, ``digest``, ``signature``, ``copies`` and the minimum ``key``."""

    def compute_signatures(batch: pa.RecordBatch) -> list[pa.Array]:
        signatures = forest.sign(*shingle_hashes(batch["text"], shingle_size))
        return [
            to_binary_array(
                signatures.ravel(), np.arange(len(signatures) + 1) * forest.n_values
            )
        ]

    doc_signatures = map_texts(
        docs.select(row_key(), _text_digest(), sanitize_text()),
        "signature binary",
        compute_signatures,
    )
    distinct_texts = doc_signatures.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min("key").alias("key"),
        F.first("signature").alias("signature"),
    )
    return storage.materialize_as_table(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )


def _with_shingles(
    docs: DataFrame, candidates: DataFrame, shingle_size: int
) -> DataFrame:
    """Add distinct ``shingles`` to ``candidates``. For all other documents, only the signature is stored."""

    def compute_shingle_sets(batch: pa.RecordBatch) -> list[pa.Array]:
        hashes, offsets = shingle_hashes(batch["text"], shingle_size)
        shingle_sets = [
            np.unique_values(segment)
            for segment in np.split(hashes.view(np.int64), offsets[1:-1])
        ]
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        return [
            to_list_array(np.concatenate(shingle_sets), counts_to_offsets(sizes)),
            sizes,
        ]

    texts = lookup_join(
        select_keyed_texts(docs), storage.materialize(candidates), ["key"], "key"
    ).drop("key")
    return storage.materialize_as_table(
        map_texts(
            texts.dropDuplicates(["node"]),
            "shingles array<long>, size long",
            compute_shingle_sets,
        )
    )


def _find_oversized_neighbourhoods(
    candidates: DataFrame, block_nodes: int
) -> DataFrame:
    """Return the ``leader`` and number of ``blocks`` of each neighbourhood that needs more than one block."""
    load = F.sum(F.greatest("size", F.lit(_SHINGLES_PER_NODE))) / (
        block_nodes * _SHINGLES_PER_NODE
    )
    by_leader = candidates.select(F.explode("leaders").alias("leader"), "size").groupBy(
        "leader"
    )
    n_blocks = F.least(F.ceil(load), F.count("*")).alias("blocks")
    return storage.materialize(by_leader.agg(n_blocks).filter(F.col("blocks") > 1))


def _find_isolated_nodes(
    candidates: DataFrame, oversized: DataFrame, threshold: float
) -> DataFrame:
    """Find nodes in oversized neighbourhoods that have too many unshared shingles to reach ``threshold``.

    Boilerplate can put many otherwise dissimilar texts under one trie node. This bound is exact, takes
    linear time, and avoids comparing all pairs of those texts.
    """
    assignments = candidates.select("node", F.explode("leaders").alias("leader"))
    nodes_to_check = (
        lookup_join(assignments, oversized, ["leader"], "node")
        .select("node")
        .distinct()
    )
    shingles = candidates.join(nodes_to_check, "node").select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    shingle_frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("size").alias("size"),
    )
    unshared_counts = (
        shingle_frequencies.filter(F.col("holders") == 1)
        .groupBy("node", "size")
        .count()
    )
    isolated = unshared_counts.filter(
        (F.col("size") - F.col("count")) / F.col("size") < threshold
    )
    return storage.materialize(isolated.select("node", F.lit(True).alias("loner")))


def _assign_tiles(
    candidates: DataFrame, threshold: float, block_nodes: int
) -> DataFrame:
    """Replicate each candidate to its comparison tiles, keyed by ``leader`` and blocks ``low`` <= ``high``."""
    oversized = _find_oversized_neighbourhoods(candidates, block_nodes)
    assignments = candidates.withColumn("leader", F.explode("leaders"))
    if not oversized.isEmpty():
        flagged = lookup_join(
            assignments,
            _find_isolated_nodes(candidates, oversized, threshold),
            ["node"],
            "leader",
            "left",
        )
        flagged = lookup_join(flagged, oversized, ["leader"], "node", "left")
        assignments = flagged.filter(
            F.col("loner").isNull() | F.col("blocks").isNull()
        ).drop("loner", "blocks")
        oversized = _find_oversized_neighbourhoods(
            assignments.select(F.array("leader").alias("leaders"), "size"), block_nodes
        )
    n_blocks = F.coalesce("blocks", F.lit(1))
    replicated = (
        lookup_join(assignments, oversized, ["leader"], "node", "left")
        .withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)))
    )
    tile_key = [
        "leader",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    ]
    return replicated.select(
        *tile_key, "block", "node", "copies", "leaders", "shingles"
    )


def _intersection_sizes(
    set_indices: np.ndarray, values: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute the intersection size of each pair of different sets, using matrix products over repeated values."""
    columns = pa.array(values).dictionary_encode().indices.to_numpy()
    is_repeated = np.bincount(columns) > 1
    mask = is_repeated[columns]
    set_indices = set_indices[mask]
    columns = (np.cumsum(is_repeated) - 1)[columns[mask]]
    order = np.argsort(columns // _COLUMN_BATCH_SIZE, kind="stable")
    intersections = np.zeros((n_sets, n_sets), np.int32)
    width = min(_COLUMN_BATCH_SIZE, is_repeated.sum())
    for batch_indices in np.split(
        order, np.cumsum(np.bincount(columns // _COLUMN_BATCH_SIZE))[:-1]
    ):
        incidence = np.zeros((n_sets, width), np.float32)
        incidence[
            set_indices[batch_indices], columns[batch_indices] % _COLUMN_BATCH_SIZE
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    return lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Map each row of a symmetric adjacency matrix to the lowest row index in its connected component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for start in np.flatnonzero(unvisited):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _verify_candidate_pairs(
    key: Sequence[pa.Scalar], tile: pa.Table, threshold: float
) -> pa.Table:
    """Return the linked nodes of one tile. Each pair is counted only once, under its smallest common leader."""
    leader, low, high = (part.as_py() for part in key)
    tile = tile.sort_by("node")
    nodes, blocks, copies = (
        tile[name].to_numpy() for name in ("node", "block", "copies")
    )
    shingle_rows, shingles = _flatten_lists(tile["shingles"])
    intersections = _intersection_sizes(shingle_rows, shingles, len(nodes))
    sizes = np.bincount(shingle_rows).astype(np.int32)
    adjacency = intersections / (sizes[:, None] + sizes - intersections) >= threshold
    adjacency &= nodes[:, None] != nodes if low == high else blocks[:, None] != blocks
    leader_rows, leaders = _flatten_lists(tile["leaders"])
    is_smaller = leaders < leader
    counted_links = adjacency & (
        _intersection_sizes(leader_rows[is_smaller], leaders[is_smaller], len(nodes))
        == 0
    )
    columns = {
        "node": nodes,
        "root": nodes[_component_roots(adjacency)],
        "links": np.einsum("ij,j->i", counted_links, copies),
    }
    return pa.table(columns).filter(adjacency.any(axis=1))


def _classes(
    docs: DataFrame,
    shingle_size: int,
    threshold: float,
    forest: LSHForest,
    block_nodes: int,
) -> DataFrame:
    """Return ``digest``, ``n_links`` and ``first`` (the class's minimum key) for each duplicated or linked text."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must lie above 0 and at most at 1, not at {threshold}"
        )
    nodes = _build_signature_nodes(docs, shingle_size, forest)
    leaders = forest.leaders(nodes, forest.choose_depth(nodes, threshold))
    candidates = _with_shingles(
        docs, leaders.join(nodes.select("node", "key", "copies"), "node"), shingle_size
    )
    tiles = _assign_tiles(candidates, threshold, block_nodes).groupBy(
        "leader", "low", "high"
    )
    verified = storage.materialize(
        tiles.applyInArrow(
            lambda key, tile: _verify_candidate_pairs(key, tile, threshold),
            "node long, root long, links long",
        )
    )
    roots = connected_components(verified.filter(F.col("node") != F.col("root")))
    linked = (
        nodes.drop("signature")
        .join(
            verified.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .filter(F.col("n_links") > 0)
        .join(roots, "node", "left")
    )
    linked = storage.materialize(
        linked.select(
            "digest", "key", "n_links", F.coalesce("root", "node").alias("root")
        )
    )
    canonical_keys = storage.materialize(
        linked.groupBy("root").agg(F.min("key").alias("first"))
    )
    return lookup_join(linked, canonical_keys, ["root"], "digest").select(
        "digest", "n_links", "first"
    )


def jaccard_join(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    forest: LSHForest = LSHForest(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``key``, ``class_id``, ``n_links`` and ``is_first`` for each row of ``docs``.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. A shingle
    is ``shingle_size`` whitespace-separated words with A-Z lowercased. A shorter text forms one shingle, so
    null, empty and blank texts link only to each other. Duplicate rows are linked like any identical texts.
    A class is a connected component, identified by its minimum ``doc_id`` (nulls first).

    There are no false positives, and the target recall is ``forest.recall``. Comparisons are not capped: ``m``
    distinct but similar texts cost ``m * m`` comparisons, spread over tiles of about ``block_nodes`` per side.
    """
    classes = storage.materialize(
        _classes(docs, shingle_size, threshold, forest, block_nodes)
    )
    joined = lookup_join(
        docs.select(row_key(), _text_digest()), classes, ["digest"], "key", "left"
    )
    canonical_key = F.coalesce("first", "key")
    return joined.select(
        "key",
        canonical_key["doc_id"].alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (canonical_key == F.col("key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep a single copy of the lowest-id row in each ``jaccard_join`` class, preserving all columns."""
    linked = (
        jaccard_join(docs, shingle_size, threshold)
        .filter(F.col("n_links") > 0)
        .groupBy("key", "is_first")
        .count()
    )
    duplicates = storage.materialize(
        linked.filter(~F.col("is_first") | (F.col("count") > 1)).drop("count")
    )
    flagged = join_findings(docs, duplicates)
    deduplicated = flagged.filter(F.col("is_first").isNull())
    if not duplicates.filter("is_first").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("is_first").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")
