import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eigenlens.llm import queries
from eigenlens.llm.components import connected_components
from eigenlens.llm.forest import LSHForest
from eigenlens.llm.jaccard import drop_near_duplicates, jaccard_join, shingle_hashes
from tests.llm.corpus import (
    ascii_lower,
    create_edge_case_documents,
    create_documents_df,
    match_results_to_texts,
    prose,
    split_on_whitespace,
)


def _apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"new{seed}x{edit}"
    return " ".join(words)


def _assert_matches_brute_force(result_df, rows):
    shingle_sets = [split_on_whitespace(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {
            hash(tuple(words[start : start + 5]))
            for start in range(max(1, len(words) - 4))
        }
        for words in shingle_sets
    ]
    link_counts = Counter()
    clusters = [{index} for index in range(len(rows))]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            passes_size_filter = 4 * max(len(left), len(right)) <= 5 * min(
                len(left), len(right)
            )
            if passes_size_filter and 9 * len(left & right) >= 4 * (
                len(left) + len(right)
            ):
                link_counts.update((i, j))
                for member in (merged := clusters[i] | clusters[j]):
                    clusters[member] = merged
    for index, (_, row) in enumerate(match_results_to_texts(result_df, rows)):
        assert (row["n_links"], row["class_id"]) == (
            link_counts[index],
            rows[min(clusters[index])][0],
        )


def test_jaccard_join_matches_brute_force_on_edge_cases(spark):
    words = prose("tie", 54).split()
    boundary_texts = [" ".join(words[:size]) for size in (54, 44, 43)]
    chained_texts = [
        " ".join(prose("chain", 400).split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    short_texts = ["One two", "one  TWO", "one two three", "word " * 5]
    docs, rows = create_edge_case_documents(
        spark, [*boundary_texts, *chained_texts, *short_texts, *map(prose, range(20))]
    )
    _assert_matches_brute_force(jaccard_join(docs), rows)
    assert not drop_near_duplicates(create_documents_df(spark, [])).collect()


def test_skewed_buckets_are_tiled_without_missing_or_duplicate_links(
    spark, configure, nothing_is_small
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    near_duplicates = [
        _apply_random_edits(prose("base", 150), seed, seed % 4) for seed in range(120)
    ]
    boilerplate = [
        f"{prose('shared', 100)} {prose(seed, 5 + seed % 30)}" for seed in range(90)
    ]
    texts = near_duplicates + boilerplate
    _assert_matches_brute_force(
        jaccard_join(create_documents_df(spark, texts), block_nodes=16),
        list(enumerate(texts)),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    texts = [
        prose(1),
        prose(1),
        _apply_random_edits(prose(1), 0, 1),
        prose(2),
        prose(3),
        prose(3),
        None,
        "",
    ]
    docs = create_documents_df(spark, texts, ids=[5, 5, 9, 5, 4, None, 7, 6])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.collect(), key=str) == sorted(
        (docs.collect()[index] for index in (0, 3, 5, 7)), key=str
    )


def test_signature_agreement_approximates_jaccard_similarity():
    words = prose("long", 50_004).split()
    signatures = LSHForest(trees=256).sign(
        *shingle_hashes(pa.array([" ".join(words), " ".join(words[:40_004])]), 5)
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(0.8, abs=0.03)


def test_prefix_depth_decreases_for_less_similar_pairs(spark):
    forest = LSHForest(recall=0.9999)

    def compute_depth(n_edits):
        texts = [
            text
            for seed in range(300)
            for text in (
                prose(seed, 500),
                _apply_random_edits(prose(seed, 500), seed, n_edits),
            )
        ]
        signatures = [
            row.tobytes() for row in forest.sign(*shingle_hashes(pa.array(texts), 5))
        ]
        return forest.choose_depth(
            spark.createDataFrame(
                pa.table({"node": range(600), "signature": signatures})
            ),
            0.8,
        )

    assert compute_depth(n_edits=10) < compute_depth(n_edits=1)


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(3000), 3000)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(5001, 5000)]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, root long")
        ).collect()
    )
    assert roots == {**dict.fromkeys(range(1, 3000), 0), 5001: 5000}


def test_similarity_classes_on_stored_documents(spark, data_dir, stored_rows):
    _assert_matches_brute_force(
        queries.similarity_classes(spark, data_dir), sorted(stored_rows)
    )
