import hashlib
import random
from collections import defaultdict

import pytest

from eigenlens.llm import queries
from eigenlens.llm.decontamination import drop_contaminated, measure_contamination
from tests.llm.corpus import (
    create_edge_case_documents,
    create_documents_df,
    match_results_to_texts,
    split_normalized_words,
    prose,
)
from tests.tables import read_rows


def _create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def _build_reference_matcher(items):
    """Build a brute-force n-gram matcher that returns a text's word count, matched word count and matched item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(
                "" if item_id is None else str(item_id)
            )

    def find_overlap(text):
        words = split_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        return len(words), len(matched_positions), sorted(matched_ids)

    return find_overlap


@pytest.mark.parametrize("large", [False, True])
def test_ngram_overlap_matches_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(0)
    item_words = prose("item", 30).split()
    # A two-word vocabulary produces many tied hashes and overlapping n-grams.
    binary_texts = [
        " ".join(rng.choices("pq", k=size)) for size in (7, 9, 10, 25, *[60] * 20)
    ]
    items = [
        (9, " ".join(item_words)),
        (10, " ".join(item_words[5:])),
        (10, " ".join(item_words[5:])),
        (None, "X"),
        (3, None),
        (4, "?!"),
    ]
    items += [*enumerate(binary_texts[:4], 20), (30, "word word word")]
    quotes = [
        f"{prose(start, start)} {', '.join(item_words[start : start + 10]).upper()}!"
        for start in range(12)
    ]
    docs, rows = create_edge_case_documents(
        spark,
        [
            " ".join(item_words),
            *quotes,
            " ".join(item_words[:9]),
            " ".join(item_words[9:18]),
            *binary_texts[4:],
        ],
    )
    find_overlap = _build_reference_matcher(items)
    for text, row in match_results_to_texts(
        measure_contamination(docs, _create_benchmark_df(spark, items)), rows
    ):
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == find_overlap(text)


def test_drops_only_contaminated_rows_for_duplicate_ids(spark):
    docs = create_documents_df(
        spark, [prose(1), prose(2), prose(1), None], ids=[7, 7, None, None]
    )
    clean_df = drop_contaminated(docs, _create_benchmark_df(spark, [(0, prose(1))]))
    assert clean_df.columns == docs.columns
    assert {(row.doc_id, row.text) for row in clean_df.collect()} == {
        (7, prose(2)),
        (None, None),
    }


def test_empty_tables(spark):
    assert (
        measure_contamination(
            create_documents_df(spark, ["a b"]), _create_benchmark_df(spark, [])
        )
        .first()
        .n_hit
        == 0
    )
    assert not measure_contamination(
        create_documents_df(spark, []), _create_benchmark_df(spark, [(0, "a b")])
    ).collect()


def test_benchmark_overlap_on_stored_documents(spark, data_dir, stored_rows):
    find_overlap = _build_reference_matcher(
        [tuple(row.values()) for row in read_rows(data_dir, "benchmark")]
    )
    for text, row in match_results_to_texts(
        queries.benchmark_overlap(spark, data_dir), stored_rows
    ):
        n_words, n_hit, item_ids = find_overlap(text)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert list(row.values())[1:] == [
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        ]
