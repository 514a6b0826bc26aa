import random
import re
from collections import Counter

import numpy as np

from eigenlens.llm import queries
from eigenlens.llm.quality import drop_low_quality, evaluate_quality, measure
from tests.llm.corpus import (
    create_edge_case_documents,
    create_documents_df,
    match_results_to_texts,
    prose,
    split_on_whitespace,
)
from tests.tables import get_physical_plan, read_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def _compute_reference_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "<é> ", "\n", "a\r\n"], k=size))
        for size in range(150)
    ]
    docs, rows = create_edge_case_documents(
        spark, [prose(0), *texts, "a " * 8, "a " * 9]
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(measure(docs)))
    for text, row in match_results_to_texts(evaluate_quality(docs), rows):
        assert tuple(
            row[name] for name in METRIC_COLUMNS
        ) == _compute_reference_metrics(text)
        assert not (row["base_failed"] and row["kept"])
    assert not drop_low_quality(create_documents_df(spark, [])).collect()


def test_quality_thresholds_are_computed_per_source(spark, nothing_is_small):
    def make_table_text(seed):
        return prose(seed).replace(" ", " | ")

    texts = [
        *map(prose, range(200)),
        *map(make_table_text, range(60)),
        make_table_text("a"),
        make_table_text("b"),
        make_table_text("c"),
        prose(0).upper(),
    ]
    sources = (
        [None] * 200 + ["tables"] * 60 + [None, "tables", "too small to judge by", None]
    )
    docs = create_documents_df(spark, texts, sources=sources, langs=["xx"] * len(texts))
    failures = {
        row.key.doc_id: row.failed_rules
        for row in evaluate_quality(docs).filter("NOT kept").collect()
    }
    assert (
        set(failures) == {260, 262, 263}
        and "symbols" in failures[260]
        and failures[263] == ["capitals"]
    )
    assert sorted(drop_low_quality(docs).collect()) == [
        row for row in docs.collect() if row.doc_id not in failures
    ]


def test_low_quality_duplicates_do_not_skew_thresholds(spark):
    docs = create_documents_df(
        spark, [*map(prose, range(60)), *[prose(0).replace(" ", "### ")] * 600]
    )
    assert sorted(row.doc_id for row in drop_low_quality(docs).collect()) == list(
        range(60)
    )


def test_quality_verdicts_query_agrees_with_labels(spark, data_dir, stored_rows):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    kept_by_label = ([], [])
    for text, row in match_results_to_texts(
        queries.quality_verdicts(spark, data_dir), stored_rows
    ):
        assert tuple(
            row[name] for name in METRIC_COLUMNS
        ) == _compute_reference_metrics(text)
        if row["doc_id"] in labels and not row["base_failed"]:
            kept_by_label[labels[row["doc_id"]]].append(row["kept"])
    assert np.mean(kept_by_label[0]) < 0.1 and np.mean(kept_by_label[1]) > 0.99
