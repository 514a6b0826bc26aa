"""Tests for secret detection. All keys, tokens and passwords are fake."""

import hashlib
import math
import random
import re
import string
from itertools import product
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from eigenlens.llm import credentials, queries
from eigenlens.llm.automata import infer_automaton
from eigenlens.llm.credentials import (
    FIXED_KINDS,
    CredentialFormats,
    extract_excerpts,
    find_secrets,
    extract_training_examples,
    learn_formats,
)
from eigenlens.llm.spans import scan
from tests.llm.corpus import (
    SYLLABLES,
    create_edge_case_documents,
    create_documents_df,
    match_results_to_texts,
    prose,
)
from tests.tables import collect_rows

REFERENCE_RULES = [
    (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("(AKIA[A-Z0-9]+)", 18),
    ("([0-9a-f]+)", 16),
]
REFERENCE_TOKEN_PATTERN = "[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{8,}[A-Za-z0-9+/_-]={0,2}"


def _find_fixed_rule_spans(text):
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [
        (FIXED_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(matches)
    ]


def _generate_api_key(seed, prefix="demo_"):
    return prefix + "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=24)
    )


def _find_candidate_tokens(text):
    return [
        match
        for match in re.finditer(REFERENCE_TOKEN_PATTERN, text)
        if len(match[0]) >= 12
    ]


def _reference_bit_cost(automaton, text):
    total, state = 0.0, 0
    for symbol in (*text, ""):
        cost, state = automaton.moves[state].get(symbol, (automaton.unknown[state], -1))
        total += cost
    return total


def _find_reference_spans(text, formats, min_margin):
    """Compute the expected spans by scanning the full text and fully scoring each token with every automaton."""
    spans = [(*span, None) for span in _find_fixed_rule_spans(text)]
    for token in _find_candidate_tokens(text):
        bits, label = min(
            (_reference_bit_cost(automaton, token[0]), label)
            for label, automaton in formats.credentials.items()
        )
        margin = (
            min(_reference_bit_cost(baseline, token[0]) for baseline in formats.rivals)
            - bits
        )
        if margin >= min_margin:
            spans.append((f"like_{label}", *token.span(), margin))
    return sorted(spans, key=lambda span: span[1])


def _generate_fuzz_texts(count):
    """Randomly mix key names, separators and values so matches abut, overlap and consume each other's key names."""
    fragments = [
        "secret",
        "Token",
        "api_key",
        " = ",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "   ",
        "\n",
        ".",
        "é",
        "\U0001f350",
        "\0",
    ]
    fragments += [
        "secret=",
        "token = ",
        "AKIA",
        "Q7Q7Q7Q",
        "deadbeef",
        "01234567",
        "ghijk",
        "demo_",
    ]
    return [
        "".join(
            random.Random(seed).choices([*fragments, _generate_api_key(seed)], k=60)
        )
        for seed in range(count)
    ]


def test_state_merging_preserves_prefix_and_loops_over_key_body():
    automaton = infer_automaton(map(_generate_api_key, range(200)), 68)
    assert len(automaton.moves) == len("demo_") + 2
    assert automaton.bits(_generate_api_key("new")) + 20 < automaton.bits(
        _generate_api_key("new", "else_")
    )


def test_automaton_probabilities_sum_to_one():
    automaton = infer_automaton(["a", "ab", "abb", "b", ""] * 30, 2)
    strings = (
        "".join(symbols)
        for length in range(13)
        for symbols in product("ab", repeat=length)
    )
    assert sum(2 ** -automaton.bits(text) for text in strings) == pytest.approx(
        1, abs=1e-3
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "d",
        "demo_",
        "demo_!",
        "international",
        _generate_api_key("new"),
        _generate_api_key("new") + "/tail",
    ],
)
def test_bit_cost_is_exact_within_limit(text):
    automaton = infer_automaton(map(_generate_api_key, range(200)), 68)
    expected = _reference_bit_cost(automaton, text)
    assert automaton.bits(text) == automaton.bits(text, expected + 1) == expected
    assert automaton.bits(text, expected - 1) in (expected, math.inf)


def test_scoring_short_circuits_when_random_baseline_fits_better():
    word_automaton = Mock(wraps=infer_automaton(prose(0).split(), 68))
    formats = CredentialFormats(
        {"demo": infer_automaton(map(_generate_api_key, range(200)), 68)},
        (word_automaton, infer_automaton([], 68)),
    )
    assert formats.best("international", 12) == (None, -math.inf)
    word_automaton.bits.assert_not_called()
    label, margin = formats.best(_generate_api_key("new"))
    assert label == "demo" and formats.best(_generate_api_key("new"), margin) == (
        label,
        margin,
    )
    assert CredentialFormats({}, formats.rivals).best(_generate_api_key("new")) == (
        None,
        -math.inf,
    )


def test_fixed_rule_edge_cases(spark):
    texts = [
        "é\U0001f350 API_KEY': 'abcdefghijkl' passwd=short Token = 0123456789abcdef0",
        "secret=token=0123456789 toKen=abcdefghijkl toK\u212aen=abcdefghijkl \u017fecret=abcdefghijkl",
        f"AKIA{'A' * 13} xAKIAAKIA{'7' * 10} {'f' * 15} {'f' * 16}",
    ]
    docs, rows = create_edge_case_documents(spark, texts)
    for text, row in match_results_to_texts(find_secrets(docs), rows):
        assert [
            (span["kind"], span["start"], span["end"]) for span in row["spans"]
        ] == _find_fixed_rule_spans(text)
    assert not find_secrets(create_documents_df(spark, [])).collect()


@pytest.mark.parametrize("min_margin", [12.0, -1000.0])
def test_spans_match_full_text_scan(spark, min_margin):
    automata = {
        "demo": infer_automaton(map(_generate_api_key, range(200)), 68),
        "hex": infer_automaton([f"{i**9:x}" for i in range(200)], 68),
    }
    formats = CredentialFormats(
        automata, (infer_automaton(prose(0).split(), 68), infer_automaton([], 68))
    )
    docs, rows = create_edge_case_documents(spark, _generate_fuzz_texts(400))
    for text, row in match_results_to_texts(
        find_secrets(docs, formats, min_margin), rows
    ):
        assert [tuple(span.values()) for span in row["spans"]] == _find_reference_spans(
            text, formats, min_margin
        )


def test_training_examples_match_full_text_scan(spark):
    docs, rows = create_edge_case_documents(spark, _generate_fuzz_texts(400))
    expected = set()
    for text in (text or "" for _, text in rows):
        for kind, (pattern, min_length) in zip(FIXED_KINDS, REFERENCE_RULES):
            expected |= {
                (kind, value)
                for value in re.findall(pattern, text)
                if min_length <= len(value) <= 512
            }
        rule_matches = {
            value
            for rule, min_length in REFERENCE_RULES
            for value in re.findall(rule, text)
            if len(value) >= min_length
        }
        words = {
            token[0]
            for token in _find_candidate_tokens(text)
            if len(token[0]) <= 512 and not re.search("[0-9]", token[0])
        }
        expected |= {("ordinary", word) for word in words - rule_matches}
    for input_df in (docs, extract_excerpts(docs)):
        assert {
            (row["label"], row["value"])
            for row in collect_rows(extract_training_examples(input_df, len(expected)))
        } == expected


def test_input_is_read_once_for_training_and_detection(spark):
    docs, rows = create_edge_case_documents(spark, _generate_fuzz_texts(100))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    secrets_df = find_secrets(
        docs.select("doc_id", "text").mapInArrow(count_rows, "doc_id long, text string")
    )
    formats = learn_formats(extract_training_examples(docs))
    for text, row in match_results_to_texts(secrets_df, rows):
        assert [tuple(span.values()) for span in row["spans"]] == _find_reference_spans(
            text, formats, 12
        )
    assert secrets_df.columns == ["doc_id", "spans"] and rows_read.value == len(rows)


@pytest.mark.parametrize("doc_id", [None, "page-1"])
def test_preserves_non_integer_doc_ids(spark, doc_id):
    docs = create_documents_df(spark, [f"a word {'f' * 16}"] * 2).withColumn(
        "doc_id", F.lit(doc_id)
    )
    assert [
        (row.doc_id, row.spans[0].start) for row in find_secrets(docs).collect()
    ] == [(doc_id, 7)] * 2


def test_candidate_scan_skips_short_words(spark, monkeypatch):
    chars_scanned = spark.sparkContext.accumulator(0)

    def count_and_scan(texts, rules):
        if any(rule.kind == "candidate" for rule in rules):
            chars_scanned.add(sum(map(len, texts.to_pylist())))
        return scan(texts, rules)

    monkeypatch.setattr(credentials, "scan", count_and_scan)
    find_secrets(
        create_documents_df(
            spark,
            [
                f"{prose(seed)} {_generate_api_key(seed)} {prose(-seed)}"
                for seed in range(10)
            ],
        )
    ).collect()
    assert 0 < chars_scanned.value <= 2 * 10 * len(_generate_api_key(0))


def test_format_learned_from_assignments_detects_bare_keys(spark):
    words = [
        "".join(random.Random(seed).choices(SYLLABLES[:-1], k=10)) for seed in range(80)
    ]
    assignment_texts = [
        f"{word} api_key = {_generate_api_key(seed)}" for seed, word in enumerate(words)
    ]
    bare_key_texts = [f"use {_generate_api_key(-seed)}." for seed in range(100, 140)]
    benign_texts = [
        f"{word[2:]}ba {_generate_api_key(seed, 'img/')} some/long/path/to/a/file.txt"
        for seed, word in enumerate(words)
    ]
    texts = assignment_texts + bare_key_texts + benign_texts
    docs = create_documents_df(spark, texts)
    spans = [
        row["spans"]
        for _, row in match_results_to_texts(find_secrets(docs), list(enumerate(texts)))
    ]
    detected = [
        [tuple(span.values())[:3] for span in doc_spans] == [("like_assign", 4, 33)]
        for doc_spans in spans[80:120]
    ]
    assert all(detected) and not any(spans[120:])
    learned_formats = [
        learn_formats(extract_training_examples(partitioned_df, 20), 20)
        for partitioned_df in (docs.coalesce(1), docs.repartition(3))
    ]
    assert learned_formats[0] == learned_formats[1]


@pytest.mark.parametrize(("length", "padding"), [(12, ""), (15, ""), (10, "==")])
def test_detects_bare_keys_as_short_as_assigned_keys(spark, length, padding):
    keys = [_generate_api_key(seed)[:length] + padding for seed in range(220)]
    texts = [
        *(f"use {key} for international shipments" for key in keys[:20]),
        *(f"token={key}" for key in keys[20:]),
    ]
    for _, row in match_results_to_texts(
        find_secrets(create_documents_df(spark, texts)), list(enumerate(texts))
    )[:20]:
        assert [tuple(span.values())[:3] for span in row["spans"]] == [
            ("like_assign", 4, 4 + len(keys[0]))
        ]


def test_secret_spans_on_stored_documents(spark, data_dir, stored_rows):
    for text, row in match_results_to_texts(
        queries.secret_spans(spark, data_dir), stored_rows
    ):
        spans = [":".join(map(str, span)) for span in _find_fixed_rule_spans(text)]
        counts = [sum(span.startswith(kind) for span in spans) for kind in FIXED_KINDS]
        assert list(row.values())[1:5] == [
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        ]
        assert set(spans) <= set(row["spans"].split(","))
