"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from eigenlens.llm import queries
from eigenlens.llm.personal_data import SEED_KINDS, find_personal_data, redact
from tests.llm.corpus import (
    create_edge_case_documents,
    create_documents_df,
    match_results_to_texts,
    prose,
)


def _find_reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value):
        luhn_digits = "".join(
            str(digit * (1 + i % 2))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(luhn_digits)) % 10 == 0
        )

    rules = {
        "email": (
            (
                r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
                if "@" in text
                else "@"
            ),
            bool,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def _extract_spans(row):
    return [(span["kind"], span["start"], span["end"]) for span in row["spans"]]


def test_seed_rules_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"a_.@+- (é",
        "1.",
        "1.",
        "0255.",
        "256",
        "4111111111111111",
        "+1 555",
        "0100",
        "b@c.de",
        "1.2.3",
    ]
    docs, rows = create_edge_case_documents(
        spark,
        ["a@b.c_d@e.f", *("".join(rng.choices(fragments, k=25)) for _ in range(600))],
    )
    for text, row in match_results_to_texts(find_personal_data(docs), rows):
        assert [
            span for span in _extract_spans(row) if span[0] in SEED_KINDS
        ] == _find_reference_spans(text)
    assert not redact(create_documents_df(spark, [])).collect()


def test_long_character_runs_are_scanned_in_linear_time(spark):
    text = f"{'a' * 300_000} x@y.z {'1' * 300_000} {'9' * 5000}.1.1.1 {'-' * 300_000}"
    assert _extract_spans(
        find_personal_data(create_documents_df(spark, [text])).first()
    ) == [("email", 300_001, 300_006)]


def test_bootstrapping_learns_new_patterns_from_discovered_instances(
    spark, nothing_is_small
):
    def make_text(context, number):
        return f"{prose(number, 4)} {context} {number} {prose(context + number, 4)}"

    local_numbers = [f"555-01{i:02}" for i in range(20)]
    texts = [
        make_text("landline", "555-0177"),
        make_text("invoice", "555-0101"),
        *(make_text("phone", f"+1 202 555 01{i:02}") for i in range(80)),
        *(
            make_text(word, number)
            for number in local_numbers
            for word in ("phone", "landline")
        ),
        *[make_text("invoice", "+1 202 555 0100")] * 50,
    ]
    docs = create_documents_df(spark, texts)
    rows = list(enumerate(texts))
    (_, landline_row), (_, invoice_row), *_ = match_results_to_texts(
        find_personal_data(docs), rows
    )
    start = texts[0].index("555")
    assert _extract_spans(landline_row) == [
        ("like_phone", start, start + 8)
    ] and not _extract_spans(invoice_row)
    first_round_spans = [
        _extract_spans(row)
        for _, row in match_results_to_texts(find_personal_data(docs, rounds=1), rows)
    ]
    assert not first_round_spans[0] and first_round_spans[82]


def test_identifiers_of_any_length_are_redacted_after_a_trusted_pattern(spark):
    number_lists = [
        " ".join(f"555-{i:04}" for i in range(100, 100 + count))
        for count in (7, 8, 500)
    ]
    values = [*number_lists, "x1" * 40, *(f"+1 202 555 01{i:02}" for i in range(40))]
    redacted_df = redact(
        create_documents_df(spark, [f"phone {value} today" for value in values])
    )
    assert [row.text for row in redacted_df.collect()] == ["phone [PHONE] today"] * len(
        values
    )


def test_redaction_changes_only_detected_spans(spark):
    redacted_by_text = {
        "\U0001f350 a@example.org, +1 202.555.0.100 or 4111 1111 1111 1111.": "\U0001f350 [EMAIL], [PHONE] or [CARD].",
        "version 1.2.3 of 2024-01-05": "version 1.2.3 of 2024-01-05",
        None: None,
    }
    ids = [1, 1, None] * 2
    expected = create_documents_df(
        spark, list(redacted_by_text.values()) * 2, ids
    ).collect()
    assert sorted(
        redact(create_documents_df(spark, list(redacted_by_text) * 2, ids)).collect(),
        key=str,
    ) == sorted(expected, key=str)


def test_personal_data_spans_query_matches_reference(spark, data_dir, stored_rows):
    for text, row in match_results_to_texts(
        queries.personal_data_spans(spark, data_dir), stored_rows
    ):
        spans = ",".join(
            ":".join(map(str, span)) for span in _find_reference_spans(text)
        )
        counts = [spans.count(kind) for kind in SEED_KINDS]
        assert list(row.values())[1:] == [
            *counts,
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        ]
