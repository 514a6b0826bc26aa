import re
from re import _parser as syntax

from eigenlens.llm import queries
from eigenlens.llm.license_rules import RULES, Rule
from eigenlens.llm.licenses import scan_licenses
from tests.llm.corpus import (
    create_edge_case_documents,
    create_documents_df,
    match_results_to_texts,
    split_normalized_words,
    prose,
)
from tests.tables import get_physical_plan

NOTICES = {
    "Released under the MIT License.": ["mit"],
    'Licensed under the Apache License, Version 2.0 (the "License")': ["apache-2.0"],
    "GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the "
    "License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note": [
        "gpl-2.0-with-linux-syscall-note"
    ],
    "CC BY-NC-SA 4.0, BSD-3-Clause. All rights reserved": [
        "all-rights-reserved",
        "bsd-3-clause",
        "cc-by-nc-sa-4.0",
    ],
    "This is not licensed under the MIT license": ["disclaimed"],
    "Permit licenses; limit license; Apache helicopters; mit dem Hund": [],
}


def _detect_licenses_brute_force(text, rules):
    """Apply every rule without the keyword prefilter and resolve overlaps by pairwise comparison."""
    normalized_text = f" {' '.join(split_normalized_words(text))} "
    matches = []
    for rule_no, rule in enumerate(rules):
        for match in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", normalized_text):
            matches.append(
                (
                    normalized_text.count(" ", 1, match.start()),
                    normalized_text.count(" ", 0, match.end()),
                    rule_no,
                    rule.confidence,
                )
            )

    def suppresses(a, b):
        if a[3] != b[3]:
            return a[3] > b[3] and a[0] < b[1] and b[0] < a[1]
        return a[0] <= b[0] and a[1] >= b[1] and (a[:2] != b[:2] or a[2] < b[2])

    return sorted(
        (*match[:3], any(suppresses(other, match) for other in matches))
        for match in matches
    )


def _expand_pattern(nodes):
    """Generate sample matches for a parsed regex, covering each alternative with and without optional parts."""
    texts = [""]
    for opcode, value in nodes:
        choices = {
            syntax.LITERAL: lambda: [chr(value)],
            syntax.NOT_LITERAL: lambda: ["x"],
            syntax.RANGE: lambda: [chr(value[0])],
            syntax.IN: lambda: [
                text for member in value for text in _expand_pattern([member])
            ],
            syntax.BRANCH: lambda: [
                text for branch in value[1] for text in _expand_pattern(branch)
            ],
            syntax.SUBPATTERN: lambda: _expand_pattern(value[3]),
            syntax.ASSERT_NOT: lambda: [""],
        }.get(opcode, lambda: _expand_pattern(value[2]) + [""] * (value[0] == 0))()
        texts = [text + choice for text in texts for choice in choices]
    return texts


def test_keyword_prefilter_has_no_false_negatives():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 250
    for rule in RULES:
        assert all(
            rule.keyword in text.split()
            for text in _expand_pattern(syntax.parse(rule.pattern))
        ), rule


def test_notices_get_their_most_specific_label(spark):
    docs, rows = create_edge_case_documents(spark, list(NOTICES))
    scanned_df = scan_licenses(docs)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scanned_df))
    for text, row in match_results_to_texts(scanned_df, rows):
        assert (row["labels"], row["n_words"]) == (
            NOTICES.get(text, []),
            len(split_normalized_words(text)),
        )
        assert (0 < row["score"] < 1) == bool(row["labels"])
    assert not scan_licenses(create_documents_df(spark, [])).collect()


def test_detections_match_brute_force_for_every_rule(spark):
    examples = [_expand_pattern(syntax.parse(rule.pattern))[0] for rule in RULES]
    texts = [
        f"{prose(i, i % 5)} {' '.join(examples[i : i + 3])} {examples[i]}"
        for i in range(len(RULES))
    ]
    for text, row in match_results_to_texts(
        scan_licenses(create_documents_df(spark, texts)), list(enumerate(texts))
    ):
        detections = [
            (hit["start"], hit["end"], hit["rule_no"], hit["suppressed"])
            for hit in row["detections"]
        ]
        assert detections == _detect_licenses_brute_force(text, RULES) and row[
            "doc_id"
        ] in {hit[2] for hit in detections}


def test_ties_are_broken_by_rule_order(spark):
    rules = [
        Rule("first", "a", "a b", 0.5),
        Rule("second", "b", "a b", 0.5),
        Rule("beside", "c", "b c", 0.5),
    ]
    assert scan_licenses(
        create_documents_df(spark, ["a b c"]), rules
    ).first().labels == ["beside", "first"]


def test_handles_document_with_many_repeated_notices(spark):
    row = (
        scan_licenses(create_documents_df(spark, ["MIT license " * 20_000]))
        .selectExpr("size(detections)", "labels")
        .first()
    )
    assert row == (39_999, ["mit"])


def test_license_notices_query_matches_reference(spark, data_dir, stored_rows):
    labels = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    for text, row in match_results_to_texts(
        queries.license_notices(spark, data_dir), stored_rows
    ):
        words = split_normalized_words(text)
        ngrams = (
            (offset, " ".join(words[offset : offset + size]))
            for size in (2, 3)
            for offset in range(len(words) - size + 1)
        )
        labels_by_offset = {
            offset: labels[ngram] for offset, ngram in ngrams if ngram in labels
        }
        offset_bounds = [agg(labels_by_offset, default=None) for agg in (min, max)]
        assert list(row.values())[1:6] == [
            len(words),
            len(labels_by_offset),
            *offset_bounds,
            ",".join(sorted(set(labels_by_offset.values()))),
        ]
        assert set(labels_by_offset.values()) <= set(row["labels"].split(","))
