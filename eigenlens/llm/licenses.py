"""Finding license notices by ordered signature rules. Built-in column functions only, and no shuffle.

One set intersection tells which keywords a text has. Only the rules behind these are run, so hundreds of
rules cost a text without a notice nothing. Where detections overlap, the more confident one wins, and
between equals the one that contains the other: "lesser general public license" is not also the GPL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eigenlens.llm.documents import sanitize_text
from eigenlens.llm.expressions import ascii_lower, let, literal, indices_where
from eigenlens.llm.license_rules import RULES, Rule

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_TYPE = "array<struct<rule_no: int, label: string, keyword: string, pattern: string, confidence: double>>"


def _find_rule_matches(rule: Column, line: Column) -> Column:
    """``rule`` with the ``starts`` and ``ends`` of its matches, found by marking them in the line of words."""

    def located(words: Column) -> Column:
        starts = F.transform(
            indices_where(words, lambda word: word.startswith("<")), lambda at: at - 1
        )
        return rule.withField("starts", starts).withField(
            "ends", indices_where(words, lambda word: word.endswith(">"))
        )

    return let(
        F.split(F.regexp_replace(line, rule["pattern"], F.lit("<$0>")), " "), located
    )


def _last_index_below(ascending: Column, limit: Column) -> Column:
    """The index of the last value under ``limit``, or 0, by binary search."""

    def advance(at: Column, step: Column) -> Column:
        return F.when(F.get(ascending, at + step) < limit, at + step).otherwise(at)

    return F.aggregate(
        literal([1 << power for power in range(29, -1, -1)], "array<int>"),
        F.lit(0),
        advance,
    )


def _suppresses_match(
    rival: Column, rule: Column, start: Column, end: Column
) -> Column:
    """Whether a match of ``rival`` suppresses the match of ``rule`` from ``start`` to ``end``.

    One rule's matches are disjoint, so only the last that starts before ``end`` need be looked at.
    """

    def by_match(at: Column) -> Column:
        rival_start = rival["starts"][at]
        rival_end = rival["ends"][at]
        overlaps = (rival_start < end) & (rival_end > start)
        contains = (rival_start <= start) & (rival_end >= end)
        preferred = (rival_end - rival_start > end - start) | (
            rival["rule_no"] < rule["rule_no"]
        )
        return F.when(rival["confidence"] > rule["confidence"], overlaps).otherwise(
            contains & preferred
        )

    eligible = (rival["rule_no"] != rule["rule_no"]) & (
        rival["confidence"] >= rule["confidence"]
    )
    return eligible & let(_last_index_below(rival["starts"], end), by_match)


def _resolve_overlaps(matched: Column) -> Column:
    """All matches of the ``matched`` rules in the order of the text, each marked ``suppressed`` or not."""

    def detections(rule: Column) -> Column:
        def detection(start: Column, end: Column) -> Column:
            suppressed = F.exists(
                matched, lambda rival: _suppresses_match(rival, rule, start, end)
            )
            about = [
                rule[name].alias(name) for name in ("rule_no", "label", "confidence")
            ]
            return F.struct(
                start.alias("start"),
                end.alias("end"),
                *about,
                suppressed.alias("suppressed"),
            )

        return F.zip_with(rule["starts"], rule["ends"], detection)

    return F.sort_array(F.flatten(F.transform(matched, detections)))


def _detect_licenses(words: Column, rules: Sequence[Rule]) -> Column:
    table = [
        {
            **rule._asdict(),
            "rule_no": number,
            "pattern": f"(?<= )(?:{rule.pattern})(?= )",
        }
        for number, rule in enumerate(rules)
    ]
    keywords = literal(sorted({rule.keyword for rule in rules}), "array<string>")

    def behind(present: Column) -> Column:
        def on_line(line: Column) -> Column:
            def fires(rule: Column) -> Column:
                return F.array_contains(present, rule["keyword"]) & F.regexp_like(
                    line, rule["pattern"]
                )

            fired = F.filter(literal(table, _RULE_TYPE), fires)
            return let(
                F.transform(fired, lambda rule: _find_rule_matches(rule, line)),
                _resolve_overlaps,
            )

        padded = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        return F.when(F.size(present) > 0, let(padded, on_line)).otherwise(F.array())

    return let(F.array_intersect(words, keywords), behind)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score``.

    A detection has ``start`` and ``end`` in words from 0, end excluded, its rule's ``rule_no``, ``label``
    and ``confidence``, and whether it is ``suppressed``; of two that tie, the earlier rule's stays.
    ``labels`` are the sorted labels of those that stay, and ``score`` is their highest confidence, or 0.
    Null and empty texts have no words. Each row is scanned alone, so repeated rows get equal results.
    """

    def scan(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _detect_licenses(words, rules).alias("detections"),
        )

    found = let(
        F.regexp_extract_all(ascii_lower(sanitize_text()), F.lit(_WORD_PATTERN), 0),
        scan,
    )
    standing = F.filter("detections", lambda detection: ~detection["suppressed"])
    summary = {
        "labels": F.sort_array(F.array_distinct(standing["label"])),
        "score": F.coalesce(F.array_max(standing["confidence"]), F.lit(0.0)),
    }
    # As a generator, the scan is not copied into each expression that uses its result.
    return docs.select("doc_id", F.inline(F.array(found))).withColumns(summary)
