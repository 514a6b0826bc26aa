"""Detect personal data (PII) by bootstrapping from seeds (Brin, 1998; Pantel and Pennacchiotti, 2006).

Fixed rules match well-formed addresses and numbers. These seeds and all other identifier-like tokens
are instances, and their surrounding words are lexical patterns. Spark iteratively propagates confidence
over the bipartite graph between them: each pattern is scored from its instances and passes that score to
its other instances, which in turn support new patterns. For example, "call me at" is learned from
international phone numbers and then detects local numbers that no rule covers.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.llm.documents import select_keyed_texts, sanitize_text, join_findings
from eigenlens.llm.spans import Rule, scan
from eigenlens.llm.words import map_texts
from eigenlens.operators.skew import lookup_join


def _extract_digits(match: regex.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip_address(match: regex.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: regex.Match) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: regex.Match) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


_LOCAL_PART = "[A-Za-z0-9._%+-]"

# The lookbehinds do not affect the results. They avoid retrying the match at every character of a long run.
SEED_RULES = (
    Rule(
        "email",
        "@",
        regex.compile(
            rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
    ),
    Rule(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ip_address,
    ),
    Rule(
        "card",
        "([0-9][ -]?){16}",
        regex.compile(r"[0-9]++(?:[\x20-][0-9]++)*+"),
        _is_card_number,
    ),
    Rule(
        "phone",
        r"\+[0-9]",
        regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        _is_phone_number,
    ),
)
SEED_KINDS = tuple(rule.kind for rule in SEED_RULES)

# Matches a token containing a digit, "@" or "_", plus any trailing digit groups.
_IDENTIFIER_RULE = Rule(
    "identifier",
    "[0-9@_]",
    regex.compile(
        r"(?<![\w@+()./-])[\w+()./-]*?[0-9@_][\w@+()./-]*+(?: [(0-9][0-9().-]*+(?!\w))*+"
    ),
)
MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_TOKEN = regex.compile(r"\w+|[^\w\s]")
_CONTEXT_CHARACTERS = 80

_MENTION_TYPE = "struct<kind: string, start: long, end: long, instance: string, patterns: array<string>>"


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the lexical patterns around a span, excluding those without letters as uninformative."""
    left = _CONTEXT_TOKEN.findall(
        text[max(0, start - _CONTEXT_CHARACTERS) : start].lower()
    )
    right = _CONTEXT_TOKEN.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
    contexts = [
        (left[-1:], []),
        (left[-2:], []),
        (left[-3:], []),
        (left[-1:], right[:1]),
        ([], right[:3]),
    ]
    patterns = {" ".join([*before, "<>", *after]) for before, after in contexts}
    return sorted(pattern for pattern in patterns if any(map(str.isalpha, pattern)))


def _instance_key(value: str) -> str:
    """Return the graph key: the lowercased value, or its SHA-256 digest if that is shorter."""
    return (
        value.lower()
        if len(value) <= 64
        else sha256(value.lower().encode()).hexdigest()
    )


def _matches_to_mentions(matches: list[tuple[str, regex.Match]]) -> list[tuple]:
    """Build mentions for seeds and for identifiers that do not overlap a seed. Identifiers have a null kind."""
    seed_spans = sorted(match.span() for kind, match in matches if kind in SEED_KINDS)
    running_max_ends = [0, *accumulate((end for _, end in seed_spans), max)]
    mentions = []
    for kind, match in matches:
        value = match[0] if kind in SEED_KINDS else match[0].rstrip(" +()./-")
        start, end = match.start(), match.start() + len(value)
        if kind in SEED_KINDS:
            mentions.append(
                (
                    kind,
                    start,
                    end,
                    _instance_key(value),
                    _extract_context_patterns(match.string, start, end),
                )
            )
        elif (
            len(value) >= MIN_IDENTIFIER_LENGTH
            and running_max_ends[bisect_left(seed_spans, (end,))] <= start
        ):
            mentions.append(
                (
                    None,
                    start,
                    end,
                    _instance_key(value),
                    _extract_context_patterns(match.string, start, end),
                )
            )
    return mentions


def extract_mentions(docs: DataFrame) -> DataFrame:
    """Return ``key`` and ``mentions`` for each row of ``docs``, with seeds first, ordered by kind and then start."""
    fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "instance": pa.string(),
    }
    mentions_type = pa.list_(pa.struct({**fields, "patterns": pa.list_(pa.string())}))

    def extract_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        mentions_by_row = {
            row: _matches_to_mentions(matches)
            for row, matches in scan(batch["text"], (*SEED_RULES, _IDENTIFIER_RULE))
        }
        return [
            pa.array(
                [mentions_by_row.get(row, []) for row in range(batch.num_rows)],
                mentions_type,
            )
        ]

    return map_texts(
        select_keyed_texts(docs), f"mentions array<{_MENTION_TYPE}>", extract_batch
    )


def learn_patterns(
    mentions: DataFrame,
    rounds: int = 4,
    min_confidence: float = 0.5,
    smoothing: float = 5.0,
) -> DataFrame:
    """Return each ``pattern`` that meets ``min_confidence``, with its predicted ``kind`` and ``confidence``.

    A pattern's confidence is the summed confidence of its instances of one kind, divided by the sum of its
    total instance count and ``smoothing``. Instances are deduplicated, so a pattern needs several distinct
    seeds, and generic patterns such as "the" score low. Confidence decays with each hop from the seeds,
    which limits semantic drift.
    """
    exploded_mentions = mentions.select(F.inline("mentions"))
    edges = storage.materialize(
        exploded_mentions.select(
            F.explode("patterns").alias("pattern"), "instance"
        ).distinct()
    )
    degrees = edges.groupBy("pattern").agg((F.count("*") + smoothing).alias("degree"))
    seeds = exploded_mentions.filter(F.col("kind").isNotNull()).select(
        "instance", "kind", F.lit(1.0).alias("confidence")
    )

    def select_best_kind(scores: DataFrame, key_column: str) -> DataFrame:
        best = scores.groupBy(key_column).agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        return storage.materialize(
            best.select(key_column, "best.kind", "best.confidence")
        )

    def select_confident_patterns(instance_scores: DataFrame) -> DataFrame:
        scored_edges = lookup_join(
            edges,
            select_best_kind(instance_scores, "instance"),
            ["instance"],
            "pattern",
        )
        support = scored_edges.groupBy("pattern", "kind").agg(
            F.sum("confidence").alias("support")
        )
        pattern_scores = support.join(degrees, "pattern").withColumn(
            "confidence", F.col("support") / F.col("degree")
        )
        return select_best_kind(
            pattern_scores.filter(F.col("confidence") >= min_confidence), "pattern"
        )

    patterns = select_confident_patterns(seeds)
    previous_count = 0
    for _ in range(rounds - 1):
        if (current_count := patterns.count()) == previous_count:
            break
        propagated_scores = lookup_join(edges, patterns, ["pattern"], "instance").drop(
            "pattern"
        )
        patterns = select_confident_patterns(seeds.unionByName(propagated_scores))
        previous_count = current_count
    return patterns


def find_personal_data(
    docs: DataFrame, rounds: int = 4, min_confidence: float = 0.5
) -> DataFrame:
    """Return ``key`` and PII ``spans`` (``kind``, ``start``, ``end``, ``confidence``) for each row of ``docs``.

    Seeds come first, ordered by kind and then start. Identifiers matching a learned pattern follow in the same
    order, with kind ``like_<kind>``; ties go to the alphabetically last kind. Null and empty texts have no
    spans, and duplicate rows do not affect confidence. Texts are read once and never shuffled.

    Identifiers need at least ``MIN_IDENTIFIER_LENGTH`` characters, which excludes years and small counts,
    and have no maximum length. Digit groups separated by single spaces count as one identifier.
    """
    mentions = storage.materialize_as_table(extract_mentions(docs))
    patterns = learn_patterns(mentions, rounds, min_confidence)
    unclassified_mentions = mentions.select("key", F.inline("mentions")).filter(
        F.col("kind").isNull()
    )
    contexts = unclassified_mentions.select(
        "key", "start", "end", F.explode("patterns").alias("pattern")
    )
    best_match = F.max(
        F.struct("confidence", F.concat(F.lit("like_"), "kind").alias("kind"))
    ).alias("best")
    learned_spans = (
        lookup_join(contexts, patterns, ["pattern"], "key")
        .groupBy("key", "start", "end")
        .agg(best_match)
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("best.kind", "start", "end", "best.confidence"))
            ).alias("learned")
        )
    )
    seed_spans = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda seed: seed.dropFields("instance", "patterns").withField(
            "confidence", F.lit(1.0)
        ),
    )
    joined = lookup_join(
        mentions, storage.materialize(learned_spans), ["key"], "key", "left"
    )
    return joined.select(
        "key", F.concat(seed_spans, F.coalesce("learned", F.array())).alias("spans")
    )


def _mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def mask(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(text_spans, key=lambda span: (span["start"], -span["end"])):
            if span["start"] >= cursor:
                parts += [
                    text[cursor : span["start"]],
                    f"[{span['kind'].removeprefix('like_').upper()}]",
                ]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [mask(text, text_spans) if text_spans else None for text, text_spans in pairs],
        pa.string(),
    )


def redact(docs: DataFrame, rounds: int = 4, min_confidence: float = 0.5) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, preserving all rows and columns of ``docs``.

    Overlapping spans are merged into one placeholder. ``n_chars``, if present, is recomputed for redacted texts.
    Rows without personal data are unchanged, and their texts are not sent from the JVM to Python again.
    """
    findings = find_personal_data(docs, rounds, min_confidence).filter(
        F.size("spans") > 0
    )
    text_to_mask = F.when(F.col("spans").isNotNull(), sanitize_text("row.text"))
    masked_docs = join_findings(docs, findings).withColumn(
        "masked", F.arrow_udf(_mask_texts, "string")(text_to_mask, "spans")
    )
    redacted_row = F.col("row").withField("text", F.col("masked"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("masked").cast(docs.schema["n_chars"].dataType)
        )
    return masked_docs.select(
        F.when(F.col("masked").isNull(), F.col("row"))
        .otherwise(redacted_row)
        .alias("row")
    ).select("row.*")
