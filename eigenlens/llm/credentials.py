"""Secret scanning with fixed rules and formats learned from labelled credentials.

The fixed rules match secrets with explicit markers, such as ``token = "..."``. The matched values serve as
labelled examples for inferring one probabilistic automaton per label. Every long token in the corpus is then
scored by its log-likelihood ratio between a credential format and baselines of benign words and random
strings. This detects keys in a known format even when they have no marker.
"""

import heapq
import math
import string
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.llm.automata import Automaton, infer_automaton
from eigenlens.llm.documents import sanitize_text
from eigenlens.llm.spans import Rule, scan
from eigenlens.llm.words import map_texts, slice_text_batches

# Expand each letter to both cases, because case-insensitive matching would also accept some non-ASCII letters.
_SECRET_KEY_PATTERN = regex.sub(
    "[a-z]",
    lambda match: f"[{match[0]}{match[0].upper()}]",
    "password|passwd|secret|token|api_?key",
)

# Minimum length of a value labelled by a fixed rule, and therefore of a token that is scored.
MIN_SECRET_LENGTH = 12

_ASSIGNMENT_RULE = Rule(
    "assign",
    _SECRET_KEY_PATTERN,
    regex.compile(
        rf"""(?:{_SECRET_KEY_PATTERN})["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    lambda match: len(match[1]) >= MIN_SECRET_LENGTH,
)
FIXED_RULES = (
    _ASSIGNMENT_RULE,
    Rule("access", "AKIA", regex.compile("(AKIA[A-Z0-9]{14,})")),
    Rule("hex", "[0-9a-f]{16}", regex.compile("([0-9a-f]{16,})")),
)
FIXED_KINDS = tuple(rule.kind for rule in FIXED_RULES)

# Base64 characters with optional inner dots and trailing padding. Padding counts towards the length, as in assignments.
_CANDIDATE_RULE = Rule(
    "candidate",
    f"[A-Za-z0-9+/_.=-]{{{MIN_SECRET_LENGTH}}}",
    regex.compile(
        f"([A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{{{MIN_SECRET_LENGTH - 4},}}[A-Za-z0-9+/_-]={{0,2}})"
    ),
    lambda match: len(match[1]) >= MIN_SECRET_LENGTH,
)

# Every match except an assignment lies within a run of at least MIN_SECRET_LENGTH of these characters.
_TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_.=-"
_N_SYMBOLS = len(_TOKEN_CHARACTERS)

# Mask token characters as "x": searching for a literal prefix is much faster than for a character class.
_TOKEN_MASK_TABLE = bytes(
    ord("x" if chr(byte) in _TOKEN_CHARACTERS else " ") for byte in range(256)
)
_LONG_TOKEN_PATTERN = regex.compile(b"x" * MIN_SECRET_LENGTH + b"x*")

BENIGN_LABEL = "ordinary"
MAX_EXAMPLES = 500
MAX_EXAMPLE_LENGTH = 512
MAX_LABELS = 100
MIN_MARGIN_BITS = 12.0


@dataclass(frozen=True)
class CredentialFormats:
    """One automaton per credential label, plus baseline automata (``rivals``) that model benign tokens."""

    credentials: dict[str, Automaton]
    rivals: tuple[Automaton, ...]

    def best(
        self, token: str, min_margin: float = -math.inf
    ) -> tuple[str | None, float]:
        """Return the most likely format label for ``token`` and its margin in bits over the best baseline.

        If no format comes close to beating the last baseline by ``min_margin``, the others are skipped and the
        result is ``(None, -inf)``. The baseline that is cheapest to evaluate, the uniform one, should come last.
        """
        baseline_bits = self.rivals[-1].bits(token)
        limit = (
            baseline_bits - min_margin + 1
        )  # Allow one bit of slack so rounding cannot affect the result.
        costs = [
            (automaton.bits(token, limit), label)
            for label, automaton in self.credentials.items()
        ]
        bits, label = min(costs, default=(math.inf, None))
        if bits > limit:
            return None, -math.inf
        return (
            label,
            min(
                [
                    baseline_bits,
                    *(baseline.bits(token) for baseline in self.rivals[:-1]),
                ]
            )
            - bits,
        )


def _extract_batch_excerpts(batch: pa.RecordBatch) -> list[pa.Array]:
    """Return the newline-separated segments of each ``text`` that could contain a match, and their start offsets.

    A segment is a long run of token characters, including the spaces and quotes of any assignment. Scanning the
    segments gives the same matches as scanning the full text, without trying the rules on every short word.
    """
    assignment_spans = {
        row: [match.span() for _, match in matches]
        for row, matches in scan(batch["text"], [_ASSIGNMENT_RULE])
    }
    excerpts, starts = [], []
    for row, text in enumerate(batch["text"].to_pylist()):
        mask = bytearray(text, "ascii", "replace").translate(_TOKEN_MASK_TABLE)
        for start, end in assignment_spans.get(row, ()):
            mask[start:end] = b"x" * (end - start)
        runs = [run.span() for run in _LONG_TOKEN_PATTERN.finditer(mask)]
        excerpts.append("\n".join([text[start:end] for start, end in runs]))
        starts.append([start for start, _ in runs])
    return [pa.array(excerpts, pa.string()), pa.array(starts, pa.list_(pa.int64()))]


def extract_excerpts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the segments that could contain a secret (``text``) and their ``starts`` for each input row.

    ``extract_training_examples`` gives the same result on these excerpts as on ``docs``, at a fraction of the cost.
    """
    return map_texts(
        docs.select("doc_id", sanitize_text()),
        "text string, starts array<long>",
        _extract_batch_excerpts,
    )


def _to_source_offsets(
    spans: list[tuple], excerpt: str, starts: list[int]
) -> Iterator[tuple]:
    """Convert ``spans`` from excerpt offsets to offsets in the source text."""
    line_starts = [0, *accumulate(len(line) + 1 for line in excerpt.split("\n"))]
    for kind, start, end, margin in spans:
        line = bisect_right(line_starts, start) - 1
        shift = starts[line] - line_starts[line]
        yield kind, start + shift, end + shift, margin


def _sampling_hash(value: str) -> int:
    """Compute Spark's ``xxhash64`` of a string, so per-partition and global sampling rank examples identically."""
    return int.from_bytes(xxhash.xxh64_digest(value.encode(), 42), "big", signed=True)


def extract_training_examples(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``label`` and ``value`` for fixed-rule matches, plus long tokens without digits as ``BENIGN_LABEL``.

    Each partition emits only the values that could be among the ``max_examples`` sampled by ``learn_formats``.
    """

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = defaultdict(set)
        for batch in slice_text_batches(batches):
            for _, matches in scan(batch["text"], (*FIXED_RULES, _CANDIDATE_RULE)):
                known_secrets = {
                    match[1] for kind, match in matches if kind in FIXED_KINDS
                }
                for kind, value in (
                    (kind, match[1])
                    for kind, match in matches
                    if len(match[1]) <= MAX_EXAMPLE_LENGTH
                ):
                    if kind in FIXED_KINDS:
                        samples[kind].add(value)
                    elif value not in known_secrets and not any(
                        map(str.isdigit, value)
                    ):
                        samples[BENIGN_LABEL].add(value)
            for label, values in samples.items():
                samples[label] = set(
                    heapq.nsmallest(max_examples, values, _sampling_hash)
                )
        for label, values in samples.items():
            yield pa.record_batch(
                {"label": [label] * len(values), "value": list(values)}
            )

    return docs.select(sanitize_text()).mapInArrow(
        sample_partition, "label string, value string"
    )


def _matches_format_structure(token: str, automaton: Automaton) -> bool:
    """Check that ``token`` fits a format far better than any of its rotations, so more than its alphabet matches."""
    threshold = automaton.bits(token) + MIN_MARGIN_BITS
    return len(token) > 1 and all(
        automaton.bits(token[i:] + token[:i]) >= threshold for i in range(1, len(token))
    )


def learn_formats(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES, min_examples: int = 8
) -> CredentialFormats:
    """Infer a format for each ``label`` with at least ``min_examples`` distinct values.

    Each label is fitted on a sample: the ``max_examples`` values with the lowest hashes, excluding any longer than
    ``MAX_EXAMPLE_LENGTH``. Rows with nulls are dropped and values are deduplicated. Short keys often have no digits
    and are mislabelled as ``BENIGN_LABEL``, so tokens matching a format's structure are left out of the benign model.
    """
    valid_examples = (
        examples.select("label", "value")
        .dropna()
        .filter(F.length("value") <= MAX_EXAMPLE_LENGTH)
        .distinct()
    )
    hash_rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("value"), "value")
    )
    sample = valid_examples.withColumn("place", hash_rank).filter(
        F.col("place") <= max_examples
    )
    values_by_label = dict(
        sample.groupBy("label")
        .agg(F.collect_list("value"))
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(values_by_label) > MAX_LABELS:
        raise ValueError(f"at most {MAX_LABELS} labels are allowed")
    benign_candidates = values_by_label.pop(BENIGN_LABEL, [])
    formats = {
        label: infer_automaton(values, _N_SYMBOLS)
        for label, values in values_by_label.items()
        if len(values) >= min_examples
    }
    benign_tokens = [
        token
        for token in benign_candidates
        if not any(
            _matches_format_structure(token, automaton)
            for automaton in formats.values()
        )
    ]
    return CredentialFormats(
        formats,
        (infer_automaton(benign_tokens, _N_SYMBOLS), infer_automaton([], _N_SYMBOLS)),
    )


def find_secrets(
    docs: DataFrame,
    formats: CredentialFormats | None = None,
    min_margin: float = MIN_MARGIN_BITS,
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (``kind``, ``start``, ``end``, ``margin``) for each input row.

    Spans from learned formats have kind ``like_<label>`` and a margin of at least ``min_margin`` bits; fixed-rule
    spans have a null margin. Spans are sorted by start, then by rule, with learned formats last. Every token of at
    least ``MIN_SECRET_LENGTH`` characters is scored. Null and empty texts have no spans. If ``formats`` is omitted,
    it is learned from ``docs``, with the excerpts materialized to shared storage so the texts are read only once.
    Only the training examples are shuffled.
    """
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "margin": pa.float64(),
        }
    )

    def find_spans(
        formats: CredentialFormats, excerpts: pa.Array, starts: pa.Array
    ) -> list[pa.Array]:
        classify_token = cache(formats.best)
        spans = [[] for _ in range(len(excerpts))]
        for row, matches in scan(excerpts, (*FIXED_RULES, _CANDIDATE_RULE)):
            for kind, match in sorted(
                matches, key=lambda rule_match: rule_match[1].start()
            ):
                if kind in FIXED_KINDS:
                    spans[row].append((kind, *match.span(), None))
                    continue
                label, margin = classify_token(match[0], min_margin)
                if margin >= min_margin:
                    spans[row].append((f"like_{label}", *match.span(), margin))
            if spans[row]:
                spans[row] = list(
                    _to_source_offsets(
                        spans[row], excerpts[row].as_py(), starts[row].as_py()
                    )
                )
        return [pa.array(spans, pa.list_(span_type))]

    output_schema = (
        "spans array<struct<kind: string, start: long, end: long, margin: double>>"
    )
    if formats:
        return map_texts(
            docs.select("doc_id", sanitize_text()),
            output_schema,
            lambda batch: find_spans(formats, *_extract_batch_excerpts(batch)),
        )
    excerpts_df = storage.materialize_as_table(extract_excerpts(docs))
    learned_formats = learn_formats(extract_training_examples(excerpts_df))
    return map_texts(
        excerpts_df,
        output_schema,
        lambda batch: find_spans(learned_formats, batch["text"], batch["starts"]),
    ).drop("starts")
