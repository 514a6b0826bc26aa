"""Rule-based span detection. Offsets are zero-based code point positions with an exclusive end."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex


class Rule(NamedTuple):
    """A rule that selects the leftmost non-overlapping matches of ``pattern``, filtered by ``accept``.

    ``clue`` is an RE2 prefilter that must match every text with an accepted match. It is many times
    faster than ``pattern`` and avoids converting most texts to Python strings.
    """

    kind: str
    clue: str
    pattern: regex.Pattern
    accept: Callable[[regex.Match], bool] = bool


def scan(
    texts: pa.Array, rules: Sequence[Rule]
) -> Iterator[tuple[int, list[tuple[str, regex.Match]]]]:
    """Yield each candidate text's row index and ``(kind, match)`` pairs, ordered by rule and then start offset."""
    prefilter_hits = np.array(
        [
            pc.match_substring_regex(texts, rule.clue).to_numpy(zero_copy_only=False)
            for rule in rules
        ]
    )
    for row in np.flatnonzero(prefilter_hits.any(axis=0)):
        text = texts[row].as_py()
        candidate_rules = [
            rule for rule, hit in zip(rules, prefilter_hits[:, row]) if hit
        ]
        yield row, [
            (rule.kind, match)
            for rule in candidate_rules
            for match in rule.pattern.finditer(text)
            if rule.accept(match)
        ]
