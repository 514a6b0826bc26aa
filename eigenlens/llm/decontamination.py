"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is a sequence of consecutive words from a benchmark item. Its fingerprint is the minimum hash
of its k-grams. A document containing the window has the same k-grams and selects the same fingerprint,
so there are no false negatives even though only about a third of the k-grams are retained.

Documents are joined to the benchmark on fingerprint, and only those with a match are verified: each
match is expanded to the windows that produced it, which are compared with the benchmark word for word.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.llm.documents import select_keyed_texts, sanitize_text, drop_rejected
from eigenlens.llm.expressions import let
from eigenlens.llm.words import (
    SPACES_AND_PUNCTUATION,
    TokenizedTexts,
    to_list_array,
    ngram_hashes,
    map_texts,
    split_words,
    slice_text_batches,
)
from eigenlens.operators.skew import lookup_join

WINDOW_WORDS = 10


def _ngram_size(window_length: int) -> int:
    """Return the k-gram size (6 for 10 words): selective, yet short enough for adjacent windows to share a minimum."""
    return max(min(window_length, 4), window_length - 4)


def _winnow(
    words: TokenizedTexts, hashes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and fingerprint of each ``length``-word window that lies within a single text."""
    n_windows = max(0, len(hashes) - length + 1)
    ngrams = ngram_hashes(hashes, _ngram_size(length))
    min_hashes = ngrams[:n_windows].copy()
    for offset in range(1, length - _ngram_size(length) + 1):
        np.minimum(min_hashes, ngrams[offset : offset + n_windows], out=min_hashes)
    text_indices = words.owners
    starts = np.flatnonzero(text_indices[:n_windows] == text_indices[length - 1 :])
    return starts, min_hashes[starts].view(np.int64)


def _windows_to_text(
    words: TokenizedTexts, starts: np.ndarray, length: int
) -> pa.Array:
    """Return the windows at ``starts`` as space-separated strings."""
    window_words = words.vocabulary.take(
        words.ids[(starts[:, None] + np.arange(length)).ravel()]
    )
    return pc.binary_join(
        to_list_array(window_words, np.arange(len(starts) + 1) * length), " "
    )


def build_benchmark_windows(
    benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id``, ``length``, ``fingerprint`` and ``words`` per window. A shorter item forms one window."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"], SPACES_AND_PUNCTUATION)
            hashes = words.hashes()
            text_indices = words.owners
            lengths = np.minimum(words.counts, window_size)
            for length in np.unique(lengths[lengths > 0]):
                starts, fingerprints = _winnow(words, hashes, length)
                length_mask = lengths[text_indices[starts]] == length
                item_indices = text_indices[starts[length_mask]]
                columns = [
                    batch["item_id"].take(item_indices),
                    lengths[item_indices],
                    fingerprints[length_mask],
                ]
                yield pa.record_batch(
                    [*columns, _windows_to_text(words, starts[length_mask], length)],
                    names=names,
                )

    names = ["item_id", "length", "fingerprint", "words"]
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        sanitize_text(),
    )
    return items.mapInArrow(
        extract_windows, "item_id string, length long, fingerprint long, words string"
    )


def _compute_fingerprints(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return ``key`` and each ``fingerprint`` selected by winnowing, for every window length in ``lengths``."""

    def winnow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"], SPACES_AND_PUNCTUATION)
            hashes = words.hashes()
            for length in lengths:
                starts, fingerprints = _winnow(words, hashes, length)
                changed = np.isin(starts, words.bounds)
                changed[1:] |= fingerprints[1:] != fingerprints[:-1]
                selected = to_list_array(
                    fingerprints[changed],
                    np.searchsorted(starts[changed], words.bounds),
                )
                yield pa.record_batch([batch["key"], selected], names=["key", "kept"])

    fingerprinted = texts.mapInArrow(
        winnow_batches, texts.select("key").schema.toDDL() + ", kept array<long>"
    )
    return fingerprinted.select("key", F.explode("kept").alias("fingerprint"))


def _expand_candidate_windows(
    candidates: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Return ``key``, ``start``, ``end`` and ``words`` for each window whose fingerprint is in ``hits``."""

    def expand_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"], SPACES_AND_PUNCTUATION)
            hashes = words.hashes()
            text_indices = words.owners
            hits = batch["hits"].flatten()
            for length in lengths:
                starts, fingerprints = _winnow(words, hashes, length)
                starts = starts[
                    pc.is_in(fingerprints, hits).to_numpy(zero_copy_only=False)
                ]
                positions = starts - words.bounds[text_indices[starts]]
                columns = [
                    batch["key"].take(text_indices[starts]),
                    positions,
                    positions + length,
                    _windows_to_text(words, starts, length),
                ]
                yield pa.record_batch(columns, names=["key", "start", "end", "words"])

    return candidates.mapInArrow(
        expand_hits,
        candidates.select("key").schema.toDDL()
        + ", start long, end long, words string",
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into sorted passages, as structs of ``start`` and ``end``."""

    def merge_intervals(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    endpoints = F.struct(
        F.sort_array(windows["start"]).alias("starts"),
        F.sort_array(windows["end"]).alias("ends"),
    )
    return let(
        endpoints, lambda bounds: merge_intervals(bounds["starts"], bounds["ends"])
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return one row per contaminated document: ``key``, leaked ``passages`` and their sorted ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text``. Matching ignores ASCII case and punctuation. Passages
    are zero-based, end-exclusive word ranges. Item ids are cast to strings, with null as the empty string.
    Each join broadcasts its smaller side if the measured size allows and is salted otherwise, so a
    passage shared by most documents does not cause skew.
    """
    windows = storage.materialize(build_benchmark_windows(benchmark, window_size))
    lengths = windows.agg(F.collect_set("length")).first()[0]
    benchmark_fingerprints = storage.materialize(
        windows.select("fingerprint").distinct()
    )
    items_by_window = storage.materialize(
        windows.groupBy("words").agg(
            F.sort_array(F.collect_set("item_id")).alias("items")
        )
    )

    texts = select_keyed_texts(docs)
    fingerprint_matches = lookup_join(
        _compute_fingerprints(texts, lengths),
        benchmark_fingerprints,
        ["fingerprint"],
        "key",
    )
    hits = storage.materialize(
        fingerprint_matches.groupBy("key").agg(
            F.collect_set("fingerprint").alias("hits")
        )
    )
    exact_matches = lookup_join(
        _expand_candidate_windows(lookup_join(texts, hits, ["key"], "key"), lengths),
        items_by_window,
        ["words"],
        "key",
    )
    return exact_matches.groupBy("key").agg(
        _merge_windows(F.collect_set(F.struct("start", "end"))).alias("passages"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "item_ids"
        ),
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``key``, ``n_words``, ``n_hit`` (words in passages), ``passages`` and ``item_ids`` per row of ``docs``.

    Null and empty texts have no words in either input. Duplicate benchmark items count once. If the
    benchmark is empty, no document is contaminated.
    """
    word_counts = map_texts(
        select_keyed_texts(docs),
        "n_words long",
        lambda batch: [split_words(batch["text"], SPACES_AND_PUNCTUATION).counts],
    )
    contaminated = storage.materialize(find_contamination(docs, benchmark, window_size))
    joined = lookup_join(word_counts, contaminated, ["key"], "key", "left")
    filled = joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("passages", "item_ids")}
    )
    n_hit = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, passage: acc + passage["end"] - passage["start"],
    )
    return filled.withColumn("n_hit", n_hit)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark window, preserving all columns."""
    return drop_rejected(docs, find_contamination(docs, benchmark, window_size))
