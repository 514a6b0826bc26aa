"""Quality filters with adaptive thresholds per language and source, using only built-in column functions.

Typical values vary by group: German words are long, and forums use more capitals than journals. Each signal
is therefore summarised by a mergeable quantile sketch per language and source, and a document fails if it is
an outlier within its group. Thresholds are interquartile range (IQR) fences, which are robust to extreme values.
Unlike a percentile cutoff, they drop nothing from a clean source.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.llm.documents import row_key, sanitize_text, drop_rejected
from eigenlens.llm.expressions import let
from eigenlens.operators.skew import lookup_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


class Signal(NamedTuple):
    """A ratio of two metrics. Its IQR fences are at least ``margin`` from the quartiles, even in low-variance groups."""

    name: str
    measure: str
    per: str
    margin: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.col(self.measure) / F.greatest(self.per, F.lit(1))


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", margin=1.5, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", margin=0.1),
    Signal("capitals", "n_capitals", "word_chars", margin=0.15),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", margin=0.35),
    Signal("repeats", "n_repeat_words", "n_words", margin=0.25),
)


def _windows(words: Column, combine) -> Column:
    """Apply ``combine`` to each sliding window of ``REPEAT_WINDOW`` words. Requires at least one full window."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    return F.transform(
        starts,
        lambda start: combine(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )


def _may_have_repeats(words: Column) -> Column:
    """Check for duplicate window hashes as a cheap prefilter. Each pass doubles the number of words per hash."""
    hashes, width = words, 1
    while 2 * width <= REPEAT_WINDOW:
        hashes = let(hashes, _hash_with_offset(width))
        width = 2 * width
    return let(
        hashes,
        lambda window_hashes: F.size(F.array_distinct(window_hashes))
        < F.size(window_hashes),
    )


def _hash_with_offset(offset: int):
    return lambda values: F.transform(
        values, lambda value, index: F.xxhash64(value, F.get(values, index + offset))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes duplicate windows adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["words"].isin(
                F.get(sorted_windows, index - 1)["words"],
                F.get(sorted_windows, index + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    windows = F.transform(
        _windows(words, lambda *window_words: F.concat_ws(" ", *window_words)),
        lambda ngram, start: F.struct(ngram.alias("words"), start.alias("start")),
    )
    count = let(let(F.sort_array(windows), find_duplicate_starts), count_covered_words)
    return F.when(
        (F.size(words) > REPEAT_WINDOW) & _may_have_repeats(words), count
    ).otherwise(0)


def _count_chars(text: Column, ascii_class: str) -> Column:
    return F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, f"{ascii_class}+", "")
    )


def measure(docs: DataFrame) -> DataFrame:
    """Compute quality metrics over each document's full text. Words are delimited by ASCII whitespace.

    ``base_failed`` flags texts that fail regardless of source: under 20 words, or over 30% of words in repeated windows.
    """
    text = F.col("text")

    def compute_word_metrics(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            _count_repeated_words(words).alias("n_repeat_words"),
        )

    def compute_line_metrics(lines: Column) -> Column:
        n_duplicates = F.size(lines) - F.size(F.array_distinct(lines))
        return F.struct(
            F.size(lines).alias("n_lines"), n_duplicates.alias("n_dup_lines")
        )

    nested_metrics = docs.select(
        row_key(), "lang", "source", sanitize_text()
    ).withColumns(
        {
            "words": let(
                F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}+"), 0),
                compute_word_metrics,
            ),
            "lines": let(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)),
                compute_line_metrics,
            ),
            "n_symbols": _count_chars(text, "[#*$%&|<>]"),
            "n_capitals": _count_chars(text, "[A-Z]"),
        }
    )
    metrics = nested_metrics.select(
        "key", "lang", "source", "words.*", "lines.*", "n_symbols", "n_capitals"
    )
    metrics = metrics.withColumns(
        {name: F.col(name).cast("long") for name in metrics.columns[3:]}
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _compute_iqr_fences(
    metrics: DataFrame,
    group_columns: list[Column],
    iqr_multiplier: float,
    accuracy: int,
) -> DataFrame:
    """Compute each group's size and per-signal fences, set ``iqr_multiplier`` IQRs beyond the quartiles."""

    def compute_bounds(signal: Signal) -> Column:
        quartiles = F.percentile_approx(signal.value(), [0.25, 0.75], accuracy)
        margin = F.greatest(
            iqr_multiplier * (quartiles[1] - quartiles[0]), F.lit(signal.margin)
        )
        lower_bound = quartiles[0] - margin if signal.two_sided else F.lit(0.0)
        return F.struct(
            lower_bound.alias("low"), (quartiles[1] + margin).alias("high")
        ).alias(signal.name)

    return metrics.groupBy(*group_columns).agg(
        F.count("*").alias("n_docs"),
        F.struct(*map(compute_bounds, SIGNALS)).alias("fences"),
    )


def fit_thresholds(
    metrics: DataFrame,
    iqr_multiplier: float = 4.0,
    min_docs: int = 50,
    accuracy: int = 2000,
) -> DataFrame:
    """Fit ``fences`` for each (language, source) ``group``, using all texts that pass the base rules.

    Groups with fewer than ``min_docs`` documents fall back to language-level fences, then to corpus-level fences
    if the language is also too small. A null language or source is treated as a regular value. Each task emits
    one sketch per group, with rank error ``1 / accuracy``, so a dominant source does not skew the aggregation.
    """
    valid_metrics = (
        metrics.filter(~F.col("base_failed"))
        .withColumn("key", F.col("key.text_hash"))
        .distinct()
    )
    language_key = F.struct("lang").alias("language")
    eligible_fences = F.when(F.col("n_docs") >= min_docs, F.col("fences"))
    group_fences = _compute_iqr_fences(
        valid_metrics,
        [F.struct("lang", "source").alias("group"), language_key],
        iqr_multiplier,
        accuracy,
    )
    language_fences = _compute_iqr_fences(
        valid_metrics, [language_key], iqr_multiplier, accuracy
    ).select("language", eligible_fences.alias("of_language"))
    corpus_fences = (
        _compute_iqr_fences(valid_metrics, [], iqr_multiplier, accuracy)
        .select("fences")
        .scalar()
    )
    resolved_fences = F.coalesce(eligible_fences, "of_language", corpus_fences).alias(
        "fences"
    )
    return group_fences.join(language_fences, "language").select(
        "group", resolved_fences
    )


def apply_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``failed_rules`` (out-of-bounds signals) and a ``kept`` flag. Groups without fences pass every signal."""
    keyed_metrics = metrics.withColumn("group", F.struct("lang", "source"))
    joined = lookup_join(
        keyed_metrics, storage.materialize(thresholds), ["group"], "key", "left"
    )

    def label_violation(signal: Signal) -> Column:
        bounds = F.col("fences")[signal.name]
        return F.when(
            ~signal.value().between(bounds["low"], bounds["high"]), signal.name
        )

    evaluated = joined.withColumn(
        "failed_rules", F.array_compact(F.array(*map(label_violation, SIGNALS)))
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    ).drop("group", "fences")


def evaluate_quality(
    docs: DataFrame, iqr_multiplier: float = 4.0, min_docs: int = 50
) -> DataFrame:
    """Return ``key``, ``lang``, ``source``, quality metrics, ``failed_rules`` and ``kept`` for each row of ``docs``.

    Texts are read once. Null and empty texts have all-zero metrics and fail. Thresholds are inclusive.
    Duplicates count once per group, so they cannot bias its quartiles. Empty input produces empty output.
    """
    metrics = storage.materialize_as_table(measure(docs))
    return apply_thresholds(metrics, fit_thresholds(metrics, iqr_multiplier, min_docs))


def drop_low_quality(
    docs: DataFrame, iqr_multiplier: float = 4.0, min_docs: int = 50
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    return drop_rejected(
        docs, evaluate_quality(docs, iqr_multiplier, min_docs).filter(~F.col("kept"))
    )
