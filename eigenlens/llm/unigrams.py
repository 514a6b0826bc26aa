"""A smoothed unigram model built from exact corpus word counts, used as the baseline for other models.

A token is either a whitespace-delimited word with ASCII letters lowercased, or the end-of-text marker.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.llm.frequencies import count_words, most_frequent
from eigenlens.llm.words import (
    SPACES,
    TokenizedTexts,
    to_list_array,
    segment_sums,
    split_words,
)

END_TOKEN = ""
MAX_FREQUENT_BYTES = 8 << 20

PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_known long, evidence double, rare_words array<string>"
)


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words and append ``END_TOKEN``, which is the last entry of the vocabulary."""
    words = split_words(texts, SPACES)
    ids = np.insert(words.ids, words.bounds[1:], len(words.vocabulary))
    return TokenizedTexts(
        pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])]),
        ids,
        words.bounds + np.arange(len(texts) + 1),
    )


def score_frequent_words(
    tokens: TokenizedTexts, frequent_words: pa.RecordBatch
) -> list:
    """Return the ``PARTIAL_SCORE_SCHEMA`` columns: each text's score from ``frequent_words``, and its other words."""
    # index_in hashes its second argument on every call. For a large corpus, the slice's vocabulary is the smaller side.
    index = pc.index_in(frequent_words["word"], tokens.vocabulary)
    counts = np.zeros(len(tokens.vocabulary))
    counts[index.drop_null().to_numpy()] = (
        frequent_words["count"].filter(index.is_valid()).to_numpy()
    )
    log_counts = np.log10(2 * counts + 1).take(tokens.ids)
    rare_positions = np.flatnonzero(log_counts == 0)
    rare_offsets = np.searchsorted(rare_positions, tokens.bounds)
    rare_words = to_list_array(
        tokens.vocabulary.take(tokens.ids[rare_positions]), rare_offsets
    )
    return [
        tokens.counts,
        tokens.counts - np.diff(rare_offsets),
        segment_sums(log_counts, tokens.bounds),
        rare_words,
    ]


@dataclass(frozen=True)
class Unigrams:
    """A unigram model in which a token has probability ``(count + 0.5) / (n_tokens + 0.5 * (n_distinct + 1))``.

    The count table grows with the corpus and stays distributed. The most frequent words would be hot
    join keys, so they are looked up map-side to avoid skew; all other words are joined.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    frequent: pa.RecordBatch

    @classmethod
    def fit(
        cls, docs: DataFrame, max_frequent_bytes: int = MAX_FREQUENT_BYTES
    ) -> "Unigrams":
        counts = storage.materialize_as_table(count_words(docs, tokenize))
        table = most_frequent(counts, max_frequent_bytes).toArrow()
        frequent_words = pa.record_batch(
            {name: table[name].combine_chunks() for name in ("word", "count")}
        )
        return cls(
            counts,
            *counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first(),
            frequent_words
        )

    def complete(self, partial_scores: DataFrame) -> DataFrame:
        """Finalize ``PARTIAL_SCORE_SCHEMA`` rows with the total ``n_known``, ``train_tokens`` and ``unigram_score``."""
        indexed_scores = storage.materialize_as_table(
            partial_scores.withColumn("row_no", F.monotonically_increasing_id())
        )
        rare_counts = indexed_scores.select(
            "row_no", F.explode("rare_words").alias("word")
        ).join(self.counts, "word")
        rare_scores = rare_counts.groupBy("row_no").agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(2 * F.col("count") + 1)).alias("rare_evidence"),
        )
        oov_log_prob = math.log10(0.5 / (self.n_tokens + 0.5 * (self.n_distinct + 1)))
        totals = {
            "n_known": F.col("n_known") + F.coalesce("rare_known", F.lit(0)),
            "train_tokens": F.lit(self.n_tokens).cast("long"),
            "unigram_score": F.col("n_tokens") * oov_log_prob
            + F.col("evidence")
            + F.coalesce("rare_evidence", F.lit(0.0)),
        }
        final_scores = (
            indexed_scores.drop("rare_words")
            .join(rare_scores, "row_no", "left")
            .withColumns(totals)
        )
        return final_scores.drop("row_no", "evidence", "rare_known", "rare_evidence")
