"""Score documents with a causal self-attention model trained on the corpus itself.

The model reads subword ids. A softmax over 50,000 of them would cost a thousand times more than the
attention, so it is factored (Goodman, 2001): the network predicts a class of subwords with similar prefixes,
then the subword within that class, both conditioned on the context. Every id seen in training has its own
input and target symbol. The unseen ids of a class share one symbol and split its probability equally.

Training uses local SGD. In each round, every task starts from the same parameters and trains on its own
partition, and Spark averages the results. Together the rounds make one full epoch, with no sampling.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenlens.llm.attention import Attention, Windows
from eigenlens.llm.documents import sanitize_text
from eigenlens.llm.frequencies import SLICE_BYTES
from eigenlens.llm.unigrams import (
    PARTIAL_SCORE_SCHEMA,
    Unigrams,
    score_frequent_words,
    tokenize,
)
from eigenlens.llm.words import (
    TokenizedTexts,
    to_list_array,
    counts_to_offsets,
    map_texts,
    segment_sums,
    slice_text_batches,
)

# (cumulative fraction of documents, learning rate) for each round.
# Early rounds are short because per-task parameters diverge fastest while the model is undertrained.
TRAINING_SCHEDULE = ((1 / 64, 0.02), (1 / 16, 0.02), (1 / 4, 0.015), (1.0, 0.006))

# Each word is encoded with its leading space. Very long words are split into 64-character chunks.
_WORD_PATTERN = r" [^ ]{0,64}|[^ ]{1,64}"


@dataclass(frozen=True)
class Subwords:
    """A pretrained BPE vocabulary with an additional end-of-text id."""

    encoding: Broadcast
    sizes: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, ranks: Mapping[bytes, int]) -> "Subwords":
        sizes = np.zeros(max(ranks.values()) + 1, np.uint16)
        sizes[list(ranks.values())] = list(map(len, ranks))
        # Without a special token, tiktoken stops on an empty match at every byte. No input text encodes to this token.
        special_tokens = {"<|end|>": len(sizes)}
        encoding = tiktoken.Encoding(
            "words",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=dict(ranks),
            special_tokens=special_tokens,
        )
        return cls(docs.sparkSession.sparkContext.broadcast(encoding), sizes)

    @property
    def end(self) -> int:
        return len(self.sizes)

    def spell(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as subword ids in a single tokenizer call. The empty word maps to the end-of-text id."""
        joined = pc.binary_join(
            to_list_array(words, counts_to_offsets([len(words)])), " "
        )[0].as_py()
        ids = self.encoding.value.encode_to_numpy(
            f" {joined}", disallowed_special=()
        ).astype(np.int32)
        lengths = pc.binary_length(words).to_numpy()
        offsets = np.searchsorted(
            counts_to_offsets(self.sizes[ids]), counts_to_offsets(lengths + 1)
        )
        ids[offsets[:-1][lengths == 0]] = self.end
        return to_list_array(ids, offsets)

    def count(self, word_counts: DataFrame) -> np.ndarray:
        """Compute the corpus frequency of each subword id from ``word_counts``."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.end + 1)
            for batch in batches:
                ids = self.spell(batch["word"])
                counts += np.bincount(
                    ids.flatten(),
                    batch["count"].take(ids.value_parent_indices()),
                    len(counts),
                )
            yield _to_vector_blocks(counts)

        return _sum_vectors(
            word_counts.mapInArrow(count_partition, _VECTOR_BLOCK_SCHEMA), self.end + 1
        )


_VECTOR_BLOCK_SCHEMA = "block long, entries array<double>"
_BLOCK_ENTRIES = 32


def _to_vector_blocks(vector: np.ndarray) -> pa.RecordBatch:
    """Split a vector into its non-zero blocks. With one row per entry, Spark's row overhead would dominate the sum."""
    blocks = np.pad(vector, (0, -len(vector) % _BLOCK_ENTRIES)).reshape(
        -1, _BLOCK_ENTRIES
    )
    nonzero_indices = np.flatnonzero(blocks.any(axis=1))
    entries = to_list_array(
        blocks[nonzero_indices].ravel(),
        _BLOCK_ENTRIES * np.arange(len(nonzero_indices) + 1),
    )
    return pa.record_batch([nonzero_indices, entries], names=["block", "entries"])


def _sum_vectors(blocks: DataFrame, size: int) -> np.ndarray:
    """Sum per-task vectors with a shuffle, so the driver collects one vector regardless of the task count."""
    entries = F.array(*(F.sum(F.col("entries")[i]) for i in range(_BLOCK_ENTRIES)))
    sums = blocks.groupBy("block").agg(entries.alias("entries")).toArrow()
    total = np.zeros((-(-size // _BLOCK_ENTRIES), _BLOCK_ENTRIES))
    total[sums["block"].to_numpy()] = (
        pc.list_flatten(sums["entries"]).to_numpy().reshape(-1, _BLOCK_ENTRIES)
    )
    return total.ravel()[:size]


def _alphabetical_classes(
    ranks: Mapping[bytes, int], probs: np.ndarray, n_classes: int
) -> np.ndarray:
    """Split the sorted vocabulary into classes of roughly equal probability mass. End-of-text gets its own class."""
    classes = np.full(len(probs), n_classes - 1, np.int16)
    class_id = 0
    class_mass = 0.0
    remaining_mass = 1 - probs[-1]
    for _, token in sorted(ranks.items()):
        if (
            class_mass
            and class_mass + probs[token] / 2
            > remaining_mass / (n_classes - 1 - class_id)
            and class_id < n_classes - 2
        ):
            class_id, class_mass, remaining_mass = (
                class_id + 1,
                0.0,
                remaining_mass - class_mass,
            )
        classes[token] = class_id
        class_mass += probs[token]
    return classes


@dataclass(frozen=True)
class LanguageModel:
    """An attention network plus each subword id's symbol, class and unigram log probability within each of them."""

    subwords: Subwords
    network: Attention
    parameters: np.ndarray
    symbols: np.ndarray
    classes: np.ndarray
    within_symbol: np.ndarray
    within_class: np.ndarray

    @classmethod
    def untrained(
        cls,
        word_counts: DataFrame,
        ranks: Mapping[bytes, int],
        network: Attention,
        seed: int,
    ) -> "LanguageModel":
        """Initialize a model from subword frequencies only, resizing ``network`` to the corpus's symbol count."""
        subwords = Subwords.of(word_counts, ranks)
        subword_counts = subwords.count(word_counts)
        probs = subword_counts + 0.05
        probs /= probs.sum()
        classes = _alphabetical_classes(ranks, probs, network.n_classes)
        symbol_keys = np.column_stack(
            [classes, np.where(subword_counts > 0, np.arange(len(probs)), -1)]
        )
        unique_keys, symbols = np.unique(symbol_keys, axis=0, return_inverse=True)
        symbols = symbols.ravel().astype(np.min_scalar_type(len(unique_keys)))
        class_sizes = tuple(
            np.unique(unique_keys[:, 0], return_counts=True)[1].tolist()
        )
        network = replace(
            network,
            n_inputs=len(unique_keys),
            n_classes=len(class_sizes),
            class_sizes=class_sizes,
        )
        conditional_log_probs = (
            np.log(probs / np.bincount(groups, probs)[groups]).astype(np.float32)
            for groups in (symbols, classes)
        )
        return cls(
            subwords,
            network,
            network.initial(np.bincount(symbols, probs), seed),
            symbols,
            classes,
            *conditional_log_probs,
        )

    def _windows(
        self, tokens: TokenizedTexts
    ) -> tuple[Windows, np.ndarray, np.ndarray]:
        encoded = self.subwords.spell(tokens.vocabulary).take(tokens.ids)
        ids = encoded.flatten().to_numpy()
        offsets = encoded.offsets.to_numpy()[tokens.bounds]
        # Every text ends with the end-of-text id, so shifting by one also makes it every text's start token.
        symbols = self.symbols[ids]
        return self.network.windows(np.roll(symbols, 1), symbols, offsets), ids, offsets

    def log10_probabilities(
        self, tokens: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log10 probability and subword count, including the end-of-text token."""
        windows, ids, offsets = self._windows(tokens)
        log_probs = (
            self.network.log_probabilities(self.parameters, windows)
            + self.within_symbol[ids]
        )
        return segment_sums(log_probs, offsets) / math.log(10), np.diff(offsets).astype(
            np.int64
        )

    def trained_on(
        self, texts: DataFrame, learning_rate: float, seed: int
    ) -> "LanguageModel":
        """Run one round of local SGD and average the per-task parameters, weighted by token count."""

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            windows = (
                self._windows(tokenize(batch["text"]))[0]
                for batch in slice_text_batches(batches, SLICE_BYTES)
            )
            local_parameters, n_tokens = self.network.train(
                self.parameters, windows, learning_rate, seed
            )
            yield _to_vector_blocks(
                n_tokens * np.append(local_parameters.astype(np.float64), 1)
            )

        total = _sum_vectors(
            texts.mapInArrow(train_partition, _VECTOR_BLOCK_SCHEMA),
            len(self.parameters) + 1,
        )
        return (
            replace(self, parameters=(total[:-1] / total[-1]).astype(np.float32))
            if total[-1]
            else self
        )


def train(
    docs: DataFrame,
    unigrams: Unigrams,
    ranks: Mapping[bytes, int],
    network: Attention = Attention(),
    schedule: Sequence[tuple[float, float]] = TRAINING_SCHEDULE,
    seed: int = 1,
) -> LanguageModel:
    """Train on all of ``docs``, given their word counts in ``unigrams``. A failed task reprocesses only its rows."""
    model = LanguageModel.untrained(unigrams.counts, ranks, network, seed)
    hash_fraction = F.pmod(F.xxhash64("doc_id", F.lit(seed)), 1 << 20) / (1 << 20)
    lower = 0.0
    for upper, learning_rate in schedule:
        model = model.trained_on(
            docs.filter((hash_fraction >= lower) & (hash_fraction < upper)).select(
                sanitize_text()
            ),
            learning_rate,
            seed,
        )
        lower = upper
    return model


def score(docs: DataFrame, model: LanguageModel, unigrams: Unigrams) -> DataFrame:
    """Score each row of ``docs`` with the log10 probability of its full text under both models.

    The columns are ``doc_id``, ``n_tokens``, ``n_known``, ``score``, ``n_subwords``, ``train_tokens`` and
    ``unigram_score``. A null or empty text is scored as just the end-of-text token. Scores depend only on the
    text, so identical texts score the same. Models trained on an empty corpus assign uniform token probabilities.
    """
    frequent_words = docs.sparkSession.sparkContext.broadcast(unigrams.frequent)

    def score_batch(batch: pa.RecordBatch) -> list:
        tokens = tokenize(batch["text"])
        return [
            *score_frequent_words(tokens, frequent_words.value),
            *model.log10_probabilities(tokens),
        ]

    output_schema = f"{PARTIAL_SCORE_SCHEMA}, score double, n_subwords long"
    return unigrams.complete(
        map_texts(
            docs.select("doc_id", sanitize_text()),
            output_schema,
            score_batch,
            SLICE_BYTES,
        )
    )
