"""Score toxicity with gradient-boosted trees over a small set of dense text features.

The features are term densities for three lexicons, the proximity of their terms to second-person pronouns,
and the rates of uppercase letters, punctuation and obfuscated spelling. One lexicon is a fixed list of insults.
The other two, of words and stems, are learned from the labels, so the model adapts to any language or jargon.

A learned lexicon overfits its training texts. To avoid target leakage, training features are computed
from out-of-fold lexicons, so the trees learn how reliable a lexicon is on unseen text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.llm.boosting import Classifier
from eigenlens.llm.documents import sanitize_text
from eigenlens.llm.words import (
    SPACES_AND_PUNCTUATION,
    TokenizedTexts,
    from_binary_array,
    map_texts,
    segment_sums,
    split_words,
    slice_text_batches,
)
from eigenlens.operators.batches import to_arrays

MAX_TRAINING_ROWS = 200_000
MAX_TERMS = 20_000
N_FOLDS = 5
N_FEATURES = 21

# Common insults and second-person pronouns in English, German, French and Spanish.
INSULTS = """
arse ass asshole bastard bitch bullshit clown coward crap creep cretin cunt dick disgusting dumb dumbass filth fool
freak fuck fucker fucking garbage hate idiot idiotic idiots imbecile jerk liar loser losers moron morons pathetic
pig prick scum scumbag shit slut stupid trash twat ugly useless vermin wanker whore worthless
abschaum arschloch depp dreckskerl dumm dummkopf scheisse scheiße trottel vollidiot
abruti connard connasse crétin débile imbécile merde ordure salaud salope
basura cabrón estúpido gilipollas idiota imbécil mierda pendejo puta
""".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tu toi vous votre tú usted eres".split()

_MASK_CHARACTERS = "@$*!"
_LOOKALIKES = {
    "@": "a",
    "4": "a",
    "3": "e",
    "1": "i",
    "!": "i",
    "0": "o",
    "$": "s",
    "5": "s",
    "7": "t",
}
_SEPARATORS = SPACES_AND_PUNCTUATION.translate(None, _MASK_CHARACTERS.encode())
_OBFUSCATED_PATTERN = r"\pL[0-9@$*!]+\pL|^[$@1]\pL{3}"
_ELONGATED_PATTERN = "|".join(letter * 3 for letter in "abcdefghijklmnopqrstuvwxyz")
_STEM_LENGTH = 5
_MAX_TERM_BYTES = 64
_PROXIMITY_WINDOW = 5
_STRONG_WEIGHT = 2.0
_SLICE_BYTES = 2 << 20
_LABEL_FOLD_COLUMNS = [
    f"{label}_{fold}" for fold in range(N_FOLDS) for label in ("clean", "toxic")
]


def _extract_terms(words: TokenizedTexts) -> tuple[pa.Array, pa.Array]:
    """Return each vocabulary word, lowercased and trimmed of mask characters, and its hyphen-suffixed stem."""
    normalized = pc.utf8_lower(pc.ascii_trim(words.vocabulary, _MASK_CHARACTERS))
    return normalized, pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH), "", "-"
    )


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


def _detect_obfuscated_insults(
    vocabulary: pa.Array, is_candidate: np.ndarray
) -> np.ndarray:
    """Flag candidate words that match an insult after replacing lookalike characters and collapsing repeats."""

    def normalize(word: str) -> str:
        letters = word.strip("!*").translate(str.maketrans(_LOOKALIKES))
        return "".join(
            letter
            for letter, next_letter in zip(letters, letters[1:] + " ")
            if letter != next_letter
        )

    normalized_insults = set(map(normalize, INSULTS))
    is_insult = np.zeros(len(is_candidate), bool)
    is_insult[is_candidate] = [
        normalize(word) in normalized_insults
        for word in vocabulary.filter(is_candidate).to_pylist()
    ]
    return is_insult


def _count_nearby(
    words: TokenizedTexts, anchors: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """For each text, count the ``positions`` within ``_PROXIMITY_WINDOW`` words of an anchor in the same text."""
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    starts = np.maximum(positions - _PROXIMITY_WINDOW, words.bounds[text_indices])
    ends = np.minimum(positions + _PROXIMITY_WINDOW + 1, words.bounds[text_indices + 1])
    return np.bincount(
        text_indices,
        np.searchsorted(anchors, ends) > np.searchsorted(anchors, starts),
        len(words.counts),
    )


def extract_features(
    texts: pa.Array, terms: pa.Array, weights: np.ndarray
) -> np.ndarray:
    """Compute ``N_FEATURES`` features per text from the learned ``terms`` and their ``weights``."""
    words = split_words(texts, _SEPARATORS)
    normalized, stems = _extract_terms(words)
    n_words = np.maximum(words.counts, 1)

    def find_positions(mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(mask.take(words.ids))

    def count(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(find_positions(mask), words.bounds))

    is_insult, is_second_person = (
        _to_numpy_mask(pc.is_in(normalized, pa.array(lexicon)))
        for lexicon in (INSULTS, SECOND_PERSON)
    )
    features = [np.log(n_words), count(is_insult), count(is_insult) / n_words]
    is_offensive = is_insult
    for forms in (normalized, stems):
        vocab_weights = np.append(weights, 0)[
            pc.index_in(forms, terms).fill_null(-1).to_numpy()
        ]
        is_strong = vocab_weights >= _STRONG_WEIGHT
        weight_sums = segment_sums(vocab_weights.take(words.ids), words.bounds)
        features += [
            weight_sums / n_words,
            weight_sums / np.sqrt(n_words),
            count(is_strong),
            count(is_strong) / n_words,
        ]
        is_offensive = is_offensive | is_strong
    n_targeted = _count_nearby(
        words, find_positions(is_second_person), find_positions(is_offensive)
    )
    features += [
        count(is_second_person) / n_words,
        n_targeted / n_words,
        n_targeted / np.maximum(count(is_offensive), 1),
    ]

    is_obfuscated, is_elongated = (
        _to_numpy_mask(pc.match_substring_regex(words.vocabulary, pattern))
        for pattern in (_OBFUSCATED_PATTERN, _ELONGATED_PATTERN)
    )
    is_obfuscated_insult = _detect_obfuscated_insults(
        words.vocabulary, is_obfuscated | is_elongated
    )
    features += [
        count(mask) / n_words
        for mask in (is_obfuscated, is_elongated, is_obfuscated_insult)
    ]

    content, offsets = from_binary_array(texts)
    for min_byte, max_byte in (b"AZ", b"!!", b"??", b"#&"):
        positions = np.flatnonzero((content >= min_byte) & (content <= max_byte))
        features.append(
            np.diff(np.searchsorted(positions, offsets))
            / np.maximum(np.diff(offsets), 1)
        )
    return np.column_stack(features).astype(np.float32)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled documents and return distinct ``text``, ``toxic`` and ``fold`` rows."""
    valid_labels = (
        labels.select("doc_id", (F.col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .distinct()
    )
    # Prefilter to about twice the sample size, so the sort stays small regardless of the number of labels.
    hash_bucket = F.pmod(F.xxhash64("doc_id"), max(1, valid_labels.count()))
    sample = (
        valid_labels.filter(hash_bucket < 2 * max_rows)
        .orderBy(hash_bucket, "doc_id", "toxic")
        .limit(max_rows)
    )
    labelled = (
        docs.select("doc_id", sanitize_text())
        .join(F.broadcast(sample), "doc_id")
        .select("text", "toxic")
    )
    return storage.materialize_as_table(
        labelled.distinct().withColumn("fold", F.pmod(F.xxhash64("text"), N_FOLDS))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per term and ``cell`` (fold and label). Null terms hold the text counts."""
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words, cells = split_words(batch["text"], _SEPARATORS), batch["cell"].to_numpy()
        for encoded in (forms.dictionary_encode() for forms in _extract_terms(words)):
            pairs = pc.unique(
                encoded.indices.to_numpy().astype(np.int64)[words.ids] * len(cells)
                + words.owners
            )
            term_ids, text_indices = np.divmod(pairs.to_numpy(), len(cells))
            counts = np.bincount(
                term_ids * 2 * N_FOLDS + cells[text_indices],
                minlength=len(encoded.dictionary) * 2 * N_FOLDS,
            )
            yield pa.record_batch(
                [encoded.dictionary, *counts.reshape(-1, 2 * N_FOLDS).T],
                names=["term", *_LABEL_FOLD_COLUMNS],
            )
        n_texts = np.bincount(cells, minlength=2 * N_FOLDS)
        yield pa.record_batch(
            [pa.nulls(1, pa.string()), *n_texts[:, None]],
            names=["term", *_LABEL_FOLD_COLUMNS],
        )


def _learn_lexicons(texts: DataFrame, max_terms: int) -> tuple[pa.Array, np.ndarray]:
    """Return terms that indicate toxicity and their weights: one row per held-out fold, then one fitted on all folds.

    A weight is the smoothed log ratio of a term's relative frequency in toxic and clean texts, or 0 if not significant.
    """
    cells = texts.select(
        "text", (2 * F.col("fold") + F.col("toxic").cast("int")).alias("cell")
    )
    partial_counts = cells.mapInArrow(
        _count_terms,
        ", ".join(["term string", *(f"{cell} long" for cell in _LABEL_FOLD_COLUMNS)]),
    )
    counts = storage.materialize_as_table(
        partial_counts.groupBy("term").agg(
            *(F.sum(cell).alias(cell) for cell in _LABEL_FOLD_COLUMNS)
        )
    )
    text_counts = counts.filter(F.col("term").isNull()).first() or dict.fromkeys(
        _LABEL_FOLD_COLUMNS, 0
    )

    def compute_weight(held_out_fold: int | None) -> Column:
        toxic_columns, clean_columns = (
            [f"{label}_{fold}" for fold in range(N_FOLDS) if fold != held_out_fold]
            for label in ("toxic", "clean")
        )
        toxic_freq, clean_freq = (
            sum(map(F.col, names)) for names in (toxic_columns, clean_columns)
        )
        n_toxic, n_clean = (
            1 + sum(text_counts[name] for name in names)
            for names in (toxic_columns, clean_columns)
        )
        prior = n_toxic / (n_toxic + n_clean)
        z_score = (toxic_freq - prior * (toxic_freq + clean_freq)) / F.sqrt(
            prior * (1 - prior) * (toxic_freq + clean_freq + 2)
        )
        log_ratio = F.log(
            (toxic_freq + 2 * prior)
            / (clean_freq + 2 * (1 - prior))
            * (n_clean / n_toxic)
        )
        return F.when(z_score >= 4, log_ratio).otherwise(0.0)

    weighted_terms = counts.select(
        "term", F.array(*map(compute_weight, [*range(N_FOLDS), None])).alias("weights")
    )
    significant_terms = weighted_terms.filter(
        (F.array_max("weights") > 0) & (F.octet_length("term") <= _MAX_TERM_BYTES)
    )
    top_terms = (
        significant_terms.orderBy(F.array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    weights = (
        top_terms["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FOLDS + 1)
        .T
    )
    return top_terms["term"].combine_chunks(), weights


@dataclass(frozen=True)
class ToxicityModel:
    terms: pa.Array
    weights: np.ndarray
    classifier: Classifier


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1) columns.

    Training uses a hash-based sample of at most ``max_rows`` labels, which bounds both the broadcast size
    and the feature rows collected to fit the trees. Null labels are ignored, and texts are deduplicated
    per label. If there are no toxic examples, the model scores every text as 0.
    """
    texts = _sample_training_texts(docs, labels, max_rows)
    terms, weights = _learn_lexicons(texts, max_terms)

    def extract_out_of_fold_features(batch: pa.RecordBatch) -> list[pa.Array]:
        folds = batch["fold"].to_numpy()
        features = np.empty((batch.num_rows, N_FEATURES), np.float32)
        for fold in np.unique(folds):
            features[folds == fold] = extract_features(
                batch["text"].filter(folds == fold), terms, weights[fold]
            )
        return [to_arrays(features)]

    table = map_texts(
        texts, "features array<float>", extract_out_of_fold_features, _SLICE_BYTES
    ).toArrow()
    feature_matrix = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    targets = table["toxic"].to_numpy().astype(float)
    folds = table["fold"].to_numpy()
    order = np.lexsort([targets, folds, *feature_matrix.T])
    return ToxicityModel(
        terms,
        weights[-1],
        Classifier.fit(feature_matrix[order], targets[order], folds[order], N_FOLDS),
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the whole text is toxic, for each row of ``docs``.

    Scores depend only on the text, so duplicates score the same. Null and empty texts are scored as having no words.
    """

    def score_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            model.classifier.probabilities(
                extract_features(batch["text"], model.terms, model.weights)
            )
        ]

    return map_texts(
        docs.select("doc_id", sanitize_text()),
        "score double",
        score_batch,
        _SLICE_BYTES,
    )
