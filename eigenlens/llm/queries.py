"""Predefined reports that run each operator with default parameters on the text tables in a data directory."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens.llm import (
    bpe,
    credentials,
    decontamination,
    jaccard,
    language_model,
    licenses,
    personal_data,
    quality,
    toxicity,
)
from eigenlens.llm.documents import held_out
from eigenlens.llm.license_rules import RULES
from eigenlens.llm.unigrams import Unigrams
from eigenlens.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BASE_LICENSE_PHRASES = ("mit license", "apache license", "general public license")
TOXIC_FROM = 0.7


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def load_default_ranks(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> dict[bytes, int]:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, defaulting to the local path in ``TOKENIZER_DIR``."""
    ranks_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return bpe.read_ranks(spark, f"{ranks_dir}/{RANK_FILE}")


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded bytes."""
    ranks = load_default_ranks(spark)
    return bpe.encode(read(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and failed adaptive rules."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.evaluate_quality(read(spark, data_dir, "documents")).select(
        "key.doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap benchmark passages, with a summary of matched items."""
    tables = (
        read(spark, data_dir, table_name) for table_name in ("documents", "benchmark")
    )
    return decontamination.measure_contamination(*tables).select(
        "key.doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of other documents linked to it."""
    return jaccard.jaccard_join(read(spark, data_dir, "documents")).select(
        "key.doc_id", "class_id", "n_links"
    )


def _span_report_columns(kinds: Sequence[str]) -> list[Column]:
    """Build columns for the count of ``spans`` per fixed kind, a digest of those spans, and all spans as a string."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    count_columns = [
        _array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in kinds
    ]
    return [
        *count_columns,
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, detected by fixed rules and formats learned from the corpus."""
    findings = credentials.find_secrets(read(spark, data_dir, "documents"))
    return findings.select("doc_id", *_span_report_columns(credentials.FIXED_KINDS))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, detected by seed rules and patterns learned from the corpus."""
    findings = personal_data.find_personal_data(read(spark, data_dir, "documents"))
    return findings.select(
        "key.doc_id", *_span_report_columns(personal_data.SEED_KINDS)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on four fifths of the corpus."""
    docs = read(spark, data_dir, "documents")
    train_docs = docs.filter(~held_out(5))
    unigrams = Unigrams.fit(train_docs)
    model = language_model.train(train_docs, unigrams, load_default_ranks(spark))
    count_columns = ["n_tokens", "n_known", "train_tokens"]
    return language_model.score(docs, model, unigrams).select(
        "doc_id",
        held_out(5),
        *count_columns,
        F.col("unigram_score").alias("base_score"),
        "score",
        "n_subwords",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the positions of the three most common names, including suppressed matches."""
    base_rule_numbers = [
        rule_no
        for rule_no, rule in enumerate(RULES)
        if rule.pattern in BASE_LICENSE_PHRASES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule_no"].isin(base_rule_numbers)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return licenses.scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size(base_detections).alias("n_base"),
        F.array_min(base_detections["start"]).cast("long").alias("first_word"),
        F.array_max(base_detections["start"]).cast("long").alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(F.concat(base_detections["label"], "labels")).alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on two thirds of the labels."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.train(docs, read(spark, data_dir, "labels").filter(~held_out(3)))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return toxicity.score(docs, model).select("doc_id", held_out(3), "score", predicted)
