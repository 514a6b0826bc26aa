"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output
of the previous stage. All but the last return the five columns of ``documents`` and drop any others. Null
text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.llm import bpe, decontamination, jaccard, personal_data, quality
from eigenlens.llm.documents import DOCUMENT_COLUMNS
from eigenlens.llm.queries import load_default_ranks, read


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return quality.drop_low_quality(docs.select(*DOCUMENT_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the ``benchmark`` table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII (addresses, numbers and other identifiers) with placeholders. No documents are dropped."""
    return personal_data.redact(docs.select(*DOCUMENT_COLUMNS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, the token count, and a SHA-256 of the decoded text for round-trip checks."""
    ranks = load_default_ranks(spark)
    decoded_hash = F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256")
    return bpe.encode(docs, ranks).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), decoded_hash
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in shared storage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = storage.materialize_as_table(stage(spark, docs, sf_dir))
    return docs
