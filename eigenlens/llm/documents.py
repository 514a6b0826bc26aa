"""Document table conventions shared by all text operators.

An operator reads ``doc_id`` and ``text`` and returns one output row per input row.

* Null text is treated as empty. Invalid UTF-8 bytes are treated as U+FFFD.
* Ids may be null or duplicated. Rows are keyed by id and text together, and identical rows get identical results.
* Other columns are never read, so their names cannot collide. Filters pass them through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.operators.skew import lookup_join

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def sanitize_text(column_name: str = "text") -> Column:
    return F.coalesce(
        F.make_valid_utf8(F.col(column_name).cast("string")), F.lit("")
    ).alias("text")


def row_key() -> Column:
    """Build a join key from the id and text hash. The key is never null and matches even when the id is null."""
    return F.struct("doc_id", F.xxhash64(sanitize_text()).alias("text_hash")).alias(
        "key"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), sanitize_text())


def held_out(n_folds: int) -> Column:
    """Flag one in ``n_folds`` documents as held out from training, by id checksum. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and left join it to ``findings``.

    ``findings`` must have a ``key`` column. It is broadcast if its measured size allows; otherwise the join is salted.
    """
    keyed_docs = docs.select(F.struct("*").alias("row"), row_key())
    deduplicated = storage.materialize(findings.dropDuplicates(["key"]))
    return lookup_join(keyed_docs, deduplicated, ["key"], "key", "left")


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``rejected`` (an anti join)."""
    flagged = join_findings(docs, rejected.select("key", F.lit(True).alias("rejected")))
    return flagged.filter(F.col("rejected").isNull()).select("row.*")
