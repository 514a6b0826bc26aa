"""Small synthetic corpora for the text tests."""

import random
import re

import pyarrow as pa

from tests.tables import collect_rows

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "words",
    "n_words",
    "kept",
    "spans",
    "score",
    "ids",
    "node",
    "_salt",
    "_group",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "İK ſ \U0001f350\0 \u00a0é\r\n",
    "a" * 200_000,
    "word " * 60_000,
]


def prose(seed, n_words=120):
    """Generate random words of one to three syllables, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def create_documents_df(spark, texts, ids=None, langs=None, sources=None):
    """Create a two-partition documents DataFrame that also contains ``CONFLICTING_COLUMNS``."""
    nulls = [None] * len(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or nulls, pa.string()),
        "source": pa.array(sources or nulls, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
        **{
            name: pa.array(["extra"] * len(texts), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def create_edge_case_documents(spark, texts):
    """Return a DataFrame and its rows: ``texts``, ``EDGE_CASE_TEXTS``, a duplicate first row and a null-ID row."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), (0, texts[0]), (None, prose("no id"))]
    return (
        create_documents_df(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        ),
        rows,
    )


def match_results_to_texts(result_df, rows):
    """Pair each row's text with its result, asserting one result per row and identical results for duplicate IDs."""
    results = collect_rows(
        result_df.select("key.doc_id", "*") if "key" in result_df.columns else result_df
    )
    by_id = {row["doc_id"]: row for row in results}
    assert sorted(str(row["doc_id"]) for row in results) == sorted(
        str(doc_id) for doc_id, _ in rows
    )
    assert all(row == by_id[row["doc_id"]] for row in results)
    return [(text or "", by_id[doc_id]) for doc_id, text in rows]


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
