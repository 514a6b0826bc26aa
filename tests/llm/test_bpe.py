import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eigenlens.llm import bpe, queries
from tests.llm.corpus import (
    create_edge_case_documents,
    create_documents_df,
    match_results_to_texts,
)
from tests.tables import get_physical_plan

TEXT_FRAGMENTS = [
    *"aab tsd'1.,Z{é日\U0001f350\n\t\u00a0\u2003\x85\x1c\x7f",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


def _build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _build_ranks(tokens):
    return {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks):
    rng = random.Random(0)
    lengths = (bpe.MAX_FOLDED_BYTES, bpe.MAX_FOLDED_BYTES + 1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(400)
    ] + ["s" * n for n in lengths]
    docs, rows = create_edge_case_documents(spark, texts)
    encoded = bpe.encode(docs, ranks, block_bytes=8000, max_frequent_bytes=400)
    assert "Exchange" not in get_physical_plan(encoded)
    reference_encoder = _build_tiktoken_encoding(ranks)
    for text, row in match_results_to_texts(
        encoded.withColumn("decoded", bpe.decode(F.col("ids"), ranks)), rows
    ):
        assert (
            row["ids"]
            == reference_encoder.encode_ordinary(text)
            == np.frombuffer(row["packed_ids"], "<u4").tolist()
        )
        assert row["decoded"] == text.encode()


def test_encode_handles_arbitrary_rank_order_and_unreachable_tokens(spark, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    ranks = _build_ranks([b"aba", b"bab", b"ab", b"aa", b"abab", b"bbb", b"  "])
    texts = [
        format(number, "b")[1:].translate({48: "a", 49: "b"})
        for number in range(2, 256)
    ]
    texts += ["a  ", "b   a"]
    reference_encoder = _build_tiktoken_encoding(ranks)
    for text, row in match_results_to_texts(
        bpe.encode(create_documents_df(spark, texts), ranks), list(enumerate(texts))
    ):
        assert row["ids"] == reference_encoder.encode_ordinary(text)
    assert not bpe.encode(create_documents_df(spark, []), ranks).collect()


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
    st.text("abc", min_size=1, max_size=40),
)
def test_merge_with_heap_matches_tiktoken(tokens, word):
    ranks = _build_ranks(map(str.encode, tokens))
    assert bpe.merge_with_heap(word.encode(), ranks) == _build_tiktoken_encoding(
        ranks
    ).encode_ordinary(word)


def test_decode_preserves_invalid_utf8_and_rejects_unknown_ids(spark):
    def decode_ids(ids):
        return (
            spark.range(1)
            .select(bpe.decode(F.lit(ids).cast("array<int>"), _build_ranks([])))
            .first()[0]
        )

    assert (decode_ids([0xE2, 0x82]), decode_ids(None)) == (b"\xe2\x82", None)
    with pytest.raises(PySparkException, match="belongs to no token"):
        decode_ids([256])


def test_token_digests_on_stored_documents(spark, data_dir, stored_rows, ranks):
    reference_encoder = _build_tiktoken_encoding(ranks)
    for text, row in match_results_to_texts(
        queries.token_digests(spark, data_dir), stored_rows
    ):
        ids = np.array(reference_encoder.encode_ordinary(text), "<u4")
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (ids.tobytes(), text.encode())
        ]
        assert list(row.values())[1:] == [len(ids), *digests]
