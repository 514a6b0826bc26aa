"""Byte-level byte-pair encoding (BPE) and decoding using a rank file.

Higher-order column functions apply the ranked merges as a fold over the bytes of each distinct word, using a
literal rank map. Frequent words are encoded once and broadcast. All others are encoded once per block of
documents, in the task that reads the block, so document text and token ids are never shuffled.

Decoding looks up each id's bytes in a literal array and concatenates them.
"""

import base64
import heapq
from array import array
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.llm.documents import sanitize_text
from eigenlens.llm.expressions import compact_literal, let, literal
from eigenlens.llm.frequencies import count_words, most_frequent
from eigenlens.llm.words import (
    TokenizedTexts,
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    from_binary_array,
    string_hashes,
    slice_text_batches,
)

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_RANK_FILE_BYTES = 16 << 20
MAX_FREQUENT_BYTES = 16 << 20
BLOCK_BYTES = 1 << 20
# The fold is quadratic in word length. Longer words use a heap-based merge, which produces the same ids.
MAX_FOLDED_BYTES = 128

_RANK_SHIFT = 1 << 30
_FREQUENT_WORDS_PER_TASK = 50_000
_IDS = pa.list_(pa.int32())
_LOOKUP_COLUMNS = ["hash", "chunk", "ids"]


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64-encoded token and its rank, which is also its id."""
    lines = storage.read_bytes(spark, path, MAX_RANK_FILE_BYTES).splitlines()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: some single bytes have no rank")
    return ranks


def merge_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word of any length as token ids in ``O(n log n)`` time."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    next_pos = array("i", range(1, size + 2))
    prev_pos = array("i", range(-1, size))
    heap: list[int] = []

    def pair_rank(start: int) -> int | None:
        return (
            ranks.get(word[start : next_pos[next_pos[start]]])
            if 0 <= start and next_pos[start] < size
            else None
        )

    def push_pair(start: int) -> None:
        if (rank := pair_rank(start)) is not None:
            heapq.heappush(heap, rank * size + start)

    for start in range(size):
        push_pair(start)
    while heap:
        rank, start = divmod(heapq.heappop(heap), size)
        if pair_rank(start) == rank:
            right_start = next_pos[start]
            next_pos[start], next_pos[right_start] = next_pos[right_start], size + 1
            prev_pos[next_pos[start]] = start
            push_pair(start)
            push_pair(prev_pos[start])
    return [
        ranks[word[start : next_pos[start]]]
        for start in range(size)
        if next_pos[start] <= size
    ]


def _build_rank_map(ranks: Mapping[bytes, int]) -> Column:
    """Build a literal that maps each mergeable token pair to its rank minus ``_RANK_SHIFT``.

    Spark map lookups are linear scans, so the entries are bucketed into small maps: the pair
    ``(left, right)`` is stored in bucket ``left XOR right`` under the key ``left``.
    """
    entries = array("i")
    for token, rank in ranks.items():
        for split_pos in range(1, len(token)):
            left = ranks.get(token[:split_pos])
            right = ranks.get(token[split_pos:])
            if left is not None and right is not None:
                entries.extend((left ^ right, left, rank - _RANK_SHIFT))
    rows = np.asarray(entries).reshape(-1, 3)
    buckets, left_ids, shifted_ranks = rows[rows[:, 0].argsort(kind="stable")].T
    offsets = np.searchsorted(
        buckets, np.arange((1 << max(ranks.values()).bit_length()) + 1)
    )
    return compact_literal(
        pa.MapArray.from_arrays(offsets, pa.array(left_ids), pa.array(shifted_ranks))
    )


def _fold_merges(byte_ids: Column, rank_map: Column) -> Column:
    """Encode one word with a fold that merges the lowest-ranked, leftmost token pair at each step.

    The accumulator is a single array in which each token id is followed by the rank of merging it with the
    next token, or null if they cannot merge. Ranks are shifted below zero, so the minimum is the next merge.
    """

    def pair_rank(left: Column, right: Column) -> Column:
        return rank_map[left.bitwiseXOR(right)][left]

    def merge_best_pair(state: Column, best_rank: Column) -> Column:
        merged_id = best_rank + _RANK_SHIFT

        def merge_at(pos: Column) -> Column:
            middle = F.array(
                pair_rank(state[pos - 3], merged_id),
                merged_id,
                pair_rank(merged_id, F.get(state, pos + 3)),
            )
            before = F.slice(state, 1, pos - 2)
            after = F.slice(state, pos + 4, 2 * MAX_FOLDED_BYTES)
            return F.flatten(F.array(before, middle, after))

        # Avoid array_position: inside a lambda it exits by throwing an exception, which costs more than the merge.
        positions = F.transform(
            state,
            lambda entry, i: F.call_function("if", entry == best_rank, i, F.lit(None)),
        )
        return F.when(best_rank < 0, let(F.array_min(positions), merge_at)).otherwise(
            state
        )

    id_rank_pairs = F.transform(
        byte_ids,
        lambda token_id, i: F.array(
            token_id, pair_rank(token_id, F.get(byte_ids, i + 1))
        ),
    )
    return F.aggregate(
        byte_ids,
        F.flatten(
            F.array(literal([None, None], "array<int>"), F.flatten(id_rank_pairs))
        ),
        lambda state, _: let(
            F.array_min(state), lambda best_rank: merge_best_pair(state, best_rank)
        ),
        lambda state: F.filter(state, lambda entry: entry >= 0),
    )


def _split_into_chunks(texts: pa.Array) -> TokenizedTexts:
    """Split texts at safe word boundaries: a space next to a printable character, or a period or comma after a letter.

    Most chunks are a single word, and only the distinct, infrequent ones need to be split further by the regex.
    """
    content, text_offsets = from_binary_array(texts)
    is_printable = content.view(np.int8) > 0x20
    boundaries = np.zeros(len(content) + 1, bool)
    boundaries[1:-2] = (content[1:-1] == 0x20) & (is_printable[:-2] | is_printable[2:])
    boundaries[1:-1] |= ((content[:-1] | 0x20) - ord("a") < 26) & (
        (content[1:] == ord(".")) | (content[1:] == ord(","))
    )
    boundaries[text_offsets - 1] = (
        False  # The byte after a text's last byte belongs to the next text.
    )
    boundaries[text_offsets] = True
    boundaries = np.flatnonzero(boundaries)
    dict_encoded = (
        to_binary_array(content, boundaries).view(pa.string()).dictionary_encode()
    )
    return TokenizedTexts(
        dict_encoded.dictionary,
        dict_encoded.indices.to_numpy(),
        np.searchsorted(boundaries, text_offsets),
    )


def _build_lookup(encoded_batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    """Build a lookup table of chunks and their token ids, sorted by hash. It always includes the empty chunk."""
    chunks = pa.chunked_array(
        [pa.array([""]), *(batch[0] for batch in encoded_batches)]
    )
    ids = pa.chunked_array(
        [pa.array([[]], _IDS), *(batch[1].cast(_IDS) for batch in encoded_batches)]
    )
    hashes = np.concatenate([string_hashes(strings) for strings in chunks.chunks])
    order = np.argsort(hashes)
    return pa.record_batch(
        [hashes[order], *(column.take(order).chunk(0) for column in (chunks, ids))],
        _LOOKUP_COLUMNS,
    )


def _lookup_chunks(
    chunks: pa.Array, lookup: pa.RecordBatch
) -> tuple[np.ndarray, pa.ListArray]:
    """Return a mask of the ``chunks`` found in the lookup table, and their token ids."""
    rows = np.searchsorted(lookup["hash"].to_numpy()[:-1], string_hashes(chunks))
    found = pc.equal(lookup["chunk"].take(rows), chunks).to_numpy(zero_copy_only=False)
    return found, lookup["ids"].take(rows[found])


def _sorted_positions(groups: np.ndarray) -> np.ndarray:
    positions = np.empty(len(groups), np.int32)
    positions[np.argsort(groups, kind="stable")] = np.arange(len(groups))
    return positions


def _index_words(
    texts: pa.Array, pattern: str, ranks: Mapping[bytes, int], lookup: pa.RecordBatch
) -> tuple[pa.ListArray, np.ndarray, pa.ListArray, pa.StringArray]:
    """Return the word indexes per chunk, chunk offsets per text, precomputed token ids and unencoded words.

    The indexes refer to the last two results concatenated: first the id lists that are known without the fold,
    then the distinct words that still need it.
    """
    chunks = _split_into_chunks(texts)
    is_frequent, chunk_tokens = _lookup_chunks(chunks.vocabulary, lookup)
    rare_chunks = chunks.vocabulary.filter(~is_frequent).to_numpy(zero_copy_only=False)
    chunk_words = pa.array(
        map(regex.compile(pattern).findall, rare_chunks), pa.list_(pa.string())
    )
    dict_encoded = chunk_words.flatten().dictionary_encode()
    in_lookup, word_tokens = _lookup_chunks(dict_encoded.dictionary, lookup)
    words = dict_encoded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
    use_heap = (
        np.array(
            [word in ranks or len(word) > MAX_FOLDED_BYTES for word in words], bool
        )
        & ~in_lookup
    )
    heap_tokens = pa.array(
        [merge_with_heap(word, ranks) for word in words[use_heap]], _IDS
    )

    unit_offsets = np.arange(len(chunk_tokens) + 1, dtype=np.int32)
    word_indexes = len(chunk_tokens) + _sorted_positions(
        np.select([in_lookup, use_heap], [0, 1], 2)
    )
    index_lists = [
        to_list_array(unit_offsets[:-1], unit_offsets),
        to_list_array(
            word_indexes[dict_encoded.indices.to_numpy()],
            chunk_words.offsets.to_numpy(),
        ),
    ]
    indexes = pa.concat_arrays(index_lists).take(
        _sorted_positions(~is_frequent).take(chunks.ids)
    )
    known_ids = pa.concat_arrays([chunk_tokens, word_tokens, heap_tokens])
    return (
        indexes,
        chunks.bounds,
        known_ids,
        dict_encoded.dictionary.filter(~in_lookup & ~use_heap),
    )


def _split_block(
    batch: pa.RecordBatch,
    pattern: str,
    ranks: Mapping[bytes, int],
    lookup: pa.RecordBatch,
) -> list:
    """Split a block into ``docs``, ``known`` runs of ids, their ``packed`` bytes and the unencoded ``words``.

    A document's ``layout`` represents its text as indexes into the concatenation of the runs and the words.
    """
    indexes_by_chunk, chunk_offsets, known_ids, pending_words = _index_words(
        batch["text"], pattern, ranks, lookup
    )
    indexes = indexes_by_chunk.flatten().to_numpy()
    doc_offsets = indexes_by_chunk.offsets.to_numpy()[chunk_offsets]
    is_pending = indexes >= len(known_ids)
    boundaries = np.unique(
        np.concatenate(
            [doc_offsets, np.flatnonzero(is_pending), np.flatnonzero(is_pending) + 1]
        )
    )
    id_lists = known_ids.take(pa.array(indexes, mask=is_pending))
    ids = id_lists.values.to_numpy()
    run_offsets = id_lists.offsets.to_numpy()[boundaries]
    starts = boundaries[:-1]
    runs = to_list_array(ids, run_offsets)
    packed = to_binary_array(ids.astype("<u4"), run_offsets)
    layout = np.where(
        is_pending[starts],
        len(runs) + indexes[starts] - len(known_ids),
        np.arange(len(runs), dtype=np.int32),
    )
    layouts = to_list_array(layout, np.searchsorted(boundaries, doc_offsets))

    content, word_offsets = from_binary_array(pending_words)
    words = to_list_array(
        np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)[content],
        word_offsets,
    )
    docs = pa.StructArray.from_arrays([batch["doc_id"], layouts], ["doc_id", "layout"])
    return [
        to_list_array(values, counts_to_offsets([len(values)]))
        for values in (docs, runs, packed, words)
    ]


def _encode_block_docs(ranks: Mapping[bytes, int]) -> Column:
    """Build an expression that encodes each document in a block as ``doc_id``, id ``runs`` and ``packed`` bytes."""

    def assemble_docs(all_runs: Column, all_packed: Column) -> Column:
        def assemble_doc(doc: Column) -> Column:
            runs = F.transform(doc["layout"], lambda index: all_runs[index]).alias(
                "runs"
            )
            packed = F.transform(doc["layout"], lambda index: all_packed[index]).alias(
                "packed"
            )
            return F.struct(doc["doc_id"].alias("doc_id"), runs, packed)

        return F.transform("docs", assemble_doc)

    def combine_with_known(merged_words: Column) -> Column:
        little_endian = {rank: rank.to_bytes(4, "little") for rank in ranks.values()}
        packed = F.concat(
            "packed",
            F.transform(
                merged_words, lambda ids: _concat_token_bytes(ids, little_endian)
            ),
        )
        return let(
            F.concat("known", merged_words),
            lambda runs: let(
                packed, lambda packed_runs: assemble_docs(runs, packed_runs)
            ),
        )

    merged = let(
        _build_rank_map(ranks),
        lambda rank_map: F.transform(
            "words", lambda word: _fold_merges(word, rank_map)
        ),
    )
    return let(merged, combine_with_known)


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
    max_frequent_bytes: int = MAX_FREQUENT_BYTES,
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``ids`` and ``packed_ids`` (little-endian 32-bit integers).

    Each match of ``pattern`` is encoded independently, without special tokens. The pattern must have no capture
    groups and, like the standard ones, start words at spaces and end them at periods and commas. Rank ties
    merge leftmost first. Null and empty texts produce no ids. Every input row, including duplicates, produces
    one output row. ``block_bytes`` and ``max_frequent_bytes`` only affect performance.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_ranks = sc.broadcast(dict(ranks))
    encoded_docs = _encode_block_docs(ranks)

    def encode_with_lookup(
        texts: DataFrame, encoded_batches: Sequence[pa.RecordBatch]
    ) -> DataFrame:
        broadcast_batches = sc.broadcast(encoded_batches)
        id_type = texts.schema["doc_id"].dataType.simpleString()

        def split_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup = _build_lookup(broadcast_batches.value)
            for batch in slice_text_batches(batches, block_bytes):
                columns = _split_block(batch, pattern, broadcast_ranks.value, lookup)
                yield pa.record_batch(
                    columns, names=["docs", "known", "packed", "words"]
                )

        array_fields = (
            "known array<array<int>>, packed array<binary>, words array<array<int>>"
        )
        blocks = texts.mapInArrow(
            split_partition,
            f"docs array<struct<doc_id: {id_type}, layout: array<int>>>, {array_fields}",
        )
        doc_runs = blocks.select(F.inline(encoded_docs))
        return doc_runs.select(
            "doc_id",
            F.flatten("runs").alias("ids"),
            _concat_binary(F.col("packed")).alias("packed_ids"),
        )

    repeated_words = storage.materialize_as_table(
        count_words(docs, _split_into_chunks).filter(F.col("count") > 1)
    )
    frequent_words = most_frequent(repeated_words, max_frequent_bytes).selectExpr(
        "word AS doc_id", "word AS text"
    )
    n_partitions = min(
        sc.defaultParallelism, frequent_words.count() // _FREQUENT_WORDS_PER_TASK + 1
    )
    encoded_words = encode_with_lookup(
        frequent_words.repartition(n_partitions, "text"), []
    ).toArrow()
    return encode_with_lookup(
        docs.select("doc_id", sanitize_text()), encoded_words.to_batches()
    )


def _concat_binary(values: Column) -> Column:
    """Concatenate an array of binary values. Only strings can be joined in linear time; the casts are lossless."""
    return F.array_join(values.cast("array<string>"), "").cast("binary")


def _concat_token_bytes(ids: Column, token_bytes: Mapping[int, bytes]) -> Column:
    bytes_by_id = list(map(token_bytes.get, range(max(token_bytes) + 1)))
    lookup = compact_literal(pa.array(bytes_by_id, pa.binary()))
    joined = _concat_binary(F.transform(ids, lambda token_id: F.get(lookup, token_id)))
    has_unknown_id = (F.array_min(ids) < 0) | (F.array_max(ids) >= len(bytes_by_id))
    if missing_ids := [
        token_id for token_id, token in enumerate(bytes_by_id) if token is None
    ]:
        has_unknown_id |= F.arrays_overlap(ids, literal(missing_ids, "array<int>"))
    return F.when(has_unknown_id, F.raise_error("an id belongs to no token")).otherwise(
        joined
    )


def decode(ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Decode ``ids`` to bytes, which may end mid-character. Null input returns null; an unknown id raises an error."""
    return _concat_token_bytes(ids, {rank: token for token, rank in ranks.items()})
