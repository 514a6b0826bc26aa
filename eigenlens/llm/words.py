"""Vectorized word tokenization and n-gram hashing for Arrow batches of text."""

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input text, and are fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 20

_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Word separators: whitespace only, or every non-alphanumeric ASCII byte.
SPACES = b" \t\n\v\f\r"
SPACES_AND_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words. The words of text ``i`` are ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word."""
        return string_hashes(self.vocabulary).take(self.ids)


def string_hashes(strings: pa.StringArray) -> np.ndarray:
    byte_strings = strings.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between each pair of consecutive ``offsets``, as doubles."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack ``values`` between consecutive ``offsets`` into binary values, which Spark transfers faster than lists."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array, value_type: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column. This is the inverse of ``to_binary_array``."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(
        column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(column.buffers()[2][offsets[0] : offsets[-1]], value_type)
    return values, (offsets - offsets[0]) // values.itemsize


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts into words on the ASCII ``separators``, lowercasing ASCII letters only."""
    values, text_offsets = from_binary_array(texts)
    content = values.tobytes()
    in_word = np.frombuffer(
        content.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = np.frombuffer(
        content.translate(_LOWERCASE_TABLE, separators), np.uint8
    )
    encoded = (
        to_binary_array(word_bytes, counts_to_offsets(inclusive_ends + 1 - starts))
        .view(pa.string())
        .dictionary_encode()
    )
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash for each sliding window of ``size`` consecutive word hashes."""
    count = max(0, len(hashes) - size + 1)
    ngrams = hashes[:count].copy()
    for offset in range(1, size):
        ngrams *= _HASH_MULTIPLIER
        ngrams += hashes[offset : offset + count]
    return ngrams


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about ``max_bytes`` of ``text``. A single text is never split."""
    for batch in batches:
        byte_offsets = counts_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        slice_starts = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1))
        for start, stop in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame,
    output_schema: str,
    batch_fn: Callable[[pa.RecordBatch], list],
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the ``output_schema`` columns, computed by applying ``batch_fn`` to each slice of rows."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    schema = StructType(passthrough_fields + StructType.fromDDL(output_schema).fields)
    passthrough_names = [field.name for field in passthrough_fields]
    names = schema.names

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, max_bytes):
            yield pa.record_batch(
                [*batch.select(passthrough_names).columns, *batch_fn(batch)],
                names=names,
            )

    return df.mapInArrow(transform, schema)
