"""Helpers for vectorized text processing: Arrow UDFs, word tokenization and n-gram hashing."""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input text, so split batches into chunks.
CHUNK_BYTES = 2**19
CHUNK_ROWS = 4096

# Lookup table marking word bytes: everything except ASCII whitespace.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

# Odd multipliers for 64-bit and 32-bit hash mixing.
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)


def iter_chunks(
    texts: pa.Array, max_bytes: int, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield row slices within the size limits. A text over `max_bytes` gets its own chunk."""
    offsets = lengths_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str,
    max_rows: int = CHUNK_ROWS,
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of `text` and the matching rows of `extra_cols`."""

    def process_chunks(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunks(columns[0], CHUNK_BYTES, max_rows)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return arrow_udf(process_chunks, return_type)(make_valid_utf8(text), *extra_cols)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `df` with `mapInArrow`. Requires a `text` column."""

    def process_chunks(batches):
        for batch in batches:
            for chunk in iter_chunks(batch["text"], max_bytes):
                yield func(batch[chunk])

    return df.withColumn("text", make_valid_utf8("text")).mapInArrow(
        process_chunks, schema
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order. Several times faster than `np.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets, treating nulls as empty."""
    texts = pc.fill_null(texts, "")
    chars = np.frombuffer(
        flatten_bytes(texts)[0].decode().encode("utf-32-le"), np.uint32
    )
    return chars, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def character_ngrams(
    texts: pa.Array, orders: range, hash_bits: int
) -> Iterator[np.ndarray]:
    """Yield an array of n-grams per order, encoded as `text_index << hash_bits | hash_bucket`.

    Texts are lowercased and padded with a space at both ends. Control characters count as spaces.
    """
    lowercased = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.string()))
    chars, offsets = code_points(pc.binary_join_element_wise("", lowercased, "", " "))
    chars = np.maximum(chars, ord(" "))
    text_keys = offsets_to_parent_indices(offsets) << hash_bits
    hashes = np.ones(len(chars) + 1, np.uint32)
    for order in range(1, orders.stop):
        hashes = (hashes[:-1] ^ chars[order - 1 :]) * _HASH_MULTIPLIER_32
        if order in orders:
            start_keys = text_keys[: len(hashes)]
            end_keys = text_keys[order - 1 :]
            yield (start_keys | (hashes >> (32 - hash_bits)))[start_keys == end_keys]


class Words:
    """Word tokenization of a chunk of texts, in input order. Null texts have no words.

    `data` holds the concatenated, newline-terminated texts and `bounds` their byte offsets.
    `starts` and `ends` are word byte offsets. `offsets` holds the index of each text's first word.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = NOT_SPACE):
        terminated = pc.binary_join_element_wise(
            pc.fill_null(texts, "").cast(pa.string()), "", "\n"
        )
        self.data, self.bounds = flatten_bytes(terminated)
        self.bytes = np.frombuffer(self.data, np.uint8)
        self.inside = np.frombuffer(self.data.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_parent_indices(self.offsets)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        words_and_separators = self.between(np.append(self._edges, len(self.data)))
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings().dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The chunk's distinct words."""
        return self._encoded.dictionary

    @cached_property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    def between(self, offsets: np.ndarray) -> pa.Array:
        """Return zero-copy slices of `data` between consecutive byte offsets."""
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)

    def plain_vocabulary(self) -> pa.Array:
        """Return the lowercased vocabulary with leading and trailing punctuation stripped."""
        return pc.utf8_trim(pc.utf8_lower(self.vocabulary), ".,;:!?\"'()")

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each sliding window of `width` words within a text."""
        n_windows = max(len(hashes) - width + 1, 0)
        window_hashes = np.zeros(n_windows, np.uint64)
        for shift in range(width):
            window_hashes += hashes[shift : shift + n_windows]
            window_hashes *= _HASH_MULTIPLIER_64
        starts = np.flatnonzero(self.owners[:n_windows] == self.owners[width - 1 :])
        return starts, window_hashes[starts]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
