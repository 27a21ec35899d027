"""Encode full texts as token ids using a vocabulary file from the `tokenizers` library."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from colsieve.llm.texts import Words, flatten_bytes, lengths_to_offsets
from colsieve.shared_folder import read_text

# Memory limit for the word cache in each Python worker.
MEMORY_BYTES = 96 * 2**20
_WORDS_PER_CALL = 4096
_PROBE_TEXT = "It's a  Probe,\tof 12.5\r\n\nwords: déjà vu?\v中文 (x)\fend "


class Encoder:
    """Text encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)`.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]
        self.word_by_word = per_word_ids == self._ids(_PROBE_TEXT)
        if self.word_by_word:
            # Words never contain newlines, so a newline can delimit words in a batched call.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts have no tokens."""
        if not self.word_by_word:
            ids = [
                np.array(self._ids(text or ""), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(ids), lengths_to_offsets(
                [len(token_ids) for token_ids in ids]
            )
        words = Words(texts)
        per_word_ids = self._look_up(words.vocabulary).take(words.codes)
        return (
            per_word_ids.flatten().to_numpy(),
            per_word_ids.offsets.to_numpy()[words.offsets],
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _look_up(self, vocabulary: pa.Array) -> pa.LargeListArray:
        # Hashing the chunk's words and probing with the cached words is cheaper than the reverse.
        vocab_indices = pc.index_in(self._known_words, vocabulary)
        cache_hits = vocab_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(vocabulary)), cache_hits)
        new_words = vocabulary.take(cache_misses)
        batch_starts = range(0, len(cache_misses), _WORDS_PER_CALL)
        new_ids = [
            self._encode_words(new_words[i : i + _WORDS_PER_CALL]) for i in batch_starts
        ]
        token_ids = pa.concat_arrays(
            [self._known_ids.filter(vocab_indices.is_valid()), *new_ids]
        )
        if self._known_words.nbytes + self._known_ids.nbytes < MEMORY_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return token_ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        lines, _ = flatten_bytes(
            pc.binary_join_element_wise(words.cast(pa.string()), "", "\n")
        )
        ids = np.array(self._ids(lines.decode()), np.uint32)
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        offsets = np.append(0, np.flatnonzero(is_delimiter) - np.arange(len(words)))
        return pa.LargeListArray.from_arrays(offsets, ids[~is_delimiter])


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Return a getter that lazily creates one encoder per worker and reuses it across tasks.

    The vocabulary file is broadcast, so executors do not need access to its path.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": read_text(spark, tokenizer_path)}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder
