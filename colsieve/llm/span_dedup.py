"""Substring deduplication: remove sentence spans that occur earlier in the corpus."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, size, struct, when

from colsieve.llm.rows import row_identity, unnest_columns, nest_columns
from colsieve.llm.texts import (
    Words,
    distinct,
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    apply_text_udf,
    to_struct_array,
)
from colsieve.shared_folder import stage

RESULT_SCHEMA = "text string, removed_sentences long, removed_words long"
# Matches a period, exclamation mark or question mark in Latin, East Asian, Indic or Arabic script,
# followed only by non-alphanumeric characters.
_SENTENCE_END_PATTERN = r"[.!?。！？।؟][^\pL\pN]*$"
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class SpanRule:
    """Minimum span length for deduplication, to avoid removing coincidental matches.

    A span qualifies if it has at least `sentences` sentences and `min_words` words, or at least
    `long_words` words regardless of its sentence count.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 40

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.long_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")


def remove_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    doc_id: str = "doc_id",
    text: str = "text",
    output: str = "deduplicated",
) -> DataFrame:
    """Add a `RESULT_SCHEMA` struct column with the deduplicated text and removal counts.

    A sentence ends at a line break, or at a word ending in `.`, `!` or `?`, ignoring trailing
    quotes, brackets and markup. A whole sentence is removed if it belongs to a qualifying span that
    occurs earlier in the corpus, including in the same document. Spans are compared by a 128-bit
    hash of their words, so whitespace differences are ignored.

    Documents are ordered by id, nulls last, with ties broken by text hash. Rows with the same id
    and text are treated as one document and get the same result. Null and empty texts are
    unchanged, a fully duplicated text becomes empty, and empty input returns an empty DataFrame.

    Spans are shuffled by hash after partial aggregation keeps each task's earliest occurrence, so
    very common passages do not cause skew. Only first occurrences are joined back, since every
    other span in a document must be a duplicate.
    """
    keyed_df = nest_columns(docs, doc=row_identity(doc_id, text), text=col(text))
    schema = f"doc {keyed_df.schema['doc'].dataType.simpleString()}, "
    schema += "number int, n_spans int, high long, low long"
    spans_df = map_texts(
        keyed_df.select("doc", "text"), partial(_hash_spans, rule), schema
    )
    # Documents without duplicates need no span list and are not parsed again.
    first_spans_df = (
        spans_df.groupBy("high", "low")
        .agg(F.min(struct("doc", "number", "n_spans")).alias("earliest"))
        .select("earliest.*")
        .groupBy("doc", "n_spans")
        .agg(collect_list("number").alias("firsts"))
        .withColumn("intact", size("firsts") == col("n_spans"))
        .select("doc", "intact", when(~col("intact"), col("firsts")).alias("firsts"))
    )
    is_intact = col("intact").eqNullSafe(True)
    deduplicated = apply_text_udf(
        partial(_remove_duplicate_spans, rule),
        RESULT_SCHEMA,
        when(~is_intact, col("text")),
        "firsts",
    )
    joined_df = keyed_df.join(
        stage(first_spans_df, "first-spans"), "doc", "left"
    ).withColumn("cut", deduplicated)
    result = col("cut").withField("text", coalesce("cut.text", "text"))
    return unnest_columns(joined_df, output, result)


class _Spans:
    """Sentence and span boundaries for a chunk. Span i covers sentences `firsts[i]:stops[i]`.

    Only the shortest qualifying spans starting or ending at each sentence are generated.
    Together they cover every longer span.
    """

    def __init__(self, texts: pa.Array, rule: SpanRule):
        self.words = words = Words(texts)
        ends_line = np.zeros(len(words.ends) + 1, bool)
        ends_line[
            np.searchsorted(words.starts, np.flatnonzero(words.bytes == ord("\n")))
        ] = True
        self.ends_line = ends_line[1:]
        # Index of each sentence's first word, followed by the total word count.
        self.cuts = bounds = np.append(
            0, np.flatnonzero(_ends_sentence(words) | self.ends_line) + 1
        )
        self.owners = words.owners[bounds[:-1]]

        def boundary_after(n_words):
            return np.searchsorted(bounds, bounds + n_words)

        def boundary_before(n_words):
            return np.searchsorted(bounds, bounds - n_words, "right") - 1

        indices = np.arange(len(bounds))
        forward_stops = np.maximum(
            indices + rule.sentences, boundary_after(rule.min_words)
        )
        backward_starts = np.minimum(
            indices - rule.sentences, boundary_before(rule.min_words)
        )
        starts = np.append(
            indices, np.maximum(backward_starts, boundary_before(rule.long_words))
        )
        stops = np.append(
            np.minimum(forward_stops, boundary_after(rule.long_words)), indices
        )
        packed_spans = distinct(
            (starts << 32 | stops)[(starts >= 0) & (stops < len(bounds))]
        )
        starts = packed_spans >> 32
        stops = packed_spans & 0xFFFFFFFF
        in_same_text = self.owners[starts] == self.owners[stops - 1]
        self.firsts = starts[in_same_text]
        self.stops = stops[in_same_text]
        self.offsets = np.searchsorted(
            self.owners[self.firsts], np.arange(len(texts) + 1)
        )

    def hashes(self) -> np.ndarray:
        """Return each span's hash as two int64 values, normalizing to one space after each word."""
        words = self.words
        byte_mask = words.inside.copy()
        byte_mask[words.ends] = True
        normalized = words.bytes[byte_mask]
        offsets = lengths_to_offsets(words.ends - words.starts + 1)
        normalized[offsets[1:] - 1] = ord(" ")
        data = normalized.tobytes()
        offsets = offsets[self.cuts]
        ranges = zip(offsets[self.firsts].tolist(), offsets[self.stops].tolist())
        digests = b"".join(
            [xxhash.xxh3_128_digest(data[start:stop]) for start, stop in ranges]
        )
        return np.frombuffer(digests, np.int64).reshape(-1, 2)

    def extent(self, start_sentence: int, stop_sentence: int) -> tuple[int, int]:
        """Return the byte range that removes these sentences without merging adjacent lines."""
        words = self.words
        text_idx = self.owners[start_sentence]
        start = self.cuts[start_sentence]
        end = self.cuts[stop_sentence]
        if start > words.offsets[text_idx] and self.ends_line[end - 1]:
            return words.ends[start - 1], words.ends[end - 1]
        if end < words.offsets[text_idx + 1]:
            return words.starts[start], words.starts[end]
        return words.bounds[text_idx], words.bounds[text_idx + 1] - 1


def _ends_sentence(words: Words) -> np.ndarray:
    """Return a mask of sentence-ending words. A last-byte prefilter lets most skip the regex."""
    is_end = ~_IS_ALPHANUMERIC[words.bytes[words.ends - 1]]
    matched = pc.match_substring_regex(
        words.strings().filter(is_end), _SENTENCE_END_PATTERN
    )
    is_end[np.flatnonzero(is_end)] = matched.to_numpy(zero_copy_only=False)
    return is_end


def _hash_spans(rule: SpanRule, chunk: pa.RecordBatch) -> pa.RecordBatch:
    spans = _Spans(chunk["text"], rule)
    text_indices = offsets_to_parent_indices(spans.offsets)
    hashes = spans.hashes()
    return pa.record_batch(
        {
            "doc": chunk["doc"].take(text_indices),
            "number": (
                np.arange(len(text_indices)) - spans.offsets[text_indices]
            ).astype(np.int32),
            "n_spans": np.diff(spans.offsets)[text_indices].astype(np.int32),
            "high": hashes[:, 0],
            "low": hashes[:, 1],
        }
    )


def _remove_duplicate_spans(
    rule: SpanRule, texts: pa.Array, firsts: pa.ListArray
) -> pa.StructArray:
    """Remove spans whose indices are not in `firsts`. The output text is null if unchanged."""
    spans = _Spans(texts, rule)
    is_duplicate = np.ones(len(spans.firsts), bool)
    n_retained = firsts.value_lengths().fill_null(0).to_numpy()
    is_duplicate[
        np.repeat(spans.offsets[:-1], n_retained) + firsts.flatten().to_numpy()
    ] = False
    start_counts = np.bincount(spans.firsts[is_duplicate], minlength=len(spans.cuts))
    stop_counts = np.bincount(spans.stops[is_duplicate], minlength=len(spans.cuts))
    removed_sentences = np.flatnonzero(np.cumsum(start_counts - stop_counts))
    text_indices = spans.owners[removed_sentences]

    # Add the text index so that adjacent runs from different texts are not merged.
    split_points = np.flatnonzero(np.diff(removed_sentences + text_indices) != 1) + 1
    deletions: dict[int, list[int]] = {}
    for run in filter(len, np.split(removed_sentences, split_points)):
        deletions.setdefault(spans.owners[run[0]], []).extend(
            spans.extent(run[0], run[-1] + 1)
        )
    data = spans.words.data
    bounds = spans.words.bounds
    cleaned = [None] * len(texts)
    for i, edges in deletions.items():
        edges = [bounds[i], *edges, bounds[i + 1] - 1]
        cleaned[i] = b"".join(
            data[start:stop] for start, stop in zip(edges[::2], edges[1::2])
        )
    removed_words = np.bincount(
        text_indices, np.diff(spans.cuts)[removed_sentences], len(texts)
    )
    return to_struct_array(
        text=pa.array(cleaned, pa.string()),
        removed_sentences=np.bincount(text_indices, minlength=len(texts)),
        removed_words=removed_words.astype(np.int64),
    )
