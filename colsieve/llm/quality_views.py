"""Feature extraction for the quality classifier's two views: text content and metadata."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat,
    floor,
    lit,
    log2,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    try_parse_url,
    upper,
)

from colsieve.llm.measures import CHARACTER_CLASSES, class_counts, surface_counts
from colsieve.llm.texts import Words, distinct, hash_strings, apply_text_udf

_MAX_WORD_LENGTH = 12
_WORD_BUCKETS = 32
N_TEXT_FEATURES = len(CHARACTER_CLASSES) + _MAX_WORD_LENGTH + _WORD_BUCKETS + 6


def text_features(text: Column | str) -> Column:
    """Return `N_TEXT_FEATURES` features of the full text, all 0 for null or empty text.

    Features are the square roots of proportions (character classes, word lengths, hashed words,
    symbols, distinct words, consecutive duplicate words and repeated n-grams), followed by the
    log-scaled word count and duplicate line count.
    """
    return apply_text_udf(_compute_text_features, "array<float>", text)


def record_metadata_features(source: Column, lang: Column, n_chars: Column) -> Column:
    """Return categorical features from document metadata, as strings such as `source=news`."""
    return _to_feature_strings(source=source, lang=lang, size=_log2_bucket(n_chars))


def page_metadata_features(url: Column, html: Column) -> Column:
    """Return categorical features from a web page's URL, title and amount of markup."""
    host = lower(try_parse_url(url, lit("HOST")))
    title = regexp_extract(html, r"(?i)<title[^<>]*>([^<]*)", 1)
    title_words = split(title, r"\s+")
    return concat(
        _to_feature_strings(
            scheme=try_parse_url(url, lit("PROTOCOL")),
            site=regexp_replace(host, r"^(www|m|blog)\.", ""),
            domain=substring_index(host, ".", -1),
            hyphen=host.contains("-"),
            query=url.contains("?"),
            markup=_log2_bucket(octet_length(html)),
            links=_log2_bucket(regexp_count(html, lit("<[aA] "))),
            title_shouts=title == upper(title),
            title_symbols=title.rlike(r"[#*$%|!]"),
            title_repeats=_log2_bucket(
                size(title_words) - size(array_distinct(title_words))
            ),
        ),
        array(lit("page")),
    )


def _log2_bucket(count: Column) -> Column:
    return floor(log2(count + 1))


def _to_feature_strings(**features: Column) -> Column:
    feature_strings = [
        concat(lit(f"{name}="), value.cast("string"))
        for name, value in features.items()
    ]
    return array_compact(array(*feature_strings))


def _compute_text_features(texts: pa.Array) -> pa.ListArray:
    words = Words(texts)
    counts = surface_counts(texts, words)
    char_counts = class_counts(texts)

    def build_histogram(vocab_bins: np.ndarray, n_bins: int) -> np.ndarray:
        flat_indices = words.owners * n_bins + vocab_bins.astype(np.int64)[words.codes]
        return np.bincount(flat_indices, minlength=len(texts) * n_bins).reshape(
            -1, n_bins
        )

    word_lengths = np.minimum(
        pc.utf8_length(words.vocabulary).to_numpy(), _MAX_WORD_LENGTH
    )
    packed_keys = words.owners << 32 | words.codes
    word_feature_counts = np.column_stack(
        [
            build_histogram(word_lengths - 1, _MAX_WORD_LENGTH),
            build_histogram(
                hash_strings(words.plain_vocabulary()) % _WORD_BUCKETS, _WORD_BUCKETS
            ),
            np.minimum(counts["n_symbols"], words.counts),
            np.bincount(distinct(packed_keys) >> 32, minlength=len(texts)),
            words.total(np.diff(packed_keys, prepend=-1) == 0),
            counts["n_repeat_words"],
        ]
    )
    features = np.column_stack(
        [
            np.sqrt(
                char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
            ),
            np.sqrt(word_feature_counts / np.maximum(words.counts, 1)[:, None]),
            np.log1p(words.counts) / 10,
            np.log1p(counts["n_dup_lines"]) / 10,
        ]
    )
    offsets = np.arange(len(texts) + 1) * N_TEXT_FEATURES
    return pa.ListArray.from_arrays(offsets, features.astype(np.float32).ravel())
