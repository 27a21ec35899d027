"""Tests that vectorized text processing matches pure Python on arbitrary strings."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from colsieve.llm.measures import character_class, class_counts, surface_counts
from colsieve.llm.texts import Words, character_ngrams, iter_chunks, apply_text_udf
from tests.llm.corpora import words_of
from tests.llm.plain import counts_by_hand

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b a ", "a b c d e ", " ", "\n", "\r", "\v", "#", "é", "🙂", "\x85"]
)
TEXTS = st.lists(
    st.none() | st.text() | st.lists(TEXT_FRAGMENTS).map("".join),
    min_size=1,
    max_size=6,
)


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_words_and_surface_counts(texts):
    array = pa.array(["sliced off", *texts], pa.string())[1:]
    words = Words(array)
    assert words.vocabulary.take(words.codes).to_pylist() == sum(
        map(words_of, texts), []
    )
    counts = np.column_stack(list(surface_counts(array, words).values()))
    assert counts.tolist() == list(map(counts_by_hand, texts))


@settings(deadline=None)
@given(TEXTS)
def test_character_classes(texts):
    for text, counts in zip(
        texts, class_counts(pa.array(texts, pa.string())), strict=True
    ):
        assert +Counter(dict(enumerate(counts))) == Counter(
            map(character_class, text or "")
        )


@settings(deadline=None)
@given(TEXTS)
def test_ngrams_do_not_depend_on_neighbouring_texts(texts):
    def extract_ngrams(batch):
        return np.concatenate(
            list(character_ngrams(pa.array(batch, pa.string()), range(2, 8), 20))
        )

    batch_ngrams = extract_ngrams(texts)
    for i, text in enumerate(texts):
        assert sorted(batch_ngrams[batch_ngrams >> 20 == i] % 2**20) == sorted(
            extract_ngrams([text])
        )


def test_chunks_cover_batch_without_splitting_texts():
    texts = pa.array(["aa", None, "b" * 9, "cc", "dd", "", "", ""])
    assert list(iter_chunks(texts, 4, 3)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 8),
    ]


def test_text_udf_handles_invalid_utf8(spark):
    # The malformed text is synthetic.
    malformed_df = spark.range(1).select(
        unhex(lit("61FF2062")).cast("string").alias("text")
    )
    lengths = apply_text_udf(
        lambda texts: pa.array(class_counts(texts).sum(axis=1)), "long", "text"
    )
    assert malformed_df.select(lengths).first()[0] == 4
