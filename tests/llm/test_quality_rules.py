"""Tests that quality rules keep prose and reject short, repetitive or out-of-distribution text."""

import random
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from colsieve.bounded import create_local_df
from colsieve.llm.quality_rules import (
    apply_quality_rules,
    jensen_shannon_distance,
    compute_language_histograms,
)
from tests.helpers import count_shuffles, get_executed_plan, collect_sorted_tuples
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.plain import counts_by_hand


@pytest.fixture(scope="module")
def clean():
    rng = random.Random(1)
    return [
        (doc_id, generate_text(rng, rng.randint(10, 400), lang), lang, "web", 0)
        for doc_id, lang in enumerate([*SYLLABLES] * 40)
    ]


@pytest.fixture(scope="module")
def histograms(spark, clean):
    return compute_language_histograms(create_local_df(spark, clean, DOCUMENTS_SCHEMA))


def test_distance_is_0_for_identical_and_1_for_disjoint_distributions():
    counts = np.array([[2, 2, 0], [0, 0, 5], [1, 0, 0]])
    distances = jensen_shannon_distance(counts, np.array([1, 1, 0]))
    assert distances == approx([0, 1, 0.311278**0.5], abs=1e-6)


def test_histograms_match_exact_word_counts(clean, histograms):
    for lang, histogram in histograms.items():
        text = " ".join(row[1] for row in clean if row[2] == lang)
        counts = Counter(text.lower().replace(".", "").split())
        top_words = sorted(counts, key=lambda word: (-counts[word], word))[:16]
        assert histogram.words == top_words
        assert histogram.word_counts.tolist()[:-1] == [
            counts[word] for word in top_words
        ]
        assert histogram.word_counts.sum() == counts.total()
    assert set(histograms) == set(SYLLABLES)


def test_keeps_untagged_prose_without_shuffling(spark, clean, histograms):
    untagged_df = documents(spark, [row[1] for row in clean], lang=None)
    checked_df = apply_quality_rules(untagged_df, histograms=histograms)
    assert collect_sorted_tuples(checked_df, "quality.kept") == [(True,)] * len(clean)
    assert count_shuffles(get_executed_plan(checked_df)) == 0


def test_reports_rejection_reasons(spark, histograms):
    text = generate_text(random.Random(2), 200)
    # The low-quality texts are synthetic.
    expected_reasons = {
        "one two three four five six seven eight nine": "too short",
        f"{text} {text[:400]}": "repetitive",
        text.upper(): "odd characters",
        " ".join(str(7919 * n) for n in range(200)): "odd characters",
        " ".join(word for word in text.split() if len(word) > 5): "odd words",
        "A B C D E F G H I J": None,
    }
    checked_df = apply_quality_rules(
        documents(spark, expected_reasons), histograms=histograms
    )
    assert [
        row[1] for row in collect_sorted_tuples(checked_df, "doc_id", "quality.reason")
    ] == [*expected_reasons.values()]


def test_allows_up_to_20_percent_repeated_words(spark):
    texts = [
        f"a b c d e {' '.join(map(str, range(n_unique)))} a b c d e"
        for n_unique in (40, 39)
    ]
    checked_df = apply_quality_rules(documents(spark, texts))
    actual = collect_sorted_tuples(
        checked_df.select("quality.*"),
        "n_words",
        "base_failed",
        "kept",
        "char_distance",
    )
    assert actual == [(49, True, False, None), (50, False, True, None)]


def test_edge_case_rows(spark):
    checked_df = apply_quality_rules(make_edge_case_documents(spark))
    assert_extra_columns_preserved(checked_df)
    rows = checked_df.select("text", "quality").collect()
    assert len(rows) == len(make_edge_case_rows())
    for text, quality in rows:
        assert list(quality[:5]) == counts_by_hand(text)
        assert quality.n_words >= 10 or (quality.kept, quality.reason) == (
            False,
            "too short",
        )


def test_empty_table(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
