"""Tests that repeated sentence spans are removed, keeping the first occurrence."""

import random
import re
from itertools import combinations

import pytest

from colsieve.llm.span_dedup import SpanRule, remove_repeated_spans
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    as_on_a_cluster,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    words_of,
)


def deduplicated(spark, texts, rule=SpanRule()):
    deduped_df = remove_repeated_spans(documents(spark, texts).repartition(3), rule)
    return [
        row[1] for row in collect_sorted_tuples(deduped_df, "doc_id", "deduplicated")
    ]


def reference_span_dedup(texts, rule):
    """Deduplicate by brute force, yielding each text's remaining words and removed sentence count."""
    seen = set()
    for text in texts:
        parts = re.split(
            r"""\n|(?<=[.!?])\s|(?<=[.!?]["')\]])\s""", text, flags=re.ASCII
        )
        sentences = [words for words in map(words_of, parts) if words]
        removed = set()
        for start, stop in combinations(range(len(sentences) + 1), 2):
            span = tuple(sum(sentences[start:stop], []))
            meets_minimums = (
                stop - start >= rule.sentences and len(span) >= rule.min_words
            )
            if meets_minimums or len(span) >= rule.long_words:
                removed |= set(range(start, stop)) if span in seen else set()
                seen.add(span)
        yield sum((s for i, s in enumerate(sentences) if i not in removed), []), len(
            removed
        )


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(2, 1, 99), SpanRule(3, 12, 14)])
def test_matches_brute_force_reference(spark, rule):
    rng = random.Random(3)
    sentences = [
        generate_text(rng, n).replace(".", "") for n in (1, 1, 2, 4, 7, 9, 12, 19, 45)
    ]
    sentences = [
        sentence + rng.choice([".", "!", '?"', ".)"]) for sentence in sentences
    ]
    texts = [
        "".join(
            s + rng.choice([" ", "\n", " \t\n\n"])
            for s in rng.choices(sentences, k=length)
        )
        for length in [*range(14)] * 5
    ]
    with as_on_a_cluster(spark):
        actual = deduplicated(spark, texts, rule)
    assert [(words_of(row.text), row.removed_sentences) for row in actual] == [
        *reference_span_dedup(texts, rule)
    ]
    for text, row in zip(texts, actual):
        assert row.removed_words == len(words_of(text)) - len(words_of(row.text))


def test_keeps_shared_passage_once_and_preserves_line_breaks(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 55)
    unique_parts = [f"{generate_text(rng, 30)} This is part {i}." for i in range(300)]
    template_pairs = [
        ("{0} {2}\n{1}", "{0}\n{1}"),
        ("{0}\n{2} {1}", "{0}\n{1}"),
        ("{2}\n{0} {1}", "{0} {1}"),
        ("{0} {1}\n{2}", "{0} {1}"),
        (" {2}\n", ""),
    ]
    texts, expected = (
        [
            template_pairs[i % 5][side].format(
                unique_parts[2 * i], unique_parts[2 * i + 1], passage
            )
            for i in range(150)
        ]
        for side in (0, 1)
    )
    assert [row.text for row in deduplicated(spark, texts)] == [texts[0], *expected[1:]]


def test_splits_sentences_after_quotes_markup_and_non_latin_punctuation(spark):
    rng, texts, expected = random.Random(25), [], []
    for terminator in (".**", ".”", '?")', "!»", "。", "।"):
        passage, *unique_parts = (
            generate_text(rng, 45).replace(".", terminator) for _ in range(5)
        )
        texts += [
            f"{unique_parts[0]} {passage} {unique_parts[1]}",
            f"{unique_parts[2]} {passage} {unique_parts[3]}",
        ]
        expected += [texts[-2], f"{unique_parts[2]} {unique_parts[3]}"]
    assert [row.text for row in deduplicated(spark, texts)] == expected


def test_period_inside_word_is_not_a_sentence_boundary(spark):
    texts = [f"See (v2.0), a.é and x.y, said {name}." for name in ("one", "another")]
    assert [row.text for row in deduplicated(spark, texts, SpanRule(1, 1, 1))] == texts


def test_preserves_short_boilerplate_phrases(spark):
    rng = random.Random(5)
    texts = [
        f"{generate_text(rng, 30)}  Yes. No. Read more.\r\n{generate_text(rng, 30)} "
        for _ in range(4)
    ]
    assert [tuple(row) for row in deduplicated(spark, texts)] == [
        (text, 0, 0) for text in texts
    ]


def test_edge_case_rows(spark):
    deduped_df = remove_repeated_spans(make_edge_case_documents(spark))
    assert_extra_columns_preserved(deduped_df)
    unchanged_df = deduped_df.filter(
        "text <=> deduplicated.text AND deduplicated.removed_words = 0"
    )
    assert unchanged_df.count() == deduped_df.count() == len(make_edge_case_rows())


def test_null_doc_id_sorts_last(spark):
    text = generate_text(random.Random(6), 60)
    docs = documents(spark, [text, text]).selectExpr(
        "nullif(doc_id, 0) AS doc_id", "text"
    )
    actual = collect_sorted_tuples(
        remove_repeated_spans(docs), "doc_id", "deduplicated.text"
    )
    assert actual == [(None, ""), (1, text)]


def test_empty_table(spark):
    assert deduplicated(spark, []) == []
