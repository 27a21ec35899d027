"""Tests for the co-trained quality classifier, evaluated against held-out labels."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pytest import approx

from colsieve.bounded import create_local_df
from colsieve.llm.cotraining import (
    CoTrainingSettings,
    build_document_views,
    fit_logistic,
    fit_quality_classifier,
)
from colsieve.llm.quality_views import page_metadata_features, record_metadata_features
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

LABELLED, SIZE = 450, 2400


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def build_views(docs, pages=None):
    return build_document_views(
        docs, record_metadata_features(docs.source, docs.lang, docs.n_chars), pages
    )


@pytest.fixture(scope="module")
def views(spark):
    """Build views of a corpus where every third text is synthetic spam from a single source.

    Labelled spam is uppercase text; unlabelled spam is lists of numbers.
    """
    rng, rows = random.Random(16), []
    for doc_id in range(SIZE):
        text = generate_text(rng, rng.randint(40, 120))
        if doc_id % 3 == 0:
            numeric_text = " ".join(
                str(rng.randrange(10 ** len(word))) for word in text.split()
            )
            text = text.upper() if doc_id < LABELLED else numeric_text
        rows.append(
            (doc_id, text, "north", "press" if doc_id % 3 else "farm", len(text))
        )
    return build_views(create_local_df(spark, rows, DOCUMENTS_SCHEMA))


def test_cotraining_learns_spam_pattern_absent_from_labelled_data(spark, views):
    labels_df = labels(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(LABELLED)]
    )

    def fit_and_evaluate(settings):
        model = fit_quality_classifier(views, labels_df, settings=settings)
        scores = model.score(views).where(col("doc_id") >= LABELLED).toPandas()
        is_correct = (scores.drop(columns="doc_id") >= 0.5).eq(
            scores.doc_id % 3 > 0, axis=0
        )
        return is_correct.mean(), model.received

    baseline_accuracy, baseline_pseudo_label_counts = fit_and_evaluate(
        replace(CoTrainingSettings(), exchanges=0)
    )
    accuracy, pseudo_label_counts = fit_and_evaluate(CoTrainingSettings())
    assert baseline_accuracy.content_score < 0.7 and accuracy.min() > 0.99
    assert (
        max(baseline_pseudo_label_counts.values())
        == 0
        < min(pseudo_label_counts.values())
    )


def test_logistic_fit_recovers_known_odds():
    features = np.repeat([[0.0], [1.0]], 1000, axis=0)
    targets = np.arange(2000) % 1000
    targets = targets < np.repeat([200, 900], 1000)
    slope, intercept = fit_logistic(features, targets, ridge=1e-6)
    assert (intercept, intercept + slope) == approx(
        (np.log(1 / 4), np.log(9)), abs=1e-3
    )


def test_page_features_handle_valid_malformed_and_null_pages(spark):
    shop_page = ("https://www.Cheap-Deals.example/a?b", "<title>BUY BUY NOW!</title>")
    pages = create_local_df(
        spark, [shop_page, ("::", "<ti"), (None, None)], "url string, html string"
    )
    (valid,), (malformed,), (missing,) = pages.select(
        page_metadata_features(pages.url, pages.html)
    ).collect()
    assert {"site=cheap-deals.example", "title_shouts=true", "title_repeats=1"} <= set(
        valid
    )
    assert "page" in malformed and missing == ["page"]


def test_edge_case_rows(spark):
    pages = [(5, ["a"]), (5, ["b", None]), (None, ["c"]), (6, None)]
    pages = create_local_df(spark, pages, "doc_id long, traits array<string>")
    views = build_views(make_edge_case_documents(spark), pages)
    labels_df = labels(
        spark, [(1, 0), (2, 0), (4, 1), (5, 1), (5, 0), (6, 1), (8, None), (None, 1)]
    )
    actual = collect_sorted_tuples(
        fit_quality_classifier(views, with_clashing_columns(labels_df)).score(views)
    )
    assert len(actual) == len(make_edge_case_rows())
    assert all(0 <= score <= 1 for _, *scores in actual for score in scores)
    assert len({row for row in actual if row[0] == 5}) == 1


@pytest.mark.parametrize("texts", [[], ["some text", None]])
def test_scores_default_to_half_without_labels(spark, texts):
    views = build_views(documents(spark, texts))
    scored_df = fit_quality_classifier(views, labels(spark, [])).score(views)
    assert collect_sorted_tuples(scored_df.drop("doc_id")) == [(0.5, 0.5, 0.5)] * len(
        texts
    )


def test_single_class_labels_bias_scores_toward_that_class(spark, views):
    model = fit_quality_classifier(
        views, labels(spark, [(3 * n + 1, 1) for n in range(30)])
    )
    assert model.score(views).agg(F.min("score")).first()[0] > 0.5
    assert not any(model.received.values())
