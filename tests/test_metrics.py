"""Tests for classification metrics against hand-computed values."""

from math import log

import pytest
from pytest import approx

from colsieve.bounded import create_local_df
from colsieve.operators import metrics
from tests.helpers import collect_sorted_tuples

NAN, INF = float("nan"), float("inf")
CLASSES = ["a", "b", "unseen"]
OUTPUTS_SCHEMA = "model int, split_name string, label long, logits array<double>"


@pytest.fixture
def cases(spark):
    return create_local_df(
        spark, [(0, 0), (0, 1), (1, 1), (1, 1)], "label int, prediction int"
    )


def test_confusion_matrix_includes_zero_counts(cases):
    counts = [
        n for _, _, n in collect_sorted_tuples(metrics.confusion_matrix(cases, [], 3))
    ]
    assert counts == [1, 1, 0, 0, 2, 0, 0, 0, 0]


def test_report_includes_unseen_classes(cases):
    assert collect_sorted_tuples(metrics.class_report(cases, [], CLASSES)) == [
        (0, "a", 2, 1.0, 0.5, approx(2 / 3)),
        (1, "b", 2, approx(2 / 3), 1.0, approx(4 / 5)),
        (2, "unseen", 0, 0.0, 0.0, 0.0),
    ]


def test_macro_f1_skips_unseen_classes_but_the_report_does_not(cases):
    for df, expected in ((cases, (4, 2, approx(11 / 15))), (cases.limit(0), (0, 0, 0))):
        assert collect_sorted_tuples(metrics.macro_f1(df, [])) == [expected]
        assert collect_sorted_tuples(metrics.streaming_macro_f1(df, [], 3)) == [
            expected
        ]
    averages = metrics.report_averages(cases, [], 3).first()
    assert (averages.macro_f1, averages.weighted_f1) == approx((22 / 45, 11 / 15))
    assert averages.accuracy == averages.weighted_recall == 0.75


@pytest.mark.parametrize(
    ("labels", "weights"), [([0, 0, 0, 1], [4 / 9, 4 / 3, 0]), ([], [0, 0, 0])]
)
def test_absent_classes_have_zero_weight(spark, labels, weights):
    df = create_local_df(spark, [(label,) for label in labels], "label int")
    assert [
        row[-1] for row in collect_sorted_tuples(metrics.class_weights(df, CLASSES))
    ] == approx(weights)


def test_invalid_outputs_are_dropped_and_argmax_ties_use_first_index(spark):
    invalid_logits = [None, [], [1.0, 2.0], [0.0] * 4]
    invalid_logits += [[0.0, value, 1.0] for value in (None, NAN, INF, -INF)]
    rows = [(0, "val", 0, logits) for logits in invalid_logits]
    rows += [(0, "val", label, [-1.0, 2.0, 2.0]) for label in (None, -1, 2, 3, 2**40)]
    rows += [(0, "val", 1, [-0.0, 0.0, -1.0])]
    valid_df = metrics.filter_valid_outputs(
        create_local_df(spark, rows, OUTPUTS_SCHEMA), 3
    )
    assert collect_sorted_tuples(valid_df, "label", "prediction") == [(1, 0), (2, 1)]


def test_log_loss_uses_train_class_weights_for_every_split(spark):
    uniform_logits = [5.0, 5.0, 5.0]
    extreme_logits = [3000.0, 0.0, -3000.0]
    rows = [(1, "train", label, uniform_logits) for label in (0, 0, 0, 1)]
    rows += [(1, "val", 0, extreme_logits), (1, "val", 1, extreme_logits)]
    rows += [(1, "test", 2, uniform_logits), (2, "val", 0, uniform_logits)]
    predictions_df = metrics.filter_valid_outputs(
        create_local_df(spark, rows, OUTPUTS_SCHEMA), 3
    )
    assert collect_sorted_tuples(
        metrics.weighted_log_loss(predictions_df, ["model"], 3)
    ) == [
        (1, "test", 1, 0.0, None),
        (1, "train", 4, approx(8 / 3), approx(log(3))),
        (1, "val", 2, approx(16 / 9), approx(3000 * 3 / 4)),
        (2, "val", 1, 0.0, None),
    ]


def test_collapse_detection_uses_train_majority_class(spark):
    rows = [
        (model, "train", label, 0) for model in (1, 2, 3) for label in (1, 1, 2, 2, 0)
    ]
    rows += [(1, "test", 0, 1), (1, "test", 1, 1), (2, "test", 0, 0), (2, "test", 2, 2)]
    rows += [(4, "test", 0, 0)]
    predictions_df = create_local_df(
        spark, rows, "model int, split_name string, label int, prediction int"
    )
    assert collect_sorted_tuples(
        metrics.detect_majority_collapse(predictions_df, ["model"])
    ) == [
        (1, 1, 2, 1, 1.0, True, approx(1 / 3), approx(1 / 3)),
        (2, 1, 2, 2, 0.0, False, 1.0, 0.0),
    ]


def test_macro_f1_handles_high_cardinality_labels(spark):
    predictions_df = spark.range(100_000).selectExpr(
        "int(id) AS label", "int(id - id % 2) AS prediction"
    )
    assert collect_sorted_tuples(metrics.macro_f1(predictions_df, [])) == [
        (100_000, 100_000, approx(1 / 3))
    ]
