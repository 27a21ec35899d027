"""Tests for stratified k-fold assignment and per-fold train/validation/test splits."""

import threading
from collections import Counter

import numpy as np
import pytest
from pytest import approx
from colsieve.operators.splitting import split_by_fold, stratified_folds
from tests.cohorts import make_cohort_df, make_synthetic_cohort
from tests.helpers import macro_f1, collect_sorted_tuples

KEY = ["sample_id"]


@pytest.fixture(scope="module")
def rows(spark):
    return make_cohort_df(spark, *make_synthetic_cohort(1200))


def test_each_class_is_assigned_round_robin_from_first_fold(rows):
    fold_counts = Counter(
        collect_sorted_tuples(
            stratified_folds(rows, "label", KEY, 5), "label", "fold_no"
        )
    )
    class_sizes = Counter(label for (label,) in collect_sorted_tuples(rows, "label"))
    assert fold_counts == Counter(
        (label, i % 5 + 1) for label in class_sizes for i in range(class_sizes[label])
    )


def test_folds_depend_on_seed_but_not_on_partitioning(rows):
    def assign_folds(df, seed):
        return collect_sorted_tuples(
            stratified_folds(df, "label", KEY, 5, seed), "sample_id", "fold_no"
        )

    assert (
        assign_folds(rows, 1)
        == assign_folds(rows.repartition(7), 1)
        != assign_folds(rows, 2)
    )


def test_validation_fold_wraps_around_to_first_fold(spark):
    split_df = split_by_fold(spark.range(1, 5).toDF("fold_no"), test_fold=4, n_folds=4)
    assert collect_sorted_tuples(split_df) == [
        (1, "val"),
        (2, "train"),
        (3, "train"),
        (4, "test"),
    ]
