"""Tests for exact stratified splits and splits that stay stable as rows are added."""

from collections import Counter
from math import sqrt

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from colsieve.operators.splitting import (
    SPLITS,
    split_quotas,
    stable_split,
    stratified_split,
)
from colsieve.plans import records
from colsieve.plans.records_sql import DISTINCT_RECORDS
from tests.helpers import (
    count_shuffles,
    get_executed_plan,
    run_sql,
    collect_sorted_tuples,
)


def make_labelled_df(spark, size):
    label_expr = (
        "CASE WHEN id = 5 THEN 'rare' WHEN id % 3 = 0 THEN 'a' ELSE 'b' END AS y"
    )
    return spark.range(size).selectExpr("id", label_expr)


def assert_meets_quotas(assignments):
    counts = Counter(assignments)
    class_sizes = dict(sorted(Counter(label for label, _ in assignments).items()))
    actual = [tuple(counts[label, name] for name in SPLITS) for label in class_sizes]
    assert actual == split_quotas(list(class_sizes.values()))


def test_two_balanced_classes_split_70_15_15():
    assert split_quotas([50, 50]) == [(35, 8, 7), (35, 7, 8)]


def test_quotas_use_largest_remainder_method():
    assert split_quotas([900, 385, 162]) == [
        (630, 135, 135),
        (269, 58, 58),
        (113, 24, 25),
    ]


@given(st.lists(st.integers(1, 10**13), max_size=12))
def test_quotas_are_exact_and_proportional(sizes):
    quotas, total = split_quotas(sizes), sum(sizes)
    n_train = 7 * total // 10
    assert [sum(quota) for quota in quotas] == sizes
    assert sum(quota[0] for quota in quotas) == n_train
    assert sum(quota[1] for quota in quotas) == (total - n_train) // 2
    for size, quota in zip(sizes, quotas):
        assert min(quota) >= 0 and abs(quota[0] * total - n_train * size) < total


@pytest.mark.parametrize("size", [0, 1, 2, 7, 50_000])
def test_every_class_meets_its_quota(spark, size):
    split_df = stratified_split(make_labelled_df(spark, size), "y", ["id"])
    assert split_df.count() == size
    assert_meets_quotas(collect_sorted_tuples(split_df, "y", "split_name"))


def test_split_depends_on_the_seed_but_not_on_row_order(spark):
    df = make_labelled_df(spark, 3000)
    split_rows = collect_sorted_tuples(stratified_split(df, "y", ["id"]))
    assert (
        collect_sorted_tuples(stratified_split(df.repartition(5, "y"), "y", ["id"]))
        == split_rows
    )
    assert (
        collect_sorted_tuples(stratified_split(df, "y", ["id"], seed=1)) != split_rows
    )
    is_train = [name == "train" for _, _, name in split_rows]
    assert abs(np.corrcoef(range(3000), is_train)[0, 1]) < 0.06


def test_stratified_split_plan_has_no_shuffle(spark):
    assert (
        count_shuffles(
            get_executed_plan(
                stratified_split(make_labelled_df(spark, 100), "y", ["id"])
            )
        )
        == 0
    )


def test_unlabelled_rows_raise(spark):
    with pytest.raises(ValueError, match="no label"):
        stratified_split(
            spark.range(3).selectExpr("id", "nullif(id, 1) AS y"), "y", ["id"]
        )


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    original_rows = collect_sorted_tuples(
        stable_split(make_labelled_df(spark, 500), ["id"])
    )
    assert (
        collect_sorted_tuples(stable_split(make_labelled_df(spark, 900), ["id"]))[:500]
        == original_rows
    )


def test_stratified_split_of_records_meets_exact_quotas(spark, data_dir):
    split_rows = collect_sorted_tuples(records.stratified_split(spark, data_dir))
    expected_ids = run_sql(data_dir, DISTINCT_RECORDS)["record_id"].to_pylist()
    assert [row[0] for row in split_rows] == sorted(expected_ids)
    assert_meets_quotas([row[1:] for row in split_rows])


def test_approx_stratified_split_of_records_is_within_tolerance(spark, data_dir):
    assignments = collect_sorted_tuples(
        records.approx_stratified_split(spark, data_dir), "label_cid", "split_name"
    )
    counts = Counter(assignments)
    for label, size in Counter(label for label, _ in assignments).items():
        for name, fraction in zip(SPLITS, (0.7, 0.15, 0.15)):
            tolerance = 5 * sqrt(size * fraction * (1 - fraction)) + 2
            assert counts[label, name] == pytest.approx(size * fraction, abs=tolerance)
