"""Tests for null normalization, unlabelled rows, deduplication and the column deny list."""

from datetime import date

import pytest
from pyspark.sql.functions import array, lit

from colsieve.bounded import create_local_df
from colsieve.operators import cleaning
from colsieve.operators.cleaning import TableSpec
from tests.helpers import count_shuffles, get_executed_plan, collect_sorted_tuples

NAN = float("nan")
SPEC = TableSpec("class", identity=["id"], deny_list=["leak", "absent"])


@pytest.fixture
def raw(spark):
    rows = [
        (7, 1.0, "a", "x", "A"),
        (3, 1.0, "a", "x", "A"),
        (4, 1.0, "a", "y", "A"),
        (5, NAN, "NULL", "x", "B"),
        (6, None, None, "x", "B"),
        (8, 1.0, "a ", "x", "A"),
        (1, 1.0, "a", "x", None),
        (2, 1.0, "a", "x", "NULL"),
    ]
    return create_local_df(
        spark, rows, "id long, size double, town string, leak string, class string"
    )


def test_normalizes_only_exact_null_markers_and_non_finite_numbers(spark):
    texts = ["NULL", "null", "NULL ", "NA", "", None]
    numbers = [NAN, float("inf"), float("-inf"), 0.0, -1.0, None]
    df = create_local_df(
        spark, zip(range(6), texts, numbers), "id int, text string, number double"
    )
    assert collect_sorted_tuples(cleaning.normalize_nulls(df)) == [
        (0, None, None),
        (1, "null", None),
        (2, "NULL ", None),
        (3, "NA", 0.0),
        (4, "", -1.0),
        (5, None, None),
    ]


def test_accepts_custom_null_markers(spark):
    df = create_local_df(spark, [("?",), ("it's",), ("NULL",)], "text string")
    assert collect_sorted_tuples(cleaning.normalize_nulls(df, ["?", "it's"])) == [
        (None,),
        (None,),
        ("NULL",),
    ]


def test_deduplicates_before_dropping_deny_listed_columns(raw):
    assert collect_sorted_tuples(cleaning.clean_rows(raw, SPEC, count_as="n")) == [
        (3, 1.0, "a", "A", 2),
        (4, 1.0, "a", "A", 1),
        (5, None, None, "B", 2),
        (8, 1.0, "a ", "A", 1),
    ]


def test_reports_unlabelled_and_duplicate_rows_as_rejected(raw):
    assert collect_sorted_tuples(
        cleaning.find_rejected_rows(raw, SPEC), "id", "reason", "kept_id"
    ) == [
        (1, "unlabelled", None),
        (2, "unlabelled", None),
        (6, "duplicate", 5),
        (7, "duplicate", 3),
    ]


def test_row_hashes_match_only_for_equal_rows(spark):
    row_values = [
        ("ab", "c", 0.0),
        ("a", "bc", 0.0),
        ("a", None, 0.0),
        (None, "a", 0.0),
        ("", "a", 0.0),
        ("a", "", 0.0),
        ("a|1|b", None, 0.0),
        ("a", "b", 0.0),
        ("a", "b", None),
        ("a", "b", -0.0),
    ]
    rows = [(i, *values, "A") for i, values in enumerate(row_values)]
    raw_df = create_local_df(
        spark, rows, "id long, p string, q string, x double, class string"
    )
    assert collect_sorted_tuples(cleaning.find_rejected_rows(raw_df, SPEC)) == [
        (9, "duplicate", 7)
    ]
    for keep_cols in (None, ["class"]):
        assert collect_sorted_tuples(
            cleaning.clean_rows(raw_df, SPEC, keep_cols), "id"
        ) == [(i,) for i in range(9)]


def test_deduplication_keeps_smallest_composite_key(spark):
    df = create_local_df(
        spark, [(2, 1, "A"), (1, 9, "A")], "file int, line int, class string"
    )
    assert collect_sorted_tuples(
        cleaning.drop_duplicate_rows(df, ["file", "line"])
    ) == [(1, 9, "A")]


def test_table_without_identity_gets_unique_surrogate_key(raw):
    spec = TableSpec("class", deny_list=["leak"])
    clean_df = cleaning.clean_rows(raw.drop("id"), spec)
    assert clean_df.count() == clean_df.select(spec.key).distinct().count() == 4


def test_deny_list_is_case_sensitive(raw):
    assert (
        "leak" in cleaning.clean_rows(raw, TableSpec("class", ["id"], ["LEAK"])).columns
    )


@pytest.mark.parametrize(
    "spec",
    [
        TableSpec("absent"),
        TableSpec("CLASS"),
        TableSpec("class", deny_list=["class"]),
        TableSpec("class", identity=["absent"]),
    ],
)
def test_invalid_table_spec_raises(raw, spec):
    with pytest.raises(ValueError):
        cleaning.clean_rows(raw, spec)


def test_nested_columns_raise(raw):
    with pytest.raises(ValueError, match="nested"):
        cleaning.clean_rows(raw.withColumn("days", array(lit(date(2020, 1, 1)))), SPEC)


def test_cleaning_uses_partial_aggregation_and_one_shuffle(raw):
    plan = get_executed_plan(cleaning.clean_rows(raw, SPEC))
    assert count_shuffles(plan) == 1
    assert "partial_min" in plan and "Window" not in plan
