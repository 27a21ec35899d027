"""Tests for exact profiling on small tables and the error bounds of approximate profiling."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from colsieve.bounded import create_local_df
from colsieve.operators import profiling, sketches
from colsieve.operators.cleaning import TableSpec, normalize_nulls
from colsieve.plans import profiles
from colsieve.plans.profiles_sql import RAW_CELLS_CTES
from tests.helpers import get_executed_plan, run_sql, collect_sorted_tuples

SPEC = TableSpec("class", identity=["id"])


@pytest.fixture(scope="module")
def columns(data_dir):
    """Return the non-null values of each column in the records table, as strings and numbers."""
    query = f"""{RAW_CELLS_CTES}
        SELECT column_name, list(txt) FILTER (txt IS NOT NULL) AS texts,
            list(num) FILTER (num IS NOT NULL) AS numbers
        FROM cells GROUP BY column_name
    """
    return {row["column_name"]: row for row in run_sql(data_dir, query).to_pylist()}


def test_one_non_numeric_value_makes_column_categorical(spark):
    edge_cases = {
        "gap": "NULL",
        "signed": "-1.50",
        "word": "unknown",
        "blank": " 1",
        "exponent": "1e3",
        "empty": "",
        "newline": "1\n",
        "other_digits": "١",
    }
    schema = ", ".join(f"{name} string" for name in edge_cases)
    df = create_local_df(spark, [["7"] * len(edge_cases), edge_cases.values()], schema)
    kinds = profiling.column_kinds(normalize_nulls(df), list(edge_cases)).collect()
    assert {row.column_name for row in kinds if row.kind == "numeric"} == {
        "gap",
        "signed",
    }


def test_infers_kinds_of_boolean_date_and_all_null_columns(spark):
    schema = "flag boolean, day date, nothing string"
    df = create_local_df(spark, [(True, date(2020, 1, 1), None)], schema)
    assert collect_sorted_tuples(profiling.column_kinds(df, df.columns)) == [
        ("day", 1, 0, "categorical"),
        ("flag", 1, 1, "numeric"),
        ("nothing", 0, 0, "numeric"),
    ]


def test_half_null_column_is_not_dropped(spark):
    rows = [(1, 1, 1), (None, 2, 2), (None, None, 3), (None, None, 4)]
    df = create_local_df(spark, rows, "mostly_empty int, half int, full int")
    dense_df, null_stats_df = profiling.drop_sparse_columns(df, df.columns)
    assert dense_df.columns == ["half", "full"]
    assert collect_sorted_tuples(
        null_stats_df.filter("too_sparse"), "column_name", "n_filled"
    ) == [("mostly_empty", 1)]


def test_report_rounds_half_to_even(spark):
    null_counts = {"one": 1, "three": 3, "five": 5, "none": 0}
    raw_df = spark.range(2000).selectExpr(
        "id",
        "CASE WHEN id < 2 THEN 'NULL' WHEN id < 1001 THEN 'b' ELSE 'a' END AS class",
        *(f"if(id < {n}, NULL, 1) AS {name}" for name, n in null_counts.items()),
    )
    assert collect_sorted_tuples(profiling.exploratory_report(raw_df, SPEC)) == [
        ("class", "NULL", 2, None, 3),
        ("class", "a", 999, None, 1),
        ("class", "b", 999, None, 2),
        ("missing", "class", 2, 0.1, 3),
        ("missing", "five", 5, 0.2, 1),
        ("missing", "one", 1, 0.0, 4),
        ("missing", "three", 3, 0.2, 2),
        ("shape", "columns", 5, None, 2),
        ("shape", "rows", 2000, None, 1),
    ]


def test_reports_shape_of_empty_table(spark):
    raw_df = create_local_df(spark, [], "id long, x double, class string")
    report_df = profiling.exploratory_report(raw_df, SPEC)
    assert collect_sorted_tuples(report_df, "item", "n", "rank_no") == [
        ("columns", 2, 2),
        ("rows", 0, 1),
    ]
    assert collect_sorted_tuples(profiling.table_shape(raw_df, SPEC)) == [
        (0, 2, 0, 0, 1, 0)
    ]


@pytest.mark.parametrize("job", [profiles.exploratory_report, profiles.table_shape])
def test_profile_scans_once(spark, data_dir, job):
    assert get_executed_plan(job(spark, data_dir)).count("FileScan") == 1


def test_approx_medians_are_within_rank_error_bound(spark, data_dir, columns):
    for row in profiles.approx_medians(spark, data_dir).collect():
        numbers = np.array(columns[row.column_name]["numbers"])
        assert row[1:4] == (len(numbers), numbers.min(), numbers.max())
        max_side_count = max(
            (numbers < row.median_estimate).sum(), (numbers > row.median_estimate).sum()
        )
        assert max_side_count <= 0.501 * len(numbers) + 1


def test_approx_modes_are_within_frequency_error_bound(spark, data_dir, columns):
    for row in profiles.approx_modes(spark, data_dir).collect():
        counts = Counter(columns[row.column_name]["texts"])
        assert row.n_values == counts.total() and row.mode_estimate in counts
        assert max(counts.values()) - counts[row.mode_estimate] <= 0.001 * row.n_values
        assert (
            abs(row.count_estimate - counts[row.mode_estimate]) <= 0.001 * row.n_values
        )


def test_approx_dictionary_sizes_are_within_tolerance(spark, data_dir, columns):
    for row in profiles.approx_dictionary_sizes(spark, data_dir).collect():
        texts = columns[row.column_name]["texts"] or []
        assert row.n_values == len(texts) and (row.distinct_estimate == 0) == (
            not texts
        )
        assert row.distinct_estimate == pytest.approx(len(set(texts)), rel=0.05, abs=2)


def test_sketches_handle_cardinality_above_capacity(spark):
    df = spark.range(200_000, numPartitions=4).selectExpr(
        "string(id) AS all_different",
        "if(id % 100 = 0, 'common', string(id)) AS one_common",
        "if(id % 10 = 0, '', NULL) AS empty_text",
        "string(NULL) AS nothing",
    )
    modes = {
        row.column_name: row
        for row in sketches.estimate_modes(df, df.columns).collect()
    }
    assert modes["all_different"].mode_estimate.isdigit()
    assert modes["all_different"].count_estimate == pytest.approx(1, abs=200)
    assert modes["one_common"][2:] == ("common", pytest.approx(2000, abs=200))
    assert modes["empty_text"][1:] == (20_000, "", 20_000)
    assert modes["nothing"][1:] == (0, None, None)
    sizes = sketches.estimate_dictionary_sizes(df, df.columns).collect()
    assert [row.distinct_estimate for row in sizes] == pytest.approx(
        [200_000, 198_001, 1, 0], 0.05
    )
