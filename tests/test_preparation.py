"""Tests for imputation, categorical encoding and scaling, individually and as a fitted pipeline."""

from datetime import UTC, datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from colsieve.bounded import create_local_df
from colsieve.operators import categories, numeric
from colsieve.operators.cleaning import TableSpec
from colsieve.operators.preparation import (
    Preparation,
    clean_table,
    fit_preparation,
    prepare,
    prepare_and_split,
)
from colsieve.operators.profiling import table_shape
from colsieve.plans import preparation as jobs
from colsieve.plans.preparation_sql import FEATURE_VALUES
from tests.helpers import (
    assert_same_table,
    count_shuffles,
    get_executed_plan,
    run_sql,
    collect_sorted_tuples,
)

NAN = float("nan")
SPEC = TableSpec("class", identity=["id"])
SCHEMA = "id long, age double, state string, income string, class string"
PATIENTS = [
    (0, 20.0, "north", "100", "T2"),
    (1, 40.0, "south", "500", "T10"),
    (2, 99.0, "west", "900", None),
    (3, NAN, None, "NULL", "T2"),
    (4, 60.0, "north", "200", "T10"),
    (5, 30.0, "south", "300", "T2"),
    (6, 20.0, "north", "100", "T2"),
]


@pytest.fixture(scope="module")
def patients(spark):
    return create_local_df(spark, PATIENTS, SCHEMA).withColumn(
        "rare", expr("if(id = 4, 1, NULL)")
    )


@pytest.fixture(scope="module")
def fitted(patients):
    return fit_preparation(clean_table(patients, SPEC))


def test_medians_are_exact_for_edge_case_distributions(spark):
    rng = np.random.default_rng(1)
    size = 30_000
    signs = rng.choice([-1, 1, 1], size)
    values = {
        "smooth": rng.normal(size=size),
        "nearly_equal": 1e9 + rng.integers(0, 5000, size) * 2.0**-23,
        "all_magnitudes": signs * 10 ** rng.uniform(-320, 308, size),
        "one_third_equal": np.where(rng.random(size) < 1 / 3, 0.5, rng.random(size)),
        "far_apart": np.repeat([-1e300, 1e300], size // 2),
        "zeros": rng.choice([-0.0, 0.0, 5e-324], size),
        "with_gaps": np.where(np.arange(size) % 7, rng.exponential(size=size), np.nan),
    }
    table = pa.table(
        {name: pa.array(array, from_pandas=True) for name, array in values.items()}
    )
    stats = numeric.compute_numeric_stats(spark.createDataFrame(table), list(values))
    for name, array in values.items():
        expected = numeric.NumericStats(
            np.nanmin(array), np.nanmax(array), np.nanmedian(array)
        )
        assert stats[name] == expected, name


def test_median_of_integers_can_be_fractional(spark):
    df = create_local_df(
        spark, [(n, None) for n in (1, 2, 3, 4, None)], "n int, nothing int"
    )
    imputed_df = numeric.impute_median(df, ["n", "nothing"])
    assert collect_sorted_tuples(imputed_df) == [
        (n, None) for n in (1.0, 2.0, 2.5, 3.0, 4.0)
    ]


def test_scaling_zeroes_constants_and_keeps_nulls(spark):
    rows = [(-2, 7, True, None), (0, 7, False, None), (6, None, None, None)]
    df = create_local_df(
        spark, rows, "x int, constant int, flag boolean, nothing double"
    )
    assert collect_sorted_tuples(numeric.minmax_scale(df, df.columns)) == [
        (0.0, 0.0, 1.0, None),
        (0.25, 0.0, 0.0, None),
        (1.0, None, None, None),
    ]


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    texts = ["b", "b", "a", "a", "", None, None, None]
    df = create_local_df(
        spark, [(text, None) for text in texts], "text string, nothing string"
    )
    imputed_df = categories.impute_mode(df, df.columns)
    counts = collect_sorted_tuples(imputed_df.groupBy(df.columns).count())
    assert counts == [("", None, 1), ("a", None, 5), ("b", None, 2)]


@pytest.mark.parametrize(
    ("constant_bytes", "broadcast_bytes", "joins"),
    [(10**6, 10**6, 0), (2000, 10**6, 1), (0, 2000, 1 + 3), (0, 0, 3 + 3)],
)
def test_encoding_uses_code_point_order_for_every_lookup_strategy(
    spark, monkeypatch, constant_bytes, broadcast_bytes, joins
):
    monkeypatch.setattr(categories, "CONSTANT_BYTES", constant_bytes)
    texts = ["10", "2", "", "Z", "a", "é", "é", "ｚ", "\U0001d4cf", None]
    rows = [
        (i, texts[i % 10], "hot" if i % 3 == 0 else f"v{i % 1000}") for i in range(3000)
    ]
    df = create_local_df(spark, rows, "id long, few string, many string")
    dictionary = categories.fit_dictionary(df, ["few", "many"], broadcast_bytes)
    encoded_df = categories.encode_categories(df, ["few", "many"], ["id"], dictionary)
    few_vocab = sorted(texts[:-1])
    many_vocab = sorted({row[2] for row in rows})
    assert collect_sorted_tuples(encoded_df) == [
        (i, few_vocab.index(a or ""), many_vocab.index(b)) for i, a, b in rows
    ]
    assert (
        get_executed_plan(encoded_df).count("Join")
        - get_executed_plan(encoded_df).count("Join [feature")
        == joins
    )
    assert dictionary.mode_codes() == {"few": 0, "many": many_vocab.index("hot")}
    totals_df = dictionary.entries.groupBy("feature").sum("n_rows")
    assert collect_sorted_tuples(totals_df) == [("few", 3000), ("many", 3000)]


def test_classes_are_sorted_as_strings(spark):
    assert categories.find_classes(
        create_local_df(spark, [(2,), (10,)], "y int"), "y"
    ) == ["10", "2"]


def test_prepare_end_to_end(patients):
    prepared_df, preparation = prepare(patients, SPEC)
    assert preparation.features == ["age", "state", "income"]
    assert preparation.classes == ["T10", "T2"]
    assert collect_sorted_tuples(prepared_df) == [
        (0, 1, [0.0, 0.0, 0.0]),
        (1, 0, [0.5, 1.0, 1.0]),
        (3, 1, [0.375, 0.0, 0.375]),
        (4, 0, [1.0, 0.0, 0.25]),
        (5, 1, [0.25, 1.0, 0.5]),
    ]


def test_new_rows_are_imputed_with_fitted_values_and_not_clipped(
    spark, fitted, tmp_path
):
    fitted.save(str(tmp_path))
    loaded = Preparation.load(spark, str(tmp_path))
    new_rows = [(1, 100.0, "west", "lots", "T3"), (2, None, "south", "-300", "T2")]
    assert collect_sorted_tuples(
        loaded.transform(create_local_df(spark, new_rows, SCHEMA), ["id"])
    ) == [
        (1, None, 2, [2.0, 0.0, 0.375]),
        (2, 1, 0, [0.375, 1.0, -1.0]),
    ]
    assert collect_sorted_tuples(loaded.column_table()) == collect_sorted_tuples(
        fitted.column_table()
    )


def test_transform_requires_features_but_not_target(patients, fitted):
    assert (
        fitted.transform(patients.drop("class", "rare"), ["id"]).first().label is None
    )
    with pytest.raises(ValueError, match="age"):
        fitted.transform(patients.drop("age"), ["id"])


def test_non_numeric_value_in_unlabelled_row_makes_column_categorical(patients):
    mixed_df = patients.withColumn("income", expr("if(id = 2, 'none', income)"))
    assert clean_table(mixed_df, SPEC).numeric == {"age", "rare"}


def test_numeric_column_can_be_declared_categorical(patients):
    _, preparation = prepare(patients, TableSpec("class", ["id"], categorical=["age"]))
    assert (preparation.columns[0].kind, preparation.columns[0].n_categories) == (
        "categorical",
        4,
    )


def test_prepare_handles_special_column_names_and_types(spark):
    timestamps = [
        datetime(2021, 1, 1, 0, 0, 0, micros, UTC) for micros in (500_000, 450_000, 0)
    ]
    rows = [(ts, Decimal(i), "cab"[i], i, i % 2) for i, ts in enumerate(timestamps)]
    schema = "`a.b c` timestamp, `back``tick` decimal, class_name string, features int, label int"
    prepared_df, preparation = prepare(
        create_local_df(spark, rows, schema), TableSpec("label")
    )
    assert preparation.features == ["a.b c", "back`tick", "class_name", "features"]
    assert collect_sorted_tuples(prepared_df, "features", "label") == [
        ([0.0, 1.0, 0.5, 1.0], 0),
        ([0.5, 0.5, 0.0, 0.5], 1),
        ([1.0, 0.0, 1.0, 0.0], 0),
    ]


def test_table_without_labelled_rows_yields_empty_output(patients):
    unlabelled_df = patients.where("class IS NULL")
    prepared_df, preparation = prepare_and_split(unlabelled_df, SPEC)
    assert (prepared_df.count(), preparation.classes) == (0, [])
    assert preparation.features == SPEC.candidates(patients)
    assert (
        len(preparation.features) == table_shape(unlabelled_df, SPEC).first().n_features
    )
    assert set(preparation.transform(patients, []).first().features) == {None}


def test_feature_can_be_named_label(spark):
    schema = "id int, label int, label_feature int, class string"
    raw_df = create_local_df(spark, [(1, 5, 3, "a"), (2, 4, 7, "b")], schema)
    prepared_df, preparation = prepare(raw_df, TableSpec("class", ["id"]))
    wide_df = preparation.as_columns(prepared_df)
    assert wide_df.columns == ["id", "label", "label_feature_feature", "label_feature"]
    assert collect_sorted_tuples(wide_df, *wide_df.columns) == [
        (1, 0, 1.0, 0.0),
        (2, 1, 0.0, 1.0),
    ]
    with pytest.raises(ValueError, match="rename"):
        preparation.transform(raw_df, keep=["label"])


def test_transform_with_small_dictionaries_needs_no_shuffle_join_or_udf(
    spark, tmp_path
):
    category_exprs = [f"'v' || id % {n} AS c{n}" for n in (3, 50, 70, 90)]
    raw_df = spark.range(500).selectExpr("id", "id % 2 AS class", *category_exprs)
    table = clean_table(raw_df, SPEC)
    fit_preparation(table).save(str(tmp_path))
    plan = get_executed_plan(
        Preparation.load(spark, str(tmp_path)).transform(table.rows, ["id"])
    )
    assert count_shuffles(plan) == 0 and "Python" not in plan and "Arrow" not in plan
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_fit_on_train_ignores_held_out_rows(spark):
    raw_df = spark.range(200).selectExpr(
        "id", "id * id AS x", "'v' || id AS name", "id % 2 AS class"
    )
    prepared_df, _ = prepare_and_split(raw_df, SPEC, fit_on_train=True)
    rows = prepared_df.collect()
    train_ids = [row.id for row in rows if row.split_name == "train"]
    train_vocab = sorted(f"v{i}" for i in train_ids)
    for row in rows:
        code = train_vocab.index(f"v{row.id}") if row.id in train_ids else 0
        x = (row.id**2 - min(train_ids) ** 2) / (
            max(train_ids) ** 2 - min(train_ids) ** 2
        )
        assert row.features == pytest.approx([x, code / 139])


def test_training_records_are_scaled_to_unit_range(spark, data_dir):
    prepared_pdf = jobs.prepare_on_training_rows(spark, data_dir).toPandas()
    train_pdf = (
        prepared_pdf[prepared_pdf.split_name == "train"]
        .iloc[:, 3:]
        .dropna(axis=1, how="all")
    )
    assert len(train_pdf) == len(prepared_pdf) * 7 // 10 and not prepared_pdf[
        train_pdf.columns
    ].isna().any(axis=None)
    assert (train_pdf.min() == 0).all() and train_pdf.max().isin([0, 1]).all()


def test_split_summary_reconciles_with_overall_totals(spark, data_dir):
    summary_df = jobs.prepare_and_split(spark, data_dir)
    query = f"""
        SELECT label, feature_idx, feature, count(*) AS n, avg(feature_value) AS mean_all,
            mean_all AS weighted
        FROM ({FEATURE_VALUES}) GROUP BY label, feature_idx, feature
    """
    weighted_sum_expr = " + ".join(
        f"n_{name} * coalesce(mean_{name}, 0)" for name in ("train", "val", "test")
    )
    totals_df = summary_df.selectExpr(
        "label",
        "feature_idx",
        "feature",
        "n_train + n_val + n_test AS n",
        "mean_all",
        f"({weighted_sum_expr}) / n AS weighted",
    )
    assert_same_table(totals_df.toArrow(), run_sql(data_dir, query))
