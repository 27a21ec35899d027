"""Tests for selection probabilities, roulette-wheel selection and stratified sampling."""

import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from colsieve.bounded import create_local_df
from colsieve.operators import sampling
from colsieve.plans import trials
from colsieve.plans.trials_sql import BEST_TRIALS_CTES
from tests.helpers import (
    count_shuffles,
    get_executed_plan,
    run_sql,
    collect_sorted_tuples,
)


def scored(spark, scores):
    return create_local_df(spark, enumerate(scores), "id int, score double")


@pytest.mark.parametrize(
    ("scores", "chances"),
    [
        ([1.0, 2.0, 4.0], [0, 1 / 4, 3 / 4]),
        ([5.0, 5.0, 5.0], [1 / 3] * 3),
        ([0.7, 0.7, np.nextafter(0.7, 1)], [0, 0, 1]),
    ],
)
def test_probability_is_proportional_to_score_above_minimum(spark, scores, chances):
    df = sampling.with_probability(
        scored(spark, scores), "score", by=[], spread_by=col("id")
    )
    assert [row[-1] for row in collect_sorted_tuples(df)] == approx(chances)


@pytest.mark.parametrize(
    ("scores", "taken"),
    [
        ([1.0, 2.0, 4.0, 1.0], [0, 1, 2, 2]),
        ([5.0, 5.0, 5.0, 5.0], [0, 0, 1, 3]),
        ([3.0], [0, 0, 0, 0]),
    ],
)
def test_selects_first_row_whose_cumulative_probability_reaches_draw(
    spark, scores, taken
):
    draws = enumerate([0.0, 0.25, 0.26, 1 - 2**-53])
    draws_df = create_local_df(spark, draws, "draw_no long, spin double")
    sample_df = sampling.roulette_sample(
        scored(spark, scores), ["id"], "score", draws_df
    )
    assert [row[-1] for row in collect_sorted_tuples(sample_df)] == taken


def test_score_weights_uses_one_scan_and_one_join(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = get_executed_plan(trials.score_weights(spark, data_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (plan.count("FileScan"), plan.count("Join "), count_shuffles(plan)) == (
        1,
        1,
        5,
    )


def test_roulette_sample_of_empty_input_is_empty(spark):
    assert sampling.roulette_sample(scored(spark, []), ["id"], "score").count() == 0


def test_weighted_sample_matches_inverse_cdf_reference(spark, data_dir):
    population = run_sql(
        data_dir,
        f"WITH {BEST_TRIALS_CTES} FROM trials ORDER BY study_id, run_id, trial_no",
    )
    population = population.to_pandas()
    key_cols = ["study_id", "run_id", "trial_no"]
    weights = (population.fitness - population.fitness.min()).to_numpy()
    sample_pdf = (
        trials.weighted_sample(spark, data_dir).toPandas().sort_values("draw_no")
    )
    assert sample_pdf.draw_no.tolist() == list(range(1, len(population) + 1))
    expected_pdf = population.iloc[
        np.searchsorted(weights.cumsum() / weights.sum(), sample_pdf.spin)
    ]
    assert (sample_pdf[key_cols].to_numpy() == expected_pdf[key_cols].to_numpy()).all()
    max_cdf_deviation = np.abs(
        np.sort(sample_pdf.spin) - np.arange(len(sample_pdf)) / len(sample_pdf)
    ).max()
    assert max_cdf_deviation < 2 / np.sqrt(len(sample_pdf))


def test_small_strata_are_sampled_at_higher_rate(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 30, 'rare', 'common') AS y")
    sample_df = sampling.stratified_sample(df, ["y"], ["id"], fraction=0.1, at_least=50)
    assert collect_sorted_tuples(sample_df.groupBy("y").count()) == [
        ("common", approx(2000, rel=0.1)),
        ("rare", 30),
    ]
