"""Tests for best trials, feature rankings and search histories computed from trial logs."""

from pathlib import Path

import pytest
from pytest import approx
from colsieve.bounded import create_local_df
from colsieve.functions.masks import compute_fitness
from colsieve.operators import trials
from colsieve.plans import trials as jobs
from colsieve.shared_folder import output_folder
from tests.helpers import get_executed_plan, collect_sorted_tuples

SCHEMA = "study_id long, run_id long, trial_no int, generation int, mask_key string, f1 double"
FEATURES = ["age", "state", "income"]
TRIAL_LOG = [
    (1, 1, 0, 0, "111", 0.5),
    (1, 1, 2, 1, "011", 0.8),
    (1, 1, 1, 1, "110", 0.8),
    (1, 1, 1, 1, "110", 0.8),
    (1, 1, 3, 3, "101", 0.8),
    (1, 2, 0, 0, "100", 0.6),
    (2, 1, 0, 0, "000", 1.0),
    (2, 2, 0, 0, "000", 0.3),
    (3, 1, 0, 0, "1x0", 0.9),
]
WINNING, SECOND = 0.72 + 0.1 / 3, 0.54 + 0.2 / 3


@pytest.fixture
def usable(spark):
    return trials.filter_valid_scores(create_local_df(spark, TRIAL_LOG, SCHEMA), 3)


def test_fitness_balances_f1_and_subset_size(spark):
    scores = [("1010101010", 0.8), ("0000000000", 1.0), ("1111111111", 0.0)]
    fitness_df = trials.with_fitness(
        create_local_df(spark, scores, "mask_key string, f1 double"), 10
    )
    actual = [row.fitness for row in fitness_df.collect()]
    assert (
        actual == [compute_fitness(*score) for score in scores] == approx([0.77, 0, 0])
    )


def test_invalid_masks_and_scores_have_null_fitness(spark):
    invalid_masks = [
        (mask, 0.5)
        for mask in (None, "", "10", "1010", "10 ", "10\n", "101\n", "1x1", "1é")
    ]
    invalid_scores = [("101", f1) for f1 in (None, float("nan"), -0.1, 1.1)]
    df = create_local_df(
        spark, invalid_masks + invalid_scores, "mask_key string, f1 double"
    )
    assert trials.filter_valid_scores(df, 3).count() == 0
    actual = collect_sorted_tuples(trials.with_fitness(df, 3), "n_selected", "fitness")
    assert actual == [(None, None)] * len(invalid_masks) + [(2, None)] * len(
        invalid_scores
    )


def test_ties_are_broken_by_earliest_trial_and_run(usable):
    best_trials_df = trials.mark_study_best(trials.get_best_trial_per_run(usable))
    assert collect_sorted_tuples(
        best_trials_df, "study_id", "run_id", "mask_key", "study_best"
    ) == [
        (1, 1, "110", True),
        (1, 2, "100", False),
        (2, 1, "000", True),
        (2, 2, "000", False),
    ]
    assert trials.get_best_mask(usable) == "110"
    assert trials.get_best_mask(usable.limit(0)) is None


def test_ranking_includes_unselected_features(usable):
    ranking_df = trials.rank_features(
        trials.get_best_trial_per_run(usable), ["study_id"], FEATURES
    )
    assert collect_sorted_tuples(
        ranking_df, "study_id", "rank_no", "feature_name", "selection_frequency"
    ) == [
        (1, 1, "age", 1.0),
        (1, 2, "state", 0.5),
        (1, 3, "income", 0.0),
        (2, 1, "age", 0.0),
        (2, 2, "state", 0.0),
        (2, 3, "income", 0.0),
    ]


def test_history_updates_best_mask_only_on_strict_improvement(usable):
    history_df = trials.search_histories(usable).filter("study_id = 1 AND run_id = 1")
    assert collect_sorted_tuples(
        history_df, "generation", "n_trials", "best_mask", "gained"
    ) == [
        (0, 1, "111", True),
        (1, 2, "110", True),
        (3, 1, "110", False),
    ]


def test_pareto_frontier_excludes_larger_subsets_with_equal_f1(spark):
    scores = [("100", 0.6), ("110", 0.6), ("011", 0.6), ("111", 0.7)]
    trial_log = [(1, 1, trial_no, 0, *score) for trial_no, score in enumerate(scores)]
    tradeoff_df = trials.size_tradeoff(
        trials.filter_valid_scores(create_local_df(spark, trial_log, SCHEMA), 3)
    )
    assert collect_sorted_tuples(
        tradeoff_df, "n_selected", "n_masks", "best_mask", "on_frontier"
    ) == [
        (1, 1, "100", True),
        (2, 2, "011", False),
        (3, 1, "111", True),
    ]


def test_top_subsets_limit_is_applied_before_shuffle(usable):
    top_subsets_df = trials.get_top_subsets(usable, top=2)
    actual = collect_sorted_tuples(top_subsets_df, "study_id", "mask_key", "n_runs")
    assert actual == [(1, "011", 1), (1, "101", 1), (2, "000", 2)]
    assert "row_number(), 2, Partial" in get_executed_plan(top_subsets_df)


def test_ranking_job_overwrites_same_output_path(spark, data_dir):
    row_counts = [jobs.write_ranking(spark, data_dir).count() for _ in range(2)]
    output_df = spark.read.csv(
        f"{output_folder(spark, 'ranking')}/ranking.csv", header=True
    )
    assert row_counts == [output_df.count()] * 2
