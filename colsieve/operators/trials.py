"""Best trials, rankings, summaries and histories from logs of scored feature subsets.

A trial is one scored subset: `study_id`, `run_id`, `trial_no`, `generation`, `mask_key` and `f1`.
Logs may contain duplicate rows. These do not affect minima or maxima, so only the operators that
count trials incur the cost of deduplication. No operator needs a whole study or run in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    row_number,
    stddev_pop,
    struct,
    when,
)

from colsieve.functions.masks import (
    count_selected,
    fitness,
    is_valid_mask,
    is_valid_score,
    apply_mask,
    is_selected,
)
from colsieve.functions.vectors import name_at
from colsieve.operators.running import with_running_aggregate
from colsieve.operators.sketches import estimate_distinct

RUN_KEY = ("study_id", "run_id")
TRIAL_KEY = (*RUN_KEY, "trial_no")


def with_fitness(scores_df: DataFrame, n_features: int) -> DataFrame:
    """Add `n_selected` (null for an invalid mask) and `fitness` (also null for an invalid F1)."""
    mask, f1 = col("mask_key"), col("f1")
    with_size_df = scores_df.withColumn(
        "n_selected", when(is_valid_mask(mask, n_features), count_selected(mask))
    )
    return with_size_df.withColumn(
        "fitness", when(is_valid_score(f1), fitness(f1, col("n_selected"), n_features))
    )


def filter_valid_scores(scores_df: DataFrame, n_features: int) -> DataFrame:
    """Keep the rows with a valid mask and F1, and add `n_selected` and `fitness`."""
    mask, f1 = col("mask_key"), col("f1")
    return (
        scores_df.filter(is_valid_score(f1) & is_valid_mask(mask, n_features))
        .withColumn("n_selected", count_selected(mask))
        .withColumn("fitness", fitness(f1, col("n_selected"), n_features))
    )


def deduplicate_trials(trials_df: DataFrame, *columns: str) -> DataFrame:
    """Select the trial key and `columns`, and drop duplicate rows."""
    return trials_df.select(*TRIAL_KEY, *columns).distinct()


def best_by_fitness(*columns: str) -> Column:
    """Aggregate the highest fitness and its `columns` to a struct, breaking ties by `columns`."""
    return F.min(struct((-col("fitness")).alias("unfitness"), *columns, "fitness"))


def get_best_trial_per_run(trials_df: DataFrame) -> DataFrame:
    """Return each run's highest-fitness trial (earliest on ties). Supports streaming input."""
    best_trial = best_by_fitness("trial_no", "generation", "mask_key", "f1").alias(
        "winner"
    )
    return (
        trials_df.groupBy(*RUN_KEY)
        .agg(best_trial)
        .select(*RUN_KEY, "winner.*")
        .drop("unfitness")
    )


def mark_study_best(best_trials_df: DataFrame) -> DataFrame:
    """Add a `study_best` flag marking each study's highest-fitness run (earliest on ties)."""
    best_runs_df = (
        best_trials_df.groupBy("study_id")
        .agg(best_by_fitness("run_id")["run_id"])
        .toDF("_study", "_run")
    )
    # Joining on the full run key distributes a large study across all tasks. A null-safe join adds
    # no null filter to either side, so both can reuse the shuffle of `best_trials_df`.
    is_best = equal_null("study_id", "_study") & equal_null("run_id", "_run")
    return (
        best_trials_df.join(best_runs_df, is_best, "left")
        .withColumn("study_best", is_best)
        .drop(*best_runs_df.columns)
    )


def get_best_mask(trials_df: DataFrame) -> str | None:
    """Return the highest-fitness trial's mask (earliest on ties), or None for empty input."""
    return trials_df.agg(best_by_fitness(*TRIAL_KEY, "mask_key")["mask_key"]).first()[0]


def summarize_studies(
    best_trials_df: DataFrame, feature_names: Sequence[str] | None = None
) -> DataFrame:
    """Return each study's run count, best run, and fitness mean and standard deviation across runs.

    If `feature_names` is given, `chosen_features` lists the features selected by the best mask.
    """
    best = col("best")
    all_equal = F.min("fitness") == F.max("fitness")
    stats_df = best_trials_df.groupBy("study_id").agg(
        count("*").alias("runs"),
        best_by_fitness("run_id", "mask_key").alias("best"),
        # Prevent rounding error from giving a mean above the max or a nonzero stddev on ties.
        least(avg("fitness"), F.max("fitness")).alias("mean_fitness"),
        when(all_equal, 0.0).otherwise(stddev_pop("fitness")).alias("std_fitness"),
    )
    summary_df = stats_df.select(
        "study_id",
        "runs",
        best["run_id"].alias("best_run_id"),
        best["mask_key"].alias("best_mask"),
        best["fitness"].alias("best_fitness"),
        "mean_fitness",
        "std_fitness",
        count_selected(best["mask_key"]).alias("n_selected"),
    )
    if feature_names is None:
        return summary_df
    selected_features = apply_mask(lit(list(feature_names)), col("best_mask"))
    return summary_df.withColumn("chosen_features", array_join(selected_features, ","))


def selection_frequency(
    best_trials_df: DataFrame, by: Sequence[str], n_features: int
) -> DataFrame:
    """Return the count and fraction of each group's best trials that select each feature."""
    selection_counts = array(
        [count_if(is_selected(col("mask_key"), i)) for i in range(n_features)]
    )
    return (
        best_trials_df.groupBy(*by)
        .agg(count("*").alias("runs"), selection_counts.alias("holding"))
        .select(*by, "runs", posexplode("holding").alias("feature_idx", "n_winners"))
        .withColumn("selection_frequency", col("n_winners") / greatest("runs", lit(1)))
        .drop("runs")
    )


def rank_features(
    best_trials_df: DataFrame, by: Sequence[str], feature_names: Sequence[str]
) -> DataFrame:
    """Return `selection_frequency` with `feature_name` and `rank_no`, breaking ties by index."""
    rank_window = Window.partitionBy(*by).orderBy(desc("n_winners"), "feature_idx")
    return selection_frequency(best_trials_df, by, len(feature_names)).select(
        *by,
        "feature_idx",
        name_at(feature_names, "feature_idx").alias("feature_name"),
        "n_winners",
        "selection_frequency",
        row_number().over(rank_window).alias("rank_no"),
    )


def get_top_subsets(trials_df: DataFrame, top: int = 10) -> DataFrame:
    """Return each study's `top` distinct masks by fitness, and how many runs evaluated each."""
    masks_df = trials_df.groupBy("study_id", "mask_key").agg(
        F.max("fitness").alias("fitness"), count_distinct("run_id").alias("n_runs")
    )
    # Spark applies the limit before the shuffle, so each task sends at most `top` rows per study.
    rank_window = Window.partitionBy("study_id").orderBy(desc("fitness"), "mask_key")
    rank_no = row_number().over(rank_window).alias("rank_no")
    return masks_df.select("study_id", rank_no, "mask_key", "fitness", "n_runs").filter(
        col("rank_no") <= top
    )


def size_tradeoff(trials_df: DataFrame) -> DataFrame:
    """Return the best F1 per study and subset size, and whether it is on the Pareto frontier."""
    best_mask = min_by("mask_key", struct(-col("f1"), "mask_key"))
    size_stats_df = (
        trials_df.filter(col("n_selected") > 0)
        .groupBy("study_id", "n_selected", "mask_key")
        .agg(F.max("f1").alias("f1"))
        .groupBy("study_id", "n_selected")
        .agg(
            count("*").alias("n_masks"),
            F.max("f1").alias("best_f1"),
            best_mask.alias("best_mask"),
        )
    )
    size_window = Window.partitionBy("study_id").orderBy("n_selected")
    best_smaller_f1 = F.max("best_f1").over(
        size_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return size_stats_df.withColumn(
        "on_frontier", coalesce(col("best_f1") > best_smaller_f1, lit(True))
    )


def search_histories(trials_df: DataFrame) -> DataFrame:
    """Return `n_trials`, the best subset so far and whether it improved, per run and generation."""
    generations_df = (
        deduplicate_trials(trials_df, "generation", "mask_key", "fitness")
        .groupBy(*RUN_KEY, "generation")
        .agg(
            count("*").alias("n_trials"),
            best_by_fitness("generation", "trial_no", "mask_key").alias("best"),
        )
    )
    # Including `n_trials` lets both passes of `with_running_aggregate` reuse the same shuffle.
    generation_stats = struct("best", "n_trials")
    running_best = col("through.best")
    return with_running_aggregate(
        generations_df, RUN_KEY, "generation", generation_stats, F.min
    ).select(
        *RUN_KEY,
        "generation",
        "n_trials",
        running_best["fitness"].alias("best_fitness"),
        running_best["mask_key"].alias("best_mask"),
        (running_best["generation"] == col("generation")).alias("gained"),
    )


def estimate_coverage(trials_df: DataFrame) -> DataFrame:
    """Return each study's trial count, approximate distinct mask count and mask reuse rate."""
    counts_df = (
        deduplicate_trials(trials_df, "mask_key")
        .groupBy("study_id")
        .agg(
            count("*").alias("n_trials"),
            estimate_distinct(col("mask_key")).alias("masks"),
        )
    )
    n_masks = least("masks", "n_trials")
    return counts_df.select(
        "study_id",
        "n_trials",
        n_masks.alias("masks_estimate"),
        (1 - n_masks / col("n_trials")).alias("reuse_share"),
    )


def deduplicate_scores(scores_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first `f1` per study and mask according to `order_by` (lowest F1 on ties)."""
    first_f1 = F.min(struct(*order_by, "f1"))["f1"]
    return scores_df.groupBy("study_id", "mask_key").agg(first_f1.alias("f1"))
