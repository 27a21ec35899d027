"""Analyses of the search trial log: best trials, rankings, trade-offs and search histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright

from colsieve import study
from colsieve.operators import sampling, trials
from colsieve.operators.trials import RUN_KEY, TRIAL_KEY
from colsieve.plans.catalog import N_FEATURES, feature_names, table, load_valid_trials
from colsieve.shared_folder import new_folder_path, output_folder
from colsieve.sources.outputs import sort_by_rank, publish_in_place
from colsieve.sources.stores import ScoreStore

STUDY_KEY = ["study_id"]


def penalized_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's fitness: its F1 penalized by the number of selected features.

    Returns one row per trial. The fitness is null where the mask or the F1 is invalid.
    """
    scored_df = trials.with_fitness(table(spark, data_dir, "subset_trials"), N_FEATURES)
    return trials.deduplicate_trials(scored_df, "n_selected", "fitness")


def best_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial of each run, flagging the best one in each study."""
    return trials.mark_study_best(load_best_trials(spark, data_dir))


def elite_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's top ten distinct subsets by fitness, in case the best is impractical."""
    return trials.get_top_subsets(load_valid_trials(spark, data_dir), top=10)


def size_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best F1 per study and subset size, showing the cost of using fewer features.

    A size is `on_frontier` if it outperforms every smaller size.
    """
    return trials.size_tradeoff(load_valid_trials(spark, data_dir))


def search_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's best subset so far across generations.

    Returns one row per run and generation with at least one trial.
    """
    return trials.search_histories(load_valid_trials(spark, data_dir))


def selection_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each study's best trials that select each feature."""
    return trials.selection_frequency(
        load_best_trials(spark, data_dir), STUDY_KEY, N_FEATURES
    )


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a global feature ranking from the best trials of all studies."""
    return trials.rank_features(
        load_best_trials(spark, data_dir), [], feature_names(spark, data_dir)
    )


def fitness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's mean and standard deviation of best fitness, to show run consistency."""
    summary_df = trials.summarize_studies(load_best_trials(spark, data_dir))
    return summary_df.select("study_id", "runs", "mean_fitness", "std_fitness")


def write_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each study's feature ranking as CSV, based on agreement between independent runs.

    Returns the rows as read back: one per study and feature, including features never selected.
    They are written to `ranking.csv` under `output` and overwritten on a rerun.
    """
    ranking_df = trials.rank_features(
        load_best_trials(spark, data_dir), STUDY_KEY, feature_names(spark, data_dir)
    )
    tables = {"ranking.csv": sort_by_rank(ranking_df, STUDY_KEY)}
    return publish_in_place(output or output_folder(spark, "ranking"), tables)[
        "ranking.csv"
    ]


def write_study_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one row per study: run count, best subset's feature names and fitness statistics."""
    summary_df = trials.summarize_studies(
        load_best_trials(spark, data_dir), feature_names(spark, data_dir)
    )
    output = output or output_folder(spark, "summary")
    return publish_in_place(output, {"summary": summary_df})["summary"]


def consolidate_studies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the summaries, rankings and convergence curves of all completed studies together.

    Returns the summaries as read back, one per study. A rerun overwrites the tables under `output`.
    """
    trials_df = table(spark, data_dir, "subset_trials")
    features = feature_names(spark, data_dir)
    return study.consolidate(
        trials_df, features, output or output_folder(spark, "studies")
    )["summary"]


def merge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logged scores into the score store, which keeps one score per study and mask.

    The earliest stored score takes precedence, followed by that of the earliest trial. Returns the
    store's contents, including each score's `origin`.
    """
    store = score_store(spark, data_dir)
    store.merge(
        trials.deduplicate_scores(
            load_valid_trials(spark, data_dir), ["run_id", "trial_no"]
        )
    )
    return store.read()


def score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's roulette-wheel selection probability within its run.

    Each trial is weighted by its fitness minus the run's minimum, normalized to sum to 1 per run.
    """
    scored_df = trials.deduplicate_trials(load_valid_trials(spark, data_dir), "fitness")
    # A typical run fits in one bucket; longer runs are split into buckets of 1024 trials.
    return sampling.with_probability(
        scored_df, "fitness", RUN_KEY, spread_by=shiftright("trial_no", 10)
    )


def weighted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the whole trial log with replacement, weighted by fitness.

    Returns as many draws as there are trials, each with its `spin` and the selected trial.
    """
    scored_df = trials.deduplicate_trials(load_valid_trials(spark, data_dir), "fitness")
    return sampling.roulette_sample(scored_df, TRIAL_KEY, "fitness")


def approx_search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each study's distinct subset count and the potential savings from caching scores."""
    return trials.estimate_coverage(load_valid_trials(spark, data_dir))


def load_best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the highest-fitness trial of each logged run."""
    return trials.get_best_trial_per_run(load_valid_trials(spark, data_dir))


def score_store(spark: SparkSession, data_dir: str) -> ScoreStore:
    """Create a score store seeded with the earliest valid score per key in `stored_scores`."""
    stored_df = trials.filter_valid_scores(
        table(spark, data_dir, "stored_scores"), N_FEATURES
    )
    store = ScoreStore(spark, new_folder_path(spark, "score-store"))
    store.merge(trials.deduplicate_scores(stored_df, ["stored_at"]), origin="stored")
    return store
