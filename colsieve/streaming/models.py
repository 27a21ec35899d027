"""Streaming jobs for models and searches: predictions, scores, rankings and plateau detection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, inline, struct

from colsieve.learning.inference import apply_stored_networks, name_predictions
from colsieve.operators import histories, metrics, trials
from colsieve.sources.stores import StreamingUpsertTable
from colsieve.streaming.runner import (
    AVAILABLE_NOW,
    StreamJob,
    Trigger,
    append_rows,
    deduplicate_stream,
    upsert_aggregates,
    foreach_update_batch,
)


def predict_classes(
    stream_df: DataFrame,
    networks_df: DataFrame,
    n_features: int,
    classes: Sequence[str],
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
    max_networks: int = 4096,
) -> StreamJob:
    """Append each valid network's prediction for each incoming row with a valid feature vector.

    The networks are embedded in the query, so exceeding `max_networks` raises an error.
    """
    outputs_df = apply_stored_networks(
        stream_df, networks_df, n_features, len(classes), max_networks
    )
    return append_rows(name_predictions(outputs_df, classes), folder, trigger)


def macro_f1(
    outputs_df: DataFrame, n_classes: int, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamJob:
    """Maintain the cumulative macro-F1 for each `model_id` and `split_name`."""
    group_cols = ["model_id", "split_name"]
    cases_df = metrics.filter_valid_outputs(outputs_df, n_classes).select(
        *group_cols, "case_id", "label", "prediction"
    )
    scores_df = metrics.streaming_macro_f1(
        deduplicate_stream(cases_df, ["model_id", "case_id"]), group_cols, n_classes
    )
    return upsert_aggregates(scores_df, group_cols, folder, trigger)


def feature_ranking(
    log: DataFrame,
    features: Sequence[str],
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamJob:
    """Maintain each run's best trial and rerank features for the studies that each batch updates.

    State holds one best trial per run. Duplicates cannot change it, so no deduplication is needed.
    """
    spark = log.sparkSession
    best_trials_df = trials.get_best_trial_per_run(
        trials.filter_valid_scores(log, len(features))
    )
    best_trials_table = StreamingUpsertTable(
        spark, f"{folder}/winners", best_trials_df.schema, trials.RUN_KEY
    )

    def rank(studies_df: DataFrame | None = None) -> DataFrame:
        return trials.rank_features(
            best_trials_table.read(studies_df), ["study_id"], features
        )

    ranking_table = StreamingUpsertTable(
        spark, f"{folder}/table", rank().schema, ["study_id", "feature_idx"]
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        best_trials_table.update(updates_df, batch_id)
        ranking_table.update(
            rank(best_trials_table.changes(batch_id).select("study_id").distinct()),
            batch_id,
        )

    return StreamJob(
        foreach_update_batch(best_trials_df, upsert_batch, folder, trigger),
        ranking_table.read,
    )


def plateau_cutoff(
    log: DataFrame,
    folder: str,
    rules: Mapping[str, histories.StopRule] = histories.STOP_RULES,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamJob:
    """Maintain each run's early-stopping point, as computed by `histories.plateau_cutoff`.

    Late data can shift or invalidate a cutoff, so state holds each run's distinct readings: at most
    one per step, up to the run's epoch or generation limit.
    """
    readings = collect_set(struct("step_no", "reading")).alias("readings")
    runs_df = (
        histories.watched_readings(log, list(rules))
        .groupBy(*histories.SERIES)
        .agg(readings)
    )

    def compute_cutoffs(updates_df: DataFrame) -> DataFrame:
        return histories.plateau_cutoff(
            updates_df.select("*", inline("readings")), rules
        )

    return upsert_aggregates(
        runs_df, histories.SERIES, folder, trigger, compute_cutoffs
    )
