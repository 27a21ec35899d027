"""Score DataFrames of feature subsets with any scorer, and project feature vectors to a subset."""

import math
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    sequence,
    transform,
)

from colsieve.bounded import collect_bounded, iter_batches, create_local_df
from colsieve.functions.masks import (
    compute_fitness,
    is_valid_mask,
    indices_to_mask,
    mask_to_indices,
)
from colsieve.functions.randomness import DEFAULT_SEED, random_bits
from colsieve.learning.dataset import TrainingSet
from colsieve.learning.scorers import NetworkScorer, Scorer
from colsieve.shared_folder import new_folder_path, stage
from colsieve.sources.commits import CommitLog
from colsieve.sources.stores import ScoreStore

SCORE_SCHEMA = "mask_key string, n_selected int, f1 double, fitness double"

# Maximum number of masks per scorer call.
MASKS_PER_BATCH = 4096


def score_requests(
    data: TrainingSet, requests: Sequence[tuple[Scorer, str]]
) -> list[float]:
    """Return the F1 for each (scorer, mask) pair, using as few scorer calls as possible.

    Network scorers that differ only by seed are batched together to share passes over the data.
    An all-zero mask scores 0 and is never passed to its scorer.
    """
    groups: dict[object, list[int]] = {}
    for index, (scorer, mask) in enumerate(requests):
        if "1" in mask:
            group_key = scorer.training if type(scorer) is NetworkScorer else id(scorer)
            groups.setdefault(group_key, []).append(index)
    scores = [0.0] * len(requests)
    for indices in (
        batch for group in groups.values() for batch in batched(group, MASKS_PER_BATCH)
    ):
        scorers, masks = zip(*(requests[index] for index in indices))
        scorer = scorers[0]
        if type(scorer) is NetworkScorer:
            scorer = partial(scorer, seeds=[s.seed for s in scorers])
        for index, mask, f1 in zip(indices, masks, scorer(data, masks), strict=True):
            if not math.isfinite(f1):
                raise ValueError(f"the scorer gave {f1} for mask {mask}")
            scores[index] = float(f1)
    return scores


def score_masks(
    data: TrainingSet, masks: Iterable[str], scorer: Scorer
) -> dict[str, float]:
    """Return the F1 of each distinct mask."""
    unique_masks = dict.fromkeys(masks)
    return dict(
        zip(
            unique_masks,
            score_requests(data, [(scorer, mask) for mask in unique_masks]),
        )
    )


def score_subsets(
    data: TrainingSet, subsets_df: DataFrame, scorer: Scorer
) -> DataFrame:
    """Score each distinct valid `mask_key` and return a DataFrame with `SCORE_SCHEMA`.

    Masks are read and scores written one batch at a time, so there is no limit on the mask count.
    """
    valid_df = subsets_df.filter(is_valid_mask(col("mask_key"), data.n_features))
    score_log = CommitLog(data.spark, new_folder_path(data.spark, "scores"))
    for batch in iter_batches(valid_df.select("mask_key").distinct(), MASKS_PER_BATCH):
        scores = score_masks(data, (row.mask_key for row in batch), scorer)
        rows = [
            (mask, mask.count("1"), f1, compute_fitness(mask, f1))
            for mask, f1 in scores.items()
        ]
        score_log.append(create_local_df(data.spark, rows, SCORE_SCHEMA).coalesce(1))
    return score_log.read(SCORE_SCHEMA)


def score_with_store(
    data: TrainingSet,
    requests_df: DataFrame,
    scorer: Scorer,
    store: ScoreStore,
    reuse: bool = True,
) -> DataFrame:
    """Return the requests with a valid `mask_key`, adding `stored_f1`, `reused` and `f1`.

    Stored scores are scoped to their `study_id`. Each mask without one is scored once, and the
    result is stored for the requesting studies. If `reuse` is false, all masks are rescored.
    """
    key_cols = list(ScoreStore.KEY)
    valid_df = requests_df.filter(is_valid_mask(col("mask_key"), data.n_features))
    stored_df = (
        store.lookup(valid_df)
        .filter(lit(reuse))
        .select(*key_cols, col("f1").alias("stored_f1"))
    )
    staged_df = stage(valid_df.join(stored_df, key_cols, "left"), "requests")
    unscored_df = staged_df.filter(isnull("stored_f1")).select(key_cols).distinct()
    new_scores_df = score_subsets(data, unscored_df, scorer).select("mask_key", "f1")
    store.merge(unscored_df.join(new_scores_df, "mask_key"), few=True)
    return staged_df.join(new_scores_df, "mask_key", "left").select(
        *requests_df.columns,
        "stored_f1",
        isnotnull("stored_f1").alias("reused"),
        coalesce("stored_f1", "f1").alias("f1"),
    )


def screen_random_subsets(
    data: TrainingSet, scorer: Scorer, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample and score a uniformly random mask for each `slot` from 0 to `size` - 1."""
    positions = sequence(lit(0), lit(data.n_features - 1))
    bits = transform(
        positions, lambda i: (random_bits(seed, "coin", "slot", i) < 0).cast("int")
    )
    slots_df = data.spark.range(size).select(col("id").cast("int").alias("slot"))
    masks_df = slots_df.withColumn("mask_key", array_join(bits, ""))
    scores_df = score_subsets(data, masks_df, scorer)
    return masks_df.join(scores_df, "mask_key").select("slot", *scores_df.columns)


def shortlist_subsets(
    sample: TrainingSet,
    data: TrainingSet,
    subsets_df: DataFrame,
    scorer: Scorer,
    size: int,
) -> DataFrame:
    """Score all subsets on a sample, then rescore the top `size` by fitness on the full dataset.

    Every subset has a `sample_f1` and `sample_fitness`; `f1` and `fitness` are null unless it
    is `shortlisted`.
    """
    screened_df = score_subsets(sample, subsets_df, scorer)
    top_df = (
        screened_df.filter("n_selected > 0")
        .orderBy(desc("fitness"), "mask_key")
        .limit(size)
    )
    rescored_df = score_subsets(data, top_df, scorer).drop("n_selected")
    return (
        screened_df.withColumnsRenamed({"f1": "sample_f1", "fitness": "sample_fitness"})
        .join(rescored_df, "mask_key", "left")
        .withColumn("shortlisted", isnotnull("f1"))
    )


def feature_ablation(
    data: TrainingSet, features: Sequence[str], scorer: Scorer
) -> DataFrame:
    """Return each feature's single-feature and leave-one-out F1, with the all-features baseline."""
    n_features = len(features)
    all_indices = set(range(n_features))
    masks = [
        [
            indices_to_mask(indices, n_features)
            for indices in ({i}, all_indices - {i}, all_indices)
        ]
        for i in range(n_features)
    ]
    scores = score_masks(
        data, (mask for variants in masks for mask in variants), scorer
    )
    return create_local_df(
        data.spark,
        [
            (i, features[i], *map(scores.get, variants))
            for i, variants in enumerate(masks)
        ],
        "feature_idx int, feature_name string, f1_alone double, f1_without double, f1_all double",
    )


def evaluate_ranking_cutoffs(
    validation: TrainingSet, test: TrainingSet, ranking_df: DataFrame, scorer: Scorer
) -> DataFrame:
    """Score every top-k prefix of a feature ranking, choosing the cutoff on validation data only."""
    n_features = validation.n_features
    ranked = collect_bounded(
        ranking_df.orderBy("rank_no"), n_features, "ranked features"
    )
    masks = [
        indices_to_mask({row.feature_idx for row in ranked[: i + 1]}, n_features)
        for i in range(n_features)
    ]
    val_f1, test_f1 = (score_masks(data, masks, scorer) for data in (validation, test))
    fitness = {mask: compute_fitness(mask, f1) for mask, f1 in val_f1.items()}
    best_mask = max(masks, key=fitness.get)
    cutoffs = [
        (
            size,
            row.feature_name,
            mask,
            val_f1[mask],
            test_f1[mask],
            fitness[mask],
            mask == best_mask,
        )
        for size, (row, mask) in enumerate(zip(ranked, masks), start=1)
    ]
    schema = """
        n_selected int, feature_name string, mask_key string, val_f1 double, test_f1 double,
        fitness double, chosen boolean
    """
    return create_local_df(validation.spark, cutoffs, schema)


def project_subset(df: DataFrame, mask: str, vector_col: str = "features") -> DataFrame:
    """Project a vector column to the selected features, preserving their order."""
    selected = array([get(vector_col, position) for position in mask_to_indices(mask)])
    return df.withColumn(vector_col, selected.cast("array<double>"))
