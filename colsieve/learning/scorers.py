"""Scorers that evaluate the classification performance of feature subsets.

A scorer is any callable that takes a `TrainingSet` and a batch of non-empty masks, and returns
each mask's macro-F1 on the held-out rows. Masks are batched so that they can share passes over
the data. To be used in a checkpointed search, a scorer needs a `scorer_id`: a string that
identifies everything its scores depend on.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from colsieve.functions.masks import mask_to_indices
from colsieve.functions.randomness import DEFAULT_SEED
from colsieve.learning.dataset import Block, TrainingSet
from colsieve.learning.network import Network
from colsieve.learning.tallies import macro_f1_of, count_class_outcomes
from colsieve.learning.training import TrainingSettings, train_data_parallel
from colsieve.operators.metrics import macro_f1
from colsieve.session import run_concurrently

Scorer = Callable[[TrainingSet, Sequence[str]], Sequence[float]]

# Cap on the total network weights held in memory at once, regardless of the number of features.
_MAX_WEIGHTS_PER_BATCH = 16_000_000

# Maximum number of (mask, class) pairs per batch of distance computations.
_MAX_PAIRS_PER_BATCH = 128


@dataclass(frozen=True)
class NetworkScorer:
    """Trains a class-weighted network on each subset, initialized from the mask and seed."""

    training: TrainingSettings = TrainingSettings(precision="float32")
    seed: int = DEFAULT_SEED

    scorer_id = property(repr)

    def for_run(self, run_index: int) -> "NetworkScorer":
        """Return a scorer with a run-specific initialization seed; see `search_separately`."""
        return replace(self, seed=self.seed << 32 | run_index)

    def __call__(
        self,
        data: TrainingSet,
        masks: Sequence[str],
        seeds: Sequence[int] | None = None,
    ) -> list[float]:
        """Score each mask. Per-mask `seeds` let several scorers share the same training passes."""
        if not data.can_validate:
            return [0.0] * len(masks)
        max_weights = len(
            Network.random("1" * data.n_features, data.n_classes, self.seed).weights
        )
        seeded_masks = zip(masks, seeds or [self.seed] * len(masks))
        scores = []
        for batch in batched(
            seeded_masks, max(1, _MAX_WEIGHTS_PER_BATCH // max_weights)
        ):
            networks = [
                Network.random(mask, data.n_classes, seed) for mask, seed in batch
            ]
            fits = train_data_parallel(
                data, networks, self.training, with_train_loss=False
            )
            scores += [fit.val_f1 for fit in fits]
        return scores


@dataclass(frozen=True)
class CentroidScorer:
    """Scores a batch of masks in one pass with a nearest-centroid classifier.

    Squared distances within `tolerance` of the minimum are ties, resolved to the lowest class.
    """

    tolerance: float = 1e-9

    scorer_id = property(repr)

    def __call__(self, data: TrainingSet, masks: Sequence[str]) -> list[float]:
        if not data.can_validate:
            return [0.0] * len(masks)
        labels = np.flatnonzero(data.class_sizes[0])
        centroids = data.class_means[labels]
        n_classes = data.n_classes
        tolerance = self.tolerance
        mask_bits = np.array([[bit == "1" for bit in mask] for mask in masks])
        batch_size = max(1, _MAX_PAIRS_PER_BATCH // len(labels))

        def count_mask_outcomes(blocks: Iterable[Block]) -> np.ndarray:
            totals = np.zeros((len(mask_bits), 2, n_classes))
            for block in blocks:
                squared_diffs = (block.inputs[:-1] - centroids[:, :, None]) ** 2
                for start in range(0, len(mask_bits), batch_size):
                    distances = (
                        mask_bits[start : start + batch_size].astype(float)
                        @ squared_diffs
                    )
                    nearest = (distances <= distances.min(axis=0) + tolerance).argmax(
                        axis=0
                    )
                    for total, predictions in zip(totals[start:], labels[nearest]):
                        total += count_class_outcomes(
                            block.labels, predictions, n_classes
                        )
            return totals

        return list(
            map(
                macro_f1_of,
                data.sum_over_blocks(count_mask_outcomes, held_out_only=True),
            )
        )


@dataclass(frozen=True, repr=False)
class EstimatorScorer:
    """Fits any `pyspark.ml` classifier on each subset, with up to `at_once` concurrent fits.

    Class weights are applied if the classifier supports a weight column.
    """

    classifier: Estimator
    at_once: int = 8

    scorer_id = property(repr)

    def __call__(self, data: TrainingSet, masks: Sequence[str]) -> list[float]:
        if not data.can_validate:
            return [0.0] * len(masks)
        weight = get(lit(data.class_weights.tolist()), "label").alias("weight")
        columns = [
            "held_out",
            "label",
            weight,
            array_to_vector("features").alias("all"),
        ]
        vectors_df = data.cached("vectors", lambda df: df.select(columns))
        tasks = [partial(self._score, vectors_df, mask) for mask in masks]
        return run_concurrently(data.spark, *tasks, at_once=self.at_once)

    def __repr__(self) -> str:
        params = {
            param.name: value
            for param, value in self.classifier.extractParamMap().items()
        }
        return f"EstimatorScorer({type(self.classifier).__name__}, {sorted(params.items())})"

    def _score(self, vectors_df: DataFrame, mask: str) -> float:
        slicer = VectorSlicer(
            inputCol="all", outputCol="features", indices=mask_to_indices(mask)
        )
        sliced_df = slicer.transform(vectors_df)
        held_out = col("held_out")
        column_params = {
            self.classifier.getParam(f"{name}Col"): name
            for name in ("features", "label", "weight", "prediction")
            if self.classifier.hasParam(f"{name}Col")
        }
        model = self.classifier.fit(sliced_df.filter(~held_out), column_params)
        return (
            macro_f1(model.transform(sliced_df.filter(held_out)), []).first().macro_f1
        )
