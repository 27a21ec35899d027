"""A toxicity classifier: logistic regression on character n-grams, scaled by naive Bayes.

See Wang and Manning, "Baselines and Bigrams", 2012. Features indicate presence and are not
length-normalized, so a toxic n-gram contributes equally in long and short documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, greatest, lit, log
from pyspark.sql.types import IntegerType, StructType

from colsieve.functions.randomness import DEFAULT_SEED
from colsieve.llm.examples import sample_labels
from colsieve.llm.texts import (
    CHUNK_BYTES,
    character_ngrams,
    iter_chunks,
    distinct,
    map_texts,
    apply_text_udf,
    to_struct_array,
)
from colsieve.shared_folder import scratch

ORDERS = range(4, 8)
# Hashing n-grams into 2**22 buckets bounds the model size and the data collected to the driver.
HASH_BITS = 22
_BUCKET_MASK = 2**HASH_BITS - 1
_BUCKETS_PER_BATCH = 2**16
_TRAINING_TASKS = 12
# With more partitions, MLlib shuffles gradients every iteration, which is wasteful for a sample.
_REGRESSION_TASKS = 4


@dataclass
class _NgramFeatures:
    """The selected hash buckets and their log-count ratios."""

    buckets: np.ndarray
    ratios: np.ndarray

    @cached_property
    def _is_used(self) -> np.ndarray:
        mask = np.zeros(2**HASH_BITS, bool)
        mask[self.buckets] = True
        return mask

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (text index, feature index) coordinates of the features present."""
        ngrams = character_ngrams(texts, ORDERS, HASH_BITS)
        keys = distinct(
            np.concatenate([g[self._is_used[g & _BUCKET_MASK]] for g in ngrams])
        )
        return keys >> HASH_BITS, np.searchsorted(self.buckets, keys & _BUCKET_MASK)

    def scaled(self, examples: pa.RecordBatch) -> pa.RecordBatch:
        """Return each example's label and scaled features in MLlib's sparse vector layout."""
        text_indices, feature_indices = self.present(examples["text"])
        offsets = np.searchsorted(text_indices, np.arange(len(examples) + 1))
        vectors = to_struct_array(
            type=np.zeros(len(examples), np.int8),
            size=np.full(len(examples), len(self.buckets), np.int32),
            indices=pa.ListArray.from_arrays(offsets, feature_indices.astype(np.int32)),
            values=pa.ListArray.from_arrays(offsets, self.ratios[feature_indices]),
        )
        return pa.record_batch({"label": examples["label"], "features": vectors})


@dataclass
class ToxicityModel:
    """A fitted toxicity classifier. `weights` are already scaled by the log-count ratios."""

    features: _NgramFeatures
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability of each full text, in one pass without a shuffle.

        Scores are deterministic. Null and empty texts score the same as texts with no features.
        """
        return apply_text_udf(self._score, "double", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        text_indices, feature_indices = self.features.present(texts)
        margins = self.intercept + np.bincount(
            text_indices, self.weights[feature_indices], len(texts)
        )
        return pa.array(np.exp(-np.logaddexp(0, -margins)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    doc_id: str = "doc_id",
    text: str = "text",
    max_examples: int = 50_000,
    min_g_statistic: float = 12.0,
    l2_penalty: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Fit a toxicity classifier on a seeded sample of at most `max_examples` labelled ids.

    An n-gram is selected as a feature if its G statistic for independence from the label is at
    least `min_g_statistic`. `l2_penalty` is relative to the summed log loss.

    Null ids and labels are ignored, and null texts are treated as empty. Duplicate texts become one
    example, labelled toxic if any copy is. With no examples, a single class or no selected
    features, the model predicts the smoothed toxic rate. Other columns are never read.
    """
    sample_df = broadcast(sample_labels(labels, doc_id, label, max_examples, seed))
    texts_df = docs.select(
        col(doc_id).alias("id"), coalesce(text, lit("")).alias("text")
    )
    train_df = (
        texts_df.join(sample_df, "id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    with scratch(docs.sparkSession, "toxicity") as materialize:
        train_df = materialize(train_df).coalesce(_TRAINING_TASKS)
        n_rows, n_toxic = train_df.agg(
            F.count("*"), count_if(col("label") == 1)
        ).first()
        features = _NgramFeatures(np.zeros(0, np.int64), np.zeros(0))
        if 0 < n_toxic < n_rows:
            features = _select_informative_features(
                materialize(_count_ngrams(train_df)), min_g_statistic
            )
        if not len(features.buckets):
            return ToxicityModel(
                features, np.zeros(0), np.log((n_toxic + 0.1) / (n_rows - n_toxic + 1))
            )
        estimator = LogisticRegression(
            regParam=l2_penalty / n_rows, standardization=False, maxIter=60
        )
        schema = StructType().add("label", IntegerType()).add("features", VectorUDT())
        vectors_df = materialize(map_texts(train_df, features.scaled, schema))
        model = estimator.fit(vectors_df.coalesce(_REGRESSION_TASKS))
    weights = model.coefficients.toArray() * features.ratios
    return ToxicityModel(features, weights, model.intercept)


def _count_ngrams(train_df: DataFrame) -> DataFrame:
    """Compute the clean and toxic document frequencies of each n-gram hash bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2**HASH_BITS, 2), np.int32)
        for batch in batches:
            for chunk in iter_chunks(batch["text"], CHUNK_BYTES // len(ORDERS)):
                ngrams = character_ngrams(batch["text"][chunk], ORDERS, HASH_BITS)
                keys = distinct(np.concatenate(list(ngrams)))
                labels = batch["label"][chunk].to_numpy()[keys >> HASH_BITS]
                np.add.at(
                    counts.ravel(), 2 * (keys & _BUCKET_MASK) + labels, np.int32(1)
                )
        for start in range(0, len(counts), _BUCKETS_PER_BATCH):
            buckets = start + np.flatnonzero(
                counts[start : start + _BUCKETS_PER_BATCH].any(axis=1)
            )
            yield pa.record_batch(
                [buckets, *counts[buckets].T], ["bucket", "clean", "toxic"]
            )

    # Each task emits a bucket at most once, so map-side aggregation would only waste memory.
    counts_df = train_df.mapInArrow(
        count_partition, "bucket long, clean int, toxic int"
    )
    by_bucket = counts_df.repartition("bucket").groupBy("bucket")
    return by_bucket.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _select_informative_features(
    counts_df: DataFrame, min_g_statistic: float
) -> _NgramFeatures:
    clean, toxic = col("clean"), col("toxic")
    total_clean, total_toxic = (
        n or 1 for n in counts_df.agg(F.sum(clean), F.sum(toxic)).first()
    )
    toxic_fraction = total_toxic / (total_clean + total_toxic)

    def g_test_term(count: Column, expected_fraction: float) -> Column:
        return count * log(
            greatest(count, lit(1)) / ((clean + toxic) * expected_fraction)
        )

    # Smooth with two pseudocounts, split by class proportion, so unseen n-grams have log ratio 0.
    log_ratio = log((toxic / toxic_fraction + 2) / (clean / (1 - toxic_fraction) + 2))
    g_statistic = 2 * (
        g_test_term(toxic, toxic_fraction) + g_test_term(clean, 1 - toxic_fraction)
    )
    selected_df = counts_df.filter(g_statistic >= min_g_statistic)
    table = (
        selected_df.select("bucket", log_ratio.alias("ratio"))
        .toArrow()
        .sort_by("bucket")
    )
    return _NgramFeatures(table["bucket"].to_numpy(), table["ratio"].to_numpy())
