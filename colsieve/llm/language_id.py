"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams (orders one to four) shared by two
texts, normalized so that self-similarity is 1. The regression is restricted to the span of a small
set of landmark texts (the Nystrom method), with one-hot language targets.
See Ionescu, Popescu and Cahill, "String Kernels for Native Language Identification", 2016.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, rlike, when

from colsieve.functions.randomness import DEFAULT_SEED
from colsieve.llm.examples import sample_per_group
from colsieve.llm.texts import (
    CHUNK_BYTES,
    character_ngrams,
    iter_chunks,
    apply_text_udf,
    to_struct_array,
)
from colsieve.shared_folder import scratch

UNDETERMINED = "und"
ORDERS = range(1, 5)
HASH_BITS = 16
# Maximum rows per n-gram feature matrix.
_BATCH_ROWS = 48
_TRAINING_TASKS = 8


@dataclass
class LanguageModel:
    """A fitted classifier with one weight per n-gram hash bucket and language.

    The weights are the precomputed product of the landmark features and their coefficients. This
    gives the exact kernel expansion at a prediction cost independent of the number of landmarks.
    """

    languages: list[str]
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Predict a `(lang, score)` struct from each full text, in one pass without a shuffle.

        The score is the highest regression value, clipped to [0, 1]; ties go to the first language
        in lexicographic order. Returns `und` and 0 if the text is null or has no letters, or if the
        model has no languages.
        """
        valid_text = when(_has_letter(text), make_valid_utf8(text))
        return apply_text_udf(
            self._predict, "lang string, score double", valid_text, max_rows=_BATCH_ROWS
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            raw_scores = _normalized_products(ngram_features(texts), self.weights)[
                is_valid
            ]
            lang_indices[is_valid], scores[is_valid] = raw_scores.argmax(
                axis=1
            ), raw_scores.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(lang=labels.take(lang_indices), score=scores.clip(0, 1))


def fit_language_id(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_examples: int = 12_000,
    landmarks: int = 256,
    ridge: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Fit a model on a seeded sample of at most `max_examples` texts, balanced by language.

    Landmarks are sampled from those examples in the same way; allow a few dozen per language. Rows
    with a null language or no letters are ignored, duplicates count once, and other columns are
    never read. The normal equations are accumulated on the executors, so the size of the collected
    matrices depends on the number of landmarks rather than examples.
    """
    labeled_df = docs.select(
        make_valid_utf8(text).alias("text"), col(lang).cast("string").alias("lang")
    ).filter(_has_letter("text"))
    with scratch(docs.sparkSession, "language-id") as keep:
        examples = keep(
            sample_per_group(labeled_df, "lang", "text", max_examples, seed)
        )
        landmark_rows = sample_per_group(examples, "lang", "text", landmarks, seed + 1)
        features_col = apply_text_udf(
            _packed_ngram_features, "binary", "text", max_rows=_BATCH_ROWS
        )
        landmark_rows = sorted(landmark_rows.select("lang", features_col).collect())
        languages = sorted({language for language, _ in landmark_rows})
        if not languages:
            return LanguageModel([], np.zeros((2**HASH_BITS, 0), np.float32))
        landmark_bits = np.array(
            [np.frombuffer(features, np.uint8) for _, features in landmark_rows]
        )
        gram, moments = _normal_equations(examples, landmark_bits, languages)
    basis = _to_unit_columns(landmark_bits)
    penalty = ridge * _normalized_products(
        np.unpackbits(landmark_bits, axis=1).astype(np.float32), basis
    )
    coefficients = np.linalg.lstsq(gram + penalty, moments, rcond=1e-10)[0]
    return LanguageModel(languages, basis @ coefficients.astype(np.float32))


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a binary feature matrix with a row per text and a column per n-gram hash bucket."""
    features = np.zeros(len(texts) << HASH_BITS, bool)
    for ngram_indices in character_ngrams(texts, ORDERS, HASH_BITS):
        features[ngram_indices] = True
    return features.reshape(len(texts), -1).astype(np.float32)


def _has_letter(text: Column | str) -> Column:
    return rlike(text, lit(r"\p{L}"))


def _packed_ngram_features(texts: pa.Array) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in np.packbits(ngram_features(texts) > 0, axis=1)],
        pa.binary(),
    )


def _to_unit_columns(packed_features: np.ndarray) -> np.ndarray:
    features = np.unpackbits(packed_features, axis=1).astype(np.float32)
    features /= np.sqrt(features.sum(axis=1, keepdims=True))
    return features.T


def _normalized_products(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (features @ weights).astype(float) / np.sqrt(
        features.sum(axis=1, keepdims=True)
    )


def _normal_equations(
    examples: DataFrame, landmark_bits: np.ndarray, languages: list[str]
) -> list:
    """Compute K'K and K'Y for the example-landmark kernel matrix K and the one-hot targets Y."""
    shape = (len(landmark_bits), len(landmark_bits) + len(languages))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        basis = _to_unit_columns(landmark_bits)
        sums = np.zeros(shape)
        for batch in batches:
            for chunk in iter_chunks(batch["text"], CHUNK_BYTES, 2 * _BATCH_ROWS):
                kernel = _normalized_products(
                    ngram_features(batch["text"][chunk]), basis
                )
                labels = batch["lang"][chunk].to_numpy(zero_copy_only=False)
                targets = labels[:, None] == np.array(languages, object)
                sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        examples.repartition(_TRAINING_TASKS)
        .mapInArrow(aggregate_partition, "sums binary")
        .collect()
    )
    return np.hsplit(
        sum(np.frombuffer(row.sums).reshape(shape) for row in partial_sums),
        [len(landmark_bits)],
    )
