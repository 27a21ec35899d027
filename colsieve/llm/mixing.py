"""Sample a corpus to match target source, language and topic distributions simultaneously.

Iterative proportional fitting (Deming and Stephan, 1940) finds a weight for each stratum such that
every marginal matches its target token share. The weights are the documents' sampling probabilities.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, struct

from colsieve.bounded import collect_bounded, create_local_df
from colsieve.functions.randomness import DEFAULT_SEED, uniform
from colsieve.llm.rows import unnest_columns, nest_columns
from colsieve.llm.texts import Words, hash_strings, apply_text_udf, to_struct_array

# The contingency table is collected and broadcast. Exceeding this limit fails instead of truncating.
MAX_CELLS = 500_000
MAX_ITERATIONS = 2000
_TOLERANCE = 1e-10
_MIN_KEYWORD_LETTERS = 5


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to token count ** exponent: 1 is unchanged, 0 is uniform."""

    exponent: float


Target = TemperedTarget | Mapping[object, float]


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_count_col: str,
    sample_fraction: float,
    key_cols: Sequence[str] = ("doc_id", "text"),
    seed: int = DEFAULT_SEED,
    output: str = "mix",
) -> DataFrame:
    """Add a `(probability, selected)` struct that samples `sample_fraction` of all tokens.

    `targets` maps column names to target weights for their values. Values missing from a mapping
    get zero weight, and the weights of values absent from the data are redistributed. Sampling is
    without replacement, so a value with too few tokens is kept in full and the others cover the
    shortfall. If targets conflict, the last one takes precedence. Shares hold in expectation.

    Null is treated as a regular value. Null or negative token counts are treated as 0, and a value
    with no tokens is never selected. Rows with equal `key_cols` get the same random draw regardless
    of partitioning. Empty input returns an empty DataFrame. Only per-stratum totals are shuffled,
    so skew towards one source adds no cost.
    """
    if not targets or not 0 < sample_fraction <= 1:
        raise ValueError("give at least one target, and a share to keep in (0, 1]")
    nested_df = nest_columns(
        docs,
        cell=struct(*(col(name).alias(f"margin{i}") for i, name in enumerate(targets))),
        tokens=greatest(col(token_count_col).cast("long"), lit(0)),
        draw=uniform(seed, "mixing", *key_cols),
    )
    totals_df = nested_df.groupBy("cell").agg(
        F.sum("tokens").cast("double").alias("probability")
    )
    cells = sorted(
        collect_bounded(totals_df, MAX_CELLS, "combinations to mix"), key=repr
    )
    cell_totals = np.array([count for _, count in cells], float)
    margins = []
    for margin_idx, target in enumerate(targets.values()):
        value_codes: dict[object, int] = {}
        codes = np.array(
            [
                value_codes.setdefault(cell[margin_idx], len(value_codes))
                for cell, _ in cells
            ],
            int,
        )
        margin_totals = np.bincount(codes, cell_totals, len(value_codes))
        if isinstance(target, TemperedTarget):
            weights = margin_totals**target.exponent
        else:
            weights = np.array([target.get(value, 0) for value in value_codes], float)
        margins.append(
            (
                codes,
                allocate_quotas(
                    weights, margin_totals, sample_fraction * cell_totals.sum()
                ),
            )
        )
    probabilities = zip(
        (tuple(cell) for cell, _ in cells), rake(cell_totals, margins).tolist()
    )
    probabilities = create_local_df(docs.sparkSession, probabilities, totals_df.schema)
    selected = (col("draw") < col("probability")).alias("selected")
    joined_df = nested_df.join(broadcast(probabilities), "cell", "left")
    return unnest_columns(joined_df, output, struct("probability", selected))


def allocate_quotas(
    weights: np.ndarray, capacities: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget in proportion to the weights, capping each quota at its capacity."""
    if not np.all(np.isfinite(weights) & (weights >= 0)):
        raise ValueError("target weights must be finite and not negative")
    quotas = np.zeros(len(weights))
    active = weights > 0
    while active.any():
        proportional = (
            (budget - quotas[~active].sum()) * weights / weights[active].sum()
        )
        quotas[active] = np.minimum(proportional, capacities)[active]
        if not (active & (proportional > capacities)).any():
            break
        active &= proportional <= capacities
    return quotas


def rake(
    cell_totals: np.ndarray, margins: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return each cell's sampling fraction, using iterative proportional fitting.

    Each margin is a pair of (value code per cell, quota per value). Weights are scaled to meet each
    margin's quotas in turn. Effective weights are capped at 1 because cells cannot be oversampled.
    """
    weights = np.ones(len(cell_totals))
    for _ in range(MAX_ITERATIONS):
        error = 0.0
        for codes, quotas in margins:
            fitted = np.bincount(
                codes, cell_totals * np.minimum(weights, 1), len(quotas)
            )
            factors = np.divide(
                quotas, fitted, out=np.zeros(len(quotas)), where=fitted > 0
            )
            weights = np.minimum(weights * factors[codes], 1 / _TOLERANCE)
            error += np.abs(quotas - fitted).sum()
        if error <= _TOLERANCE * cell_totals.sum():
            break
    return np.minimum(weights, 1)


def words_and_topic(text: Column | str, topics: int) -> Column:
    """Return an `(n_words, topic)` struct for corpora that lack token counts or topics.

    A text's keyword is its most frequent word of at least five letters, with ties broken by lowest
    hash. Keywords are hashed into `topics` buckets. The topic is null if there is no keyword.
    """
    return apply_text_udf(
        partial(_compute_words_and_topic, topics), "n_words long, topic int", text
    )


def _compute_words_and_topic(topics: int, texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    vocabulary = words.plain_vocabulary()
    is_candidate = (pc.utf8_length(vocabulary).to_numpy() >= _MIN_KEYWORD_LETTERS)[
        words.codes
    ]
    hashes = (hash_strings(vocabulary) >> 32).astype(np.int64)[words.codes]
    packed_keys, counts = np.unique(
        (words.owners << 32 | hashes)[is_candidate], return_counts=True
    )
    top_keyword = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_keyword, packed_keys >> 32, counts << 32 | ~packed_keys & 0xFFFFFFFF
    )
    topic = ((top_keyword & 0xFFFFFFFF) % topics).astype(np.int32)
    return to_struct_array(
        n_words=words.counts, topic=pa.array(topic, mask=top_keyword == 0)
    )
