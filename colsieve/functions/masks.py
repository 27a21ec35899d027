"""Feature subset masks: bit strings in which character i indicates if feature i is selected."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, replace, substring, when

# Fitness weights for a subset's F1 score and its fraction of unused features.
F1_WEIGHT = 0.9
SPARSITY_WEIGHT = 0.1


def is_valid_mask(mask: Column, n_features: int) -> Column:
    """Check whether the mask is a bit string of length `n_features`."""
    return mask.rlike(rf"\A[01]{{{n_features}}}\z")


def is_valid_score(f1: Column) -> Column:
    """Check whether a reported F1 score is in [0, 1]."""
    return f1.between(0.0, 1.0)


def count_selected(mask: Column) -> Column:
    """Count the features selected by a valid mask."""
    return octet_length(replace(mask, lit("0")))


def is_selected(mask: Column, feature_idx: Column | int) -> Column:
    """Check whether the mask selects the feature at the given zero-based index."""
    return substring(mask, feature_idx + 1, 1) == "1"


def apply_mask(items: Column, mask: Column) -> Column:
    """Filter an array to the elements selected by the mask, preserving order."""
    return F.filter(items, lambda _, idx: is_selected(mask, idx))


def fitness(f1: Column, n_selected: Column, n_features: int) -> Column:
    """Compute a weighted sum of F1 and sparsity. An empty subset cannot classify and scores 0."""
    return when(n_selected == 0, 0.0).otherwise(
        _weighted_fitness(f1, n_selected, n_features)
    )


def compute_fitness(mask: str, f1: float) -> float:
    """Compute `fitness` for a single mask in plain Python."""
    return _weighted_fitness(f1, mask.count("1"), len(mask)) if "1" in mask else 0.0


def indices_to_mask(indices: Collection[int], n_features: int) -> str:
    """Build a mask that selects exactly the given feature indices."""
    return "".join("1" if idx in indices else "0" for idx in range(n_features))


def mask_to_indices(mask: str) -> list[int]:
    """Return the selected feature indices in ascending order."""
    return [idx for idx, bit in enumerate(mask) if bit == "1"]


def _weighted_fitness(f1, n_selected, n_features: int):
    return F1_WEIGHT * f1 + SPARSITY_WEIGHT * (1 - n_selected / n_features)
