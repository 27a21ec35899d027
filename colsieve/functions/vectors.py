"""Column expressions for feature vectors, logits and index-to-name lookups."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_position,
    exp,
    get,
    lit,
    log,
    size,
)


def is_finite_vector(vector: Column, length: Column | int) -> Column:
    """Check whether the array has exactly `length` elements, none null, NaN or infinite."""
    # `array_contains` returns null, not false, when the array contains a null, and NaN sorts above
    # infinity. Relying on both avoids a lambda, which would disable whole-stage codegen.
    no_null_or_neg_inf = array_contains(vector, float("-inf")).eqNullSafe(False)
    return (
        no_null_or_neg_inf
        & (size(vector) == length)
        & (array_max(vector) < float("inf"))
    )


def predicted_label(logits: Column) -> Column:
    """Return the zero-based argmax of the logits, breaking ties by lowest index."""
    return (array_position(logits, array_max(logits)) - 1).cast("int")


def log_loss(logits: Column, label: Column) -> Column:
    """Compute softmax cross-entropy, using log-sum-exp to avoid overflow on large logits."""
    max_logit = array_max(logits)
    sum_exp = aggregate(
        logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
    return log(sum_exp) + (max_logit - get(logits, label))


def name_at(names: Iterable[str], idx: Column | str) -> Column:
    """Look up a name by zero-based index in a short list, such as feature or class names."""
    return get(lit(list(names)).cast("array<string>"), idx)
