"""Compute macro-F1 from per-block counts that can be summed across tasks."""

import numpy as np


def count_class_outcomes(
    labels: np.ndarray, predictions: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return each class's true positives and its combined count in labels and predictions."""
    true_positives, label_counts, prediction_counts = (
        np.bincount(classes, minlength=n_classes)
        for classes in (labels[labels == predictions], labels, predictions)
    )
    return np.array([true_positives, label_counts + prediction_counts])


def macro_f1_of(totals: np.ndarray) -> float:
    """Return the mean F1 over the classes present in the summed counts, or 0 if there are none."""
    true_positives, occurrences = totals[:, totals[1] > 0]
    return (
        float(np.mean(2 * true_positives / occurrences)) if len(true_positives) else 0.0
    )
