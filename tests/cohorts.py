"""A small synthetic cohort with known informative features, and a NumPy reference trainer."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from colsieve.bounded import create_local_df

N_FEATURES, N_CLASSES = 6, 4
SCHEMA = "sample_id long, split_name string, label int, features array<double>"


def make_synthetic_cohort(
    n_samples: int = 3000,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate splits, labels and features. Features 0 and 2 are informative; 5 is constant.

    Classes are imbalanced, and class 2 appears only outside the training split.
    """
    rng = np.random.default_rng(0)
    splits = rng.choice(["train", "val", "test"], n_samples, p=[0.7, 0.15, 0.15])
    labels = rng.choice([0, 1, 3], n_samples, p=[0.6, 0.3, 0.1])
    labels[np.flatnonzero(splits != "train")[:4]] = 2
    features = rng.random((n_samples, N_FEATURES))
    features[:, 0] = 0.5 * features[:, 0] + 0.5 * (labels == 1)
    features[:, 2] = 0.5 * features[:, 2] + 0.5 * (labels == 3)
    features[:, 5] = 0.0
    return splits, labels, features


def make_cohort_df(spark: SparkSession, splits, labels, features) -> DataFrame:
    """Build a DataFrame of prepared rows from the cohort arrays."""
    rows = zip(range(len(labels)), splits.tolist(), labels.tolist(), features.tolist())
    return create_local_df(spark, rows, SCHEMA)


def spy_on_passes(training_set, monkeypatch) -> list[int]:
    """Return a list that records the number of networks in each pass over `training_set`."""
    networks_per_pass = []
    sum_over_blocks = training_set.sum_over_blocks

    def spy(block_fn, weights, *args):
        networks_per_pass.append(len(weights))
        return sum_over_blocks(block_fn, weights, *args)

    monkeypatch.setattr(training_set, "sum_over_blocks", spy)
    return networks_per_pass


class ReferenceTrainingResult(NamedTuple):
    """The train and validation loss per epoch, and the best epoch's validation predictions."""

    curve: list[tuple[float, float]]
    predictions: np.ndarray


def train_reference(
    network: dict, splits, labels, features, max_epochs: int = 150
) -> ReferenceTrainingResult:
    """Train a stored network with full-batch Adam and early stopping, one sample per matrix row."""
    inputs = features[:, [bit == "1" for bit in network["mask_key"]]]
    n_classes = len(network["b3"])
    class_counts = np.bincount(labels[splits == "train"], minlength=n_classes)
    class_weights = np.array(
        [class_counts.sum() / (n_classes * n) if n else 0.0 for n in class_counts]
    )
    params = {f"b{n}": np.array(network[f"b{n}"]) for n in "123"}
    params |= {
        f"w{n}": np.reshape(network[f"w{n}"], (len(params[f"b{n}"]), -1)) for n in "123"
    }

    def forward_backward(split: str) -> tuple[float, dict, np.ndarray]:
        x = inputs[splits == split]
        y = labels[splits == split]
        sample_weights = class_weights[y] / class_weights[y].sum()
        h1 = np.clip(x @ params["w1"].T + params["b1"], 0, None)
        h2 = np.clip(h1 @ params["w2"].T + params["b2"], 0, None)
        logits = h2 @ params["w3"].T + params["b3"]
        log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        d3 = (np.exp(log_probs) - np.eye(n_classes)[y]) * sample_weights[:, None]
        d2 = (d3 @ params["w3"]) * (h2 > 0)
        d1 = (d2 @ params["w2"]) * (h1 > 0)
        grads = {"w1": d1.T @ x, "w2": d2.T @ h1, "w3": d3.T @ h2}
        grads |= {"b1": d1.sum(0), "b2": d2.sum(0), "b3": d3.sum(0)}
        return (
            -sample_weights @ log_probs[np.arange(len(y)), y],
            grads,
            logits.argmax(axis=1),
        )

    first_moment = dict.fromkeys(params, 0.0)
    second_moment = dict.fromkeys(params, 0.0)
    curve = []
    predictions = []
    for epoch in range(1, max_epochs + 1):
        train_loss, grads, _ = forward_backward("train")
        for name, grad in grads.items():
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.001 * (grad**2 - second_moment[name])
            rms = np.sqrt(second_moment[name] / (1 - 0.999**epoch))
            params[name] = params[name] - 0.001 * first_moment[name] / (
                1 - 0.9**epoch
            ) / (rms + 1e-8)
        val_loss, _, val_predictions = forward_backward("val")
        curve.append((train_loss, val_loss))
        predictions.append(val_predictions)
        best_index = np.argmin([loss for _, loss in curve])
        if len(curve) - 1 - best_index >= 10:
            break
    return ReferenceTrainingResult(curve, predictions[best_index])
