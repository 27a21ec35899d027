"""A semi-supervised document quality classifier, co-trained from a small set of labels.

One logistic regression model uses only a document's text, and another only its metadata. In each
round, both score all unlabelled documents, and each receives a sample of the other's confident
predictions as pseudo-labels. The final score combines their calibrated log-odds. See Blum and
Mitchell, "Combining Labeled and Unlabeled Data with Co-Training", 1998.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    expr,
    lit,
    pmod,
    posexplode,
    transform,
    xxhash64,
)

from colsieve.functions.randomness import DEFAULT_SEED
from colsieve.llm.examples import sample_labels, sample_per_group, sample_rows
from colsieve.llm.quality_views import N_TEXT_FEATURES, text_features
from colsieve.shared_folder import scratch, stage

VIEWS = ("content", "metadata")
METADATA_BUCKETS = 512
# Hold out one in this many labelled documents to calibrate and blend the views.
_CALIBRATE_EVERY = 3
_EXAMPLE_SCHEMA = pa.schema(
    {
        "group": pa.int32(),
        "key": pa.int64(),
        "label": pa.int32(),
        "content": pa.list_(pa.float32()),
        "metadata": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class CoTrainingSettings:
    """Hyperparameters. A fit holds at most `max_labelled + exchanges * per_exchange` examples."""

    max_labelled: int = 12_000
    exchanges: int = 3
    per_exchange: int = 1000
    confidence: float = 0.9
    content_ridge: float = 0.3
    metadata_ridge: float = 2.0
    seed: int = DEFAULT_SEED


@dataclass
class QualityModel:
    """Calibrated log-odds weights for each view, and the weights that blend the two views.

    The last weight is the intercept. `received` counts the pseudo-labels added to each view.
    """

    views: dict[str, np.ndarray]
    blend: np.ndarray
    received: dict[str, int]

    def log_odds(self, view: str) -> Column:
        """Return one view's log-odds of high quality for the output of `build_document_views`."""
        *weights, intercept = (f"{weight!r}D" for weight in self.views[view].tolist())
        if view == "content":
            terms = [f"content[{i}] * {weight}" for i, weight in enumerate(weights)]
            return expr(" + ".join([intercept, *terms]))
        lookup = f"array({', '.join(weights)})"
        return expr(
            f"aggregate(metadata, {intercept}, (sum, trait) -> sum + {lookup}[trait])"
        )

    def score(self, views_df: DataFrame) -> DataFrame:
        """Return `doc_id` and P(high quality) as `score`, `content_score` and `metadata_score`."""
        logits_df = views_df.select(
            "doc_id", *(self.log_odds(view).alias(view) for view in VIEWS)
        )
        *weights, intercept = self.blend.tolist()
        combined = (
            sum(col(view) * weight for view, weight in zip(VIEWS, weights)) + intercept
        )
        logits = {"score": combined} | {f"{view}_score": col(view) for view in VIEWS}
        probabilities = [
            (1 / (1 + exp(-logit))).alias(name) for name, logit in logits.items()
        ]
        return logits_df.select("doc_id", *probabilities)


def build_document_views(
    docs_df: DataFrame,
    traits: Column,
    pages_df: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan the texts once and stage `doc_id`, `key`, `content` and `metadata` for every row.

    `traits` is an array of metadata strings. `pages_df` supplies more through its `doc_id` and
    `traits` columns; if a document has several pages, the one whose traits sort first is used. Null
    texts are treated as empty, and null traits or a missing page add no metadata. Other columns
    are dropped.
    """
    features_df = docs_df.select(
        col(id_col).alias("doc_id"),
        xxhash64(text_col).alias("key"),
        text_features(text_col).alias("content"),
        coalesce(traits, array()).alias("traits"),
    )
    with scratch(docs_df.sparkSession, "pages") as stage_temp:
        if pages_df is not None:
            # Staging makes this side of the join a plain scan, so Spark can split a skewed key.
            page_traits_df = stage_temp(
                pages_df.groupBy("doc_id").agg(F.min("traits").alias("more"))
            )
            all_traits = concat("traits", coalesce("more", array()))
            features_df = features_df.join(page_traits_df, "doc_id", "left").withColumn(
                "traits", all_traits
            )
        buckets = transform(
            "traits", lambda trait: pmod(F.hash(trait), lit(METADATA_BUCKETS))
        )
        metadata = array_distinct(buckets).alias("metadata")
        return stage(features_df.select("doc_id", "key", "content", metadata), "views")


def fit_quality_classifier(
    views_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Co-train on a seeded sample of the labelled documents, and on all unlabelled ones.

    Null ids and labels are ignored, conflicting labels resolve to 1, and texts are deduplicated.
    Calibration uses ground-truth labels held out from both views. With no labels, every score is
    0.5; with a single class, scores are biased towards it and no pseudo-labels are exchanged.
    """
    seed = settings.seed
    sampled_df = sample_labels(
        labels_df, id_col, label_col, settings.max_labelled, seed
    )
    with scratch(views_df.sparkSession, "co-training") as stage_temp:
        sampled_df = broadcast(stage_temp(sampled_df.withColumnRenamed("id", "doc_id")))
        labelled_df = views_df.join(sampled_df, "doc_id").withColumn("group", lit(0))
        labelled = _collect_examples(
            sample_rows(labelled_df, "key", settings.max_labelled, seed)
        )
        is_held_out = labelled["key"].to_numpy() % _CALIBRATE_EVERY == 0
        held_out = labelled.filter(is_held_out)
        train = labelled.filter(~is_held_out)
        examples = dict.fromkeys(VIEWS, train)
        model = _fit_views(examples, held_out, settings)

        unlabelled_df = views_df.join(sampled_df, "doc_id", "left_anti")
        # Cap pseudo-labels so they never outnumber the ground-truth labels.
        budget = min(settings.per_exchange, len(train) // max(settings.exchanges, 1))
        has_both_classes = len(pc.unique(train["label"])) == 2
        for round_index in range(settings.exchanges if has_both_classes else 0):
            confident_df = _select_pseudo_labels(
                unlabelled_df, model, settings.confidence
            )
            candidates = _collect_examples(
                sample_per_group(
                    confident_df, "group", "key", budget, seed + round_index
                )
            )
            for source_index, target_view in enumerate(reversed(VIEWS)):
                seen_keys = np.concatenate(
                    [examples[target_view]["key"], held_out["key"]]
                )
                is_new = (
                    candidates["group"].to_numpy() // 2 == source_index
                ) & ~np.isin(candidates["key"], seen_keys)
                examples[target_view] = pa.concat_tables(
                    [examples[target_view], candidates.filter(is_new)]
                )
            model = _fit_views(examples, held_out, settings)
    model.received = {view: len(examples[view]) - len(train) for view in VIEWS}
    return model


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float, prior: float = 0.0
) -> np.ndarray:
    """Fit weights and intercept by Newton's method, L2-regularizing the weights towards `prior`."""
    design = np.column_stack([features, np.ones(len(labels))])
    prior_mean = np.append(np.full(features.shape[1], prior), 0.0)
    penalty = np.append(np.full(features.shape[1], ridge), 0.01)

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (np.logaddexp(0, logits) - labels * logits).sum() + penalty @ (
            weights - prior_mean
        ) ** 2 / 2

    weights = prior_mean
    for _ in range(50):
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (probabilities - labels) + penalty * (
            weights - prior_mean
        )
        weighted_design = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        if gradient @ step < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _select_pseudo_labels(
    unlabelled_df: DataFrame, model: QualityModel, confidence: float
) -> DataFrame:
    """Return each view's confident predictions as `label`, with `group` = 2 * view + label."""
    logits = posexplode(array(*map(model.log_odds, VIEWS))).alias("view", "odds")
    return (
        unlabelled_df.select("*", logits)
        .filter(F.abs("odds") >= float(np.log(confidence / (1 - confidence))))
        .withColumn("label", (col("odds") > 0).cast("int"))
        .withColumn("group", 2 * col("view") + col("label"))
    )


def _collect_examples(sample_df: DataFrame) -> pa.Table:
    table = sample_df.select(_EXAMPLE_SCHEMA.names).toArrow().cast(_EXAMPLE_SCHEMA)
    return table.sort_by([("group", "ascending"), ("key", "ascending")])


def _to_feature_matrix(examples: pa.Table, view: str) -> np.ndarray:
    list_array = examples[view].combine_chunks()
    if view == "content":
        return list_array.flatten().to_numpy().reshape(-1, N_TEXT_FEATURES)
    multi_hot = np.zeros((len(list_array), METADATA_BUCKETS), np.float32)
    multi_hot[
        list_array.value_parent_indices().to_numpy(), list_array.flatten().to_numpy()
    ] = 1
    return multi_hot


def _fit_views(
    examples: dict[str, pa.Table], held_out: pa.Table, settings: CoTrainingSettings
) -> QualityModel:
    true_labels = held_out["label"].to_numpy()
    view_weights, logits = {}, []
    for view, ridge in zip(VIEWS, (settings.content_ridge, settings.metadata_ridge)):
        weights = fit_logistic(
            _to_feature_matrix(examples[view], view),
            examples[view]["label"].to_numpy(),
            ridge,
        )
        margins = _to_feature_matrix(held_out, view) @ weights[:-1] + weights[-1]
        scale, shift = fit_logistic(margins[:, None], true_labels, ridge=1.0, prior=1.0)
        view_weights[view] = np.append(
            scale * weights[:-1], scale * weights[-1] + shift
        )
        logits.append(scale * margins + shift)
    blend = fit_logistic(np.column_stack(logits), true_labels, ridge=1.0, prior=0.5)
    return QualityModel(view_weights, blend, dict.fromkeys(VIEWS, 0))
