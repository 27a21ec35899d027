"""Training, inference and evaluation of neural classifiers on the prepared cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from colsieve.learning import assessment, inference
from colsieve.learning.continuation import resume_training
from colsieve.operators import metrics
from colsieve.operators.trials import get_best_mask
from colsieve.plans.catalog import (
    N_CLASSES,
    N_FEATURES,
    class_names,
    load_cohort,
    table,
    load_training_set,
    load_valid_trials,
)
from colsieve.shared_folder import new_folder_path
from colsieve.sources.outputs import publish


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss weight of each class to compensate for class imbalance.

    Returns one row per class. Classes with no training rows get a weight of 0.
    """
    train_df = load_cohort(spark, data_dir).filter(col("split_name") == "train")
    return metrics.class_weights(train_df, class_names(spark, data_dir))


def predict_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class of every row, labelled or not, with each saved network.

    Invalid networks and rows with a malformed feature vector are skipped.
    """
    features_df = table(spark, data_dir, "feature_rows").select("sample_id", "features")
    predictions_df = inference.name_predictions(
        _outputs(features_df, data_dir), class_names(spark, data_dir)
    )
    return predictions_df.select("network_id", "sample_id", "prediction", "class_name")


def evaluate_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy, macro-F1 and loss of each saved network on each split."""
    cohort_df = load_cohort(spark, data_dir).select("split_name", "label", "features")
    predictions_df = metrics.with_prediction_and_loss(_outputs(cohort_df, data_dir))
    return metrics.evaluate_splits(predictions_df, ["network_id"], N_CLASSES)


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network on all features and score the cohort with its best epoch's weights.

    Returns each valid row's prediction and the probability assigned to its true class. Every row
    also includes the best epoch, the number of epochs run and the validation loss.
    """
    with load_training_set(spark, data_dir) as training_set:
        fit = assessment.train_variants(training_set, {"all": "1" * N_FEATURES})["all"]
        val_loss = fit.val_loss if training_set.can_validate else None
    outputs_df = inference.apply_networks(
        load_cohort(spark, data_dir), {0: fit.network}
    )
    return metrics.with_prediction_and_loss(outputs_df).select(
        "sample_id",
        "split_name",
        "label",
        "prediction",
        exp(-col("loss")).alias("label_probability"),
        lit(fit.best_epoch).alias("best_epoch"),
        lit(len(fit.losses)).alias("epochs_run"),
        lit(val_loss).cast("double").alias("val_loss"),
    )


def continue_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume training the saved networks, save their best weights, and return their loss curves.

    Returns one row per network and epoch, with the training loss before the weight update and
    the validation loss after it.
    """
    networks_df = table(spark, data_dir, "stored_networks")
    with load_training_set(spark, data_dir) as training_set:
        return resume_training(
            training_set, networks_df, new_folder_path(spark, "networks")
        ).curves


def compare_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the best logged subset's F1 with the baseline's on rows held out from all searches.

    Returns one row each for the variants 'selected' and 'all', both trained from scratch.
    """
    masks = assessment.against_baseline(_load_best_mask(spark, data_dir), N_FEATURES)
    with load_training_set(spark, data_dir) as training_set:
        fits = assessment.train_variants(training_set, masks)
    return assessment.compare_variants(load_cohort(spark, data_dir), fits)


def diagnose_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network on the best logged subset and evaluate its per-class performance.

    Publishes the confusion matrix, the classification report and its averages. Returns the report
    joined with the pivoted confusion matrix.
    """
    mask = _load_best_mask(spark, data_dir)
    if mask is None:
        raise ValueError("the trial log holds no subset to diagnose")
    with load_training_set(spark, data_dir) as training_set:
        network = assessment.train_variants(training_set, {"selected": mask})[
            "selected"
        ].network
    diagnostics = assessment.diagnose(
        load_cohort(spark, data_dir), network, class_names(spark, data_dir)
    )
    tables = publish(new_folder_path(spark, "diagnosis"), diagnostics._asdict())
    prediction_cols = [f"predicted_{label}" for label in range(N_CLASSES)]
    by_label = tables["confusion_matrix"].groupBy("label")
    matrix_df = by_label.pivot("prediction", list(range(N_CLASSES))).sum("n_rows")
    report_df = tables["class_report"].join(
        matrix_df.toDF("label", *prediction_cols), "label"
    )
    metric_cols = ["precision_score", "recall_score", "f1"]
    return report_df.select(
        "label", "class_name", "support", *prediction_cols, *metric_cols
    )


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the subset and baseline models 20 times to separate real differences from noise.

    Returns the test F1 of every repeat, with its variant's mean and standard deviation.
    """
    masks = assessment.against_baseline(_load_best_mask(spark, data_dir), N_FEATURES)
    with load_training_set(spark, data_dir) as training_set:
        return assessment.score_stability(
            load_cohort(spark, data_dir), training_set, masks, repeats=20
        )


def _outputs(df: DataFrame, data_dir: str) -> DataFrame:
    networks_df = table(df.sparkSession, data_dir, "stored_networks")
    return inference.apply_stored_networks(df, networks_df, N_FEATURES, N_CLASSES)


def _load_best_mask(spark: SparkSession, data_dir: str) -> str | None:
    return get_best_mask(
        load_valid_trials(spark, data_dir).filter(col("n_selected") > 0)
    )
