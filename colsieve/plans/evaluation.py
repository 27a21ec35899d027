"""Batch evaluation of multiple classifiers from their logged outputs."""

from pyspark.sql import DataFrame, SparkSession

from colsieve.operators import metrics
from colsieve.plans.catalog import N_CLASSES, class_names, table

MODEL_KEY = ["model_id"]
MODEL_SPLIT_KEY = ["model_id", "split_name"]


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss per model and split, upweighting rare classes as in training.

    The loss is null for a split if none of its classes have training rows.
    """
    return metrics.weighted_log_loss(
        _load_valid_cases(spark, data_dir, "loss"), MODEL_KEY, N_CLASSES
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per model and split.

    Returns every pair of true and predicted classes, including pairs with a zero count.
    """
    return metrics.confusion_matrix(
        _load_valid_cases(spark, data_dir), MODEL_SPLIT_KEY, N_CLASSES
    )


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro-F1, the metric used to compare feature subsets, per model and split.

    The mean covers only the classes that occur in the split as a label or a prediction.
    """
    return metrics.macro_f1(_load_valid_cases(spark, data_dir), MODEL_SPLIT_KEY)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for every named class, per model and split."""
    return metrics.class_report(
        _load_valid_cases(spark, data_dir),
        MODEL_SPLIT_KEY,
        class_names(spark, data_dir),
    )


def report_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and the macro and weighted averages for each classification report."""
    return metrics.report_averages(
        _load_valid_cases(spark, data_dir), MODEL_SPLIT_KEY, N_CLASSES
    )


def collapse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect models that always predict the majority class of their training data.

    Returns one row per model that has both train and test rows, comparing its test F1 with that
    of a majority-class baseline.
    """
    return metrics.detect_majority_collapse(
        _load_valid_cases(spark, data_dir), MODEL_KEY
    )


def _load_valid_cases(
    spark: SparkSession, data_dir: str, value_col: str = "prediction"
) -> DataFrame:
    """Load valid model outputs, reducing logits to the scalar `value_col` before deduplicating."""
    valid_df = metrics.filter_valid_outputs(
        table(spark, data_dir, "model_outputs"), N_CLASSES
    )
    return valid_df.select(*MODEL_SPLIT_KEY, "case_id", "label", value_col).distinct()
