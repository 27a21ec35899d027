"""Classification metrics computed for multiple models at once.

`predictions_df` holds `label` and `prediction` as class codes, and `by` lists the grouping columns
that identify a model or split. Rows are partially aggregated before the shuffle, so skew towards
one model is not a problem. 0/0 is treated as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    try_add,
    try_divide,
    try_element_at,
    when,
)

from colsieve.functions.vectors import is_finite_vector, log_loss, predicted_label


def filter_valid_outputs(outputs_df: DataFrame, n_classes: int) -> DataFrame:
    """Keep the rows with a known `label` and finite `logits`; add `prediction` and `loss`."""
    label, logits = col("label"), col("logits")
    valid_df = outputs_df.filter(
        label.between(0, n_classes - 1) & is_finite_vector(logits, n_classes)
    )
    return with_prediction_and_loss(valid_df.withColumn("label", label.cast("int")))


def with_prediction_and_loss(outputs_df: DataFrame) -> DataFrame:
    """Add `prediction` and log `loss` columns computed from `logits` and `label`."""
    logits = col("logits")
    return outputs_df.withColumns(
        {"prediction": predicted_label(logits), "loss": log_loss(logits, col("label"))}
    )


def class_weight(class_count: Column, total_count: Column, n_classes: int) -> Column:
    """Return the inverse-frequency weight that balances classes, or 0 for an absent class."""
    return _safe_divide(total_count, n_classes * class_count)


def class_weights(train_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return `label`, `class_name`, `n_train` and `class_weight` for each class, even if absent."""
    count_map = map_from_entries(collect_list(struct("label", "count")))
    totals_df = (
        train_df.groupBy("label")
        .count()
        .agg(count_map.alias("sizes"), F.sum("count").alias("n"))
    )
    n_train = coalesce(try_element_at("sizes", "label"), lit(0))
    return totals_df.select("*", _explode_classes(classes)).select(
        "label",
        "class_name",
        n_train.alias("n_train"),
        class_weight(n_train, col("n"), len(classes)).alias("class_weight"),
    )


def weighted_log_loss(
    predictions_df: DataFrame, by: Sequence[str], n_classes: int
) -> DataFrame:
    """Compute `n_rows`, `weight_sum` and the weighted mean `log_loss` per model and `split_name`.

    Every split uses the class weights derived from that model's training rows.
    """
    per_class_df = predictions_df.groupBy(*by, "split_name", "label").agg(
        count("*").alias("support"), F.sum("loss").alias("loss")
    )
    weighted_df = _with_train_weights(per_class_df, by, n_classes)
    return weighted_df.groupBy(*by, "split_name").agg(
        F.sum("support").alias("n_rows"),
        F.sum(col("weight") * col("support")).alias("weight_sum"),
        _mean_loss().alias("log_loss"),
    )


def aggregate_class_counts(
    predictions_df: DataFrame, by: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Count `support`, `predicted` and `hits` (true positives) per group and observed class.

    The columns in `sums` are summed over the rows whose true label is that class.
    """
    label = col("label")
    prediction = col("prediction")
    row_classes = when(label == prediction, array(label)).otherwise(
        array(label, prediction)
    )
    is_actual = label == col("_class")
    is_predicted = prediction == col("_class")
    return (
        predictions_df.withColumn("_class", explode(row_classes))
        .groupBy(*by, "_class")
        .agg(
            count_if(is_actual).alias("support"),
            count_if(is_predicted).alias("predicted"),
            count_if(is_actual & is_predicted).alias("hits"),
            *(F.sum(when(is_actual, col(name))).alias(name) for name in sums),
        )
        .withColumnRenamed("_class", "label")
    )


def macro_f1(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `n_classes` and `macro_f1` over the classes observed in each group."""
    grouped = aggregate_class_counts(predictions_df, by).groupBy(*by)
    return grouped.agg(
        coalesce(F.sum("support"), lit(0)).alias("n_rows"),
        count("*").cast("int").alias("n_classes"),
        coalesce(avg(_f1()), lit(0.0)).alias("macro_f1"),
    )


def streaming_macro_f1(
    predictions_df: DataFrame, by: Sequence[str], n_classes: int
) -> DataFrame:
    """Compute `macro_f1` on a stream in one aggregation, with two counters per class as state."""
    scores = []
    for code in range(n_classes):
        is_actual = col("label") == code
        is_predicted = col("prediction") == code
        denominator = F.sum(is_actual.cast("long") + is_predicted.cast("long"))
        scores.append(try_divide(2 * count_if(is_actual & is_predicted), denominator))
    totals_df = predictions_df.groupBy(*by).agg(
        count("*").alias("n_rows"), array(scores).alias("f1")
    )
    observed_f1 = array_compact("f1")
    return totals_df.select(
        *by,
        "n_rows",
        size(observed_f1).alias("n_classes"),
        _safe_divide(
            aggregate(observed_f1, lit(0.0), try_add), size(observed_f1)
        ).alias("macro_f1"),
    )


def confusion_matrix(
    predictions_df: DataFrame, by: Sequence[str], n_classes: int
) -> DataFrame:
    """Count `n_rows` per group, true `label` and `prediction`, including zero-count cells."""
    cell_idx = col("label").cast("long") * n_classes + col("prediction")
    counts_df = predictions_df.groupBy(*by, cell_idx.alias("cell")).count()
    count_map = map_from_entries(collect_list(struct("cell", "count")))
    codes = sequence(lit(0), lit(n_classes - 1))
    return (
        counts_df.groupBy(*by)
        .agg(count_map.alias("cells"))
        .withColumn("label", explode(codes))
        .withColumn("prediction", explode(codes))
        .withColumn("n_rows", coalesce(try_element_at("cells", cell_idx), lit(0)))
        .drop("cells")
    )


def class_report(
    predictions_df: DataFrame, by: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    """Compute support, precision, recall and F1 per group and class, including unseen classes."""
    count_cols = ("support", "predicted", "hits")
    count_map = map_from_entries(collect_list(struct("label", struct(*count_cols))))
    class_counts = try_element_at("tallies", "label")
    return (
        aggregate_class_counts(predictions_df, by)
        .groupBy(*by)
        .agg(count_map.alias("tallies"))
        .select("*", _explode_classes(classes))
        .withColumns(
            {name: coalesce(class_counts[name], lit(0)) for name in count_cols}
        )
        .withColumns(
            {"precision_score": _precision(), "recall_score": _recall(), "f1": _f1()}
        )
        .drop("tallies", "predicted", "hits")
    )


def report_averages(
    predictions_df: DataFrame, by: Sequence[str], n_classes: int
) -> DataFrame:
    """Compute accuracy and the class report's macro and support-weighted averages per group.

    These macro averages count unseen classes as 0, so they can be lower than `macro_f1`'s.
    """
    metrics = {"precision": _precision(), "recall": _recall(), "f1": _f1()}
    n_rows = F.sum("support")
    macro_avgs = [
        (F.sum(value) / n_classes).alias(f"macro_{name}")
        for name, value in metrics.items()
    ]
    weighted_avgs = [
        _safe_divide(F.sum(value * col("support")), n_rows).alias(f"weighted_{name}")
        for name, value in metrics.items()
    ]
    grouped = aggregate_class_counts(predictions_df, by).groupBy(*by)
    return grouped.agg(
        n_rows.alias("n_rows"),
        _accuracy().alias("accuracy"),
        *macro_avgs,
        *weighted_avgs,
    )


def evaluate_splits(
    predictions_df: DataFrame, by: Sequence[str], n_classes: int
) -> DataFrame:
    """Compute `n_rows`, `accuracy`, `macro_f1` and `log_loss` per model and split in one pass."""
    counts_df = aggregate_class_counts(
        predictions_df, [*by, "split_name"], sums=["loss"]
    )
    weighted_df = _with_train_weights(counts_df, by, n_classes)
    return weighted_df.groupBy(*by, "split_name").agg(
        F.sum("support").alias("n_rows"),
        _accuracy().alias("accuracy"),
        avg(_f1()).alias("macro_f1"),
        _mean_loss().alias("log_loss"),
    )


def detect_majority_collapse(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Check whether each model with train and test rows predicts only its training majority class.

    `majority_f1` is the baseline `test_f1` obtained by always predicting that class.
    """
    split_name = col("split_name")
    label = col("label")
    support = col("support")
    counts_df = aggregate_class_counts(
        predictions_df.filter(split_name.isin("train", "test")), [*by, "split_name"]
    )
    majority_expr = min_by(label, when(split_name == "train", struct(-support, label)))
    test_df = counts_df.withColumn(
        "majority_label", majority_expr.over(Window.partitionBy(*by))
    ).filter((split_name == "test") & isnotnull("majority_label"))

    def sum_for_majority(count_col: str) -> Column:
        return F.sum(when(label == col("majority_label"), col(count_col)).otherwise(0))

    n_test = F.sum(support)
    n_other_classes = count_if((support > 0) & (label != col("majority_label")))
    majority_class_f1 = (
        2 * sum_for_majority("support") / (sum_for_majority("support") + n_test)
    )
    return test_df.groupBy(*by, "majority_label").agg(
        n_test.alias("n_test"),
        count_if(col("predicted") > 0).cast("int").alias("n_predicted"),
        (sum_for_majority("predicted") / n_test).alias("majority_share"),
        (sum_for_majority("predicted") == n_test).alias("collapsed"),
        avg(_f1()).alias("test_f1"),
        (majority_class_f1 / (n_other_classes + 1)).alias("majority_f1"),
    )


def _with_train_weights(
    per_class_df: DataFrame, by: Sequence[str], n_classes: int
) -> DataFrame:
    """Add each class's `weight`. A model's window partition has one row per split and class."""
    n_train = F.sum(when(col("split_name") == "train", col("support")))
    class_count = n_train.over(Window.partitionBy(*by, "label"))
    totals_df = per_class_df.withColumn(
        "n_train", n_train.over(Window.partitionBy(*by))
    )
    return totals_df.withColumn(
        "weight", class_weight(class_count, col("n_train"), n_classes)
    )


def _explode_classes(classes: Sequence[str]) -> Column:
    return posexplode(lit(list(classes))).alias("label", "class_name")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _precision() -> Column:
    return _safe_divide(col("hits"), col("predicted"))


def _recall() -> Column:
    return _safe_divide(col("hits"), col("support"))


def _f1() -> Column:
    return _safe_divide(2 * col("hits"), col("support") + col("predicted"))


def _accuracy() -> Column:
    return _safe_divide(F.sum("hits"), F.sum("support"))


def _mean_loss() -> Column:
    weight = col("weight")
    return try_divide(F.sum(weight * col("loss")), F.sum(weight * col("support")))
