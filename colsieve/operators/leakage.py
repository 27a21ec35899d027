"""Target leakage detection, used to build or validate a deny-list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    isnull,
    lead,
    lit,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
)

from colsieve.bounded import create_local_df
from colsieve.functions.cells import as_category, column
from colsieve.operators.cleaning import TableSpec, clean_rows
from colsieve.shared_folder import stage


def rank_leaking_columns(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rank data columns, including deny-listed and sparse ones, by leave-one-out accuracy.

    For each cleaned row, a column predicts the most frequent label among the *other* rows with
    the same value, treating null as a value. Leaving the row out stops IDs and free text from
    scoring perfectly. Unique values fall back to the majority class; ties go to the smallest label.

    Returns per `column_name`: `deny_listed`, `n_distinct`, `n_right`, `accuracy`, the baseline
    `majority_share`, and `rank_no`. Both ratios are null if no rows remain after cleaning.
    """
    names = spec.data_columns(raw_df)
    counts_df = stage(
        _aggregate_value_counts(clean_rows(raw_df, spec, names), names, spec.target),
        "leakage",
    )

    # The target is aggregated like any other column, which yields class counts in the same pass.
    class_counts_df = counts_df.filter(col("position") == names.index(spec.target))
    majority_expr = min_by("label", struct(-col("n_leading"), "label"))
    majority_label, n_majority, n_rows = class_counts_df.agg(
        majority_expr, F.max("n_leading"), F.sum("n_leading")
    ).first()

    fallback_hits = when(col("label") == lit(majority_label), col("n_alone")).otherwise(
        0
    )
    totals_df = counts_df.groupBy("position").agg(
        F.sum("n_distinct").alias("n_distinct"),
        F.sum(col("n_right") + fallback_hits).alias("n_right"),
    )
    columns_df = create_local_df(
        raw_df.sparkSession,
        [
            (i, name, name in spec.deny_list)
            for i, name in enumerate(names)
            if name != spec.target
        ],
        "position int, column_name string, deny_listed boolean",
    )
    row_count = lit(n_rows).cast("double")
    metrics = {
        "accuracy": col("n_right") / row_count,
        "majority_share": lit(n_majority) / row_count,
        "rank_no": row_number().over(Window.orderBy(desc("n_right"), "column_name")),
    }
    return (
        columns_df.join(totals_df, "position", "left")
        .fillna(0)
        .withColumns(metrics)
        .drop("position")
    )


def _aggregate_value_counts(
    df: DataFrame, names: Sequence[str], target: str
) -> DataFrame:
    """Aggregate per column `position` and `label`, over values where that label is most frequent.

    Leaving a row out only lowers the count of its own label. Only rows with a value's top label
    can therefore be predicted correctly, and the two largest counts determine whether they are.
    """
    values = array([as_category(df.schema[name]) for name in names])
    unpivoted_df = df.select(
        column(target).alias("label"), posexplode(values).alias("position", "value")
    )
    # Spark applies the rank limit before the shuffle, so each task emits at most two rows per key.
    rank_window = Window.partitionBy("position", "value").orderBy(
        desc("count"), "label"
    )
    top_labels_df = (
        unpivoted_df.groupBy("position", "value", "label")
        .count()
        .withColumn("place", row_number().over(rank_window))
        .filter("place <= 2")
        .withColumn("rival", lead(struct("count", "label")).over(rank_window))
        .filter("place = 1")
    )
    count, runner_up = col("count"), col("rival")
    margin = count - 1 - coalesce(runner_up["count"], lit(0))
    is_correct = (margin > 0) | ((margin == 0) & (col("label") < runner_up["label"]))
    return top_labels_df.groupBy("position", "label").agg(
        F.count("*").alias("n_distinct"),
        F.sum(count).alias("n_leading"),
        F.sum(when(is_correct, count).otherwise(0)).alias("n_right"),
        count_if((count == 1) & isnull(runner_up)).alias("n_alone"),
    )
