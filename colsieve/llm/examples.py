"""Bounded sampling of training examples for the classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    isnotnull,
    struct,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from colsieve.bounded import collect_bounded, create_local_df
from colsieve.functions.randomness import uniform

MAX_GROUPS = 2000


def sample_rows(df: DataFrame, key: str, sample_size: int, seed: int) -> DataFrame:
    """Return a seeded sample of up to `sample_size` rows, keeping only the maximum row per key.

    Rows are first downsampled to slightly more than `sample_size` to bound the data per task.
    """
    draws_df = _with_random_draw(df, key, sample_size, seed)
    (approx_count,) = draws_df.agg(approx_count_distinct("_draw")).first()
    grouped = draws_df.filter(col("_draw") < _rate(sample_size, approx_count)).groupBy(
        "_draw"
    )
    return (
        grouped.agg(_max_row(df)).orderBy("_draw").limit(sample_size).select("_row.*")
    )


def sample_per_group(
    df: DataFrame, by: str, key: str, sample_size: int, seed: int
) -> DataFrame:
    """Like `sample_rows`, but stratified: split `sample_size` equally across the values of `by`.

    Each group gets at least one row. Rows where `by` is null are dropped.
    """
    draws_df = _with_random_draw(df.filter(isnotnull(by)), key, sample_size, seed)
    counts_df = draws_df.groupBy(by).agg(approx_count_distinct("_draw"))
    group_sizes = collect_bounded(counts_df, MAX_GROUPS, f"values of {by}")
    rows_per_group = max(sample_size // max(len(group_sizes), 1), 1)
    rates_df = create_local_df(
        df.sparkSession,
        [(group, _rate(rows_per_group, size)) for group, size in group_sizes],
        StructType([df.schema[by], StructField("_rate", DoubleType())]),
    )
    row_number = F.row_number().over(Window.partitionBy(by).orderBy("_draw"))
    return (
        draws_df.join(broadcast(rates_df), by)
        .filter(col("_draw") < col("_rate"))
        .groupBy(by, "_draw")
        .agg(_max_row(df))
        .withColumn("_place", row_number)
        .filter(col("_place") <= rows_per_group)
        .select("_row.*")
    )


def sample_labels(
    labels: DataFrame, doc_id: str, label: str, limit: int, seed: int
) -> DataFrame:
    """Sample the `id` and `label` of at most `limit` documents, without stratifying by class.

    Rows with a null id or a label other than 0 or 1 are ignored. Conflicting labels for the same
    document resolve to 1.
    """
    valid_df = labels.select(
        col(doc_id).alias("id"), col(label).try_cast("int").alias("label")
    )
    valid_df = valid_df.filter(isnotnull("id") & col("label").isin(0, 1))
    deduplicated_df = valid_df.groupBy("id").agg(F.max("label").alias("label"))
    return sample_rows(deduplicated_df, "id", limit, seed)


def _with_random_draw(
    df: DataFrame, key: str, sample_size: int, seed: int
) -> DataFrame:
    return df.withColumn("_draw", uniform(seed, f"sample {sample_size}", key))


def _rate(sample_size: int, approx_count: int) -> float:
    """Return a sampling rate with headroom for count estimation error and sampling variance."""
    return (1.25 * sample_size + 20) / max(approx_count, 1)


def _max_row(df: DataFrame) -> Column:
    return F.max(struct(*df.columns)).alias("_row")
