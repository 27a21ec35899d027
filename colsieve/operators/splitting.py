"""Train/validation/test splits of labelled rows: 70/15/15 holdout or k-fold cross-validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    posexplode,
    row_number,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import StructType

from colsieve.bounded import create_local_df
from colsieve.functions.cells import column
from colsieve.functions.randomness import DEFAULT_SEED, random_bits, uniform
from colsieve.operators.categories import class_sizes
from colsieve.operators.running import with_running_aggregate

SPLITS = ("train", "val", "test")

# Percentage of rows in the train set; the rest is split evenly between validation and test.
TRAIN_PERCENT = 70

# The top 16 bits of each row's hash partition a class into blocks that are processed in parallel.
_FOLD_BLOCK_BITS = 48


def split_quotas(class_counts: Sequence[int]) -> list[tuple[int, int, int]]:
    """Return the train, validation and test row counts for each class.

    Split totals are computed first and then apportioned among the classes, because rounding each
    class independently would accumulate error in the totals.
    """
    train_counts = _apportion(sum(class_counts) * TRAIN_PERCENT // 100, class_counts)
    holdout_counts = [
        count - n_train for count, n_train in zip(class_counts, train_counts)
    ]
    val_counts = _apportion(sum(holdout_counts) // 2, holdout_counts)
    return [
        (n_train, n_val, n_holdout - n_val)
        for n_train, n_val, n_holdout in zip(train_counts, val_counts, holdout_counts)
    ]


def stratified_split(
    df: DataFrame,
    label_col: str,
    key_cols: Sequence[str],
    seed: int = DEFAULT_SEED,
    class_counts: Mapping | None = None,
) -> DataFrame:
    """Add `split_name` so that every class meets its `split_quotas` exactly.

    Each row gets a pseudorandom sort key from the unique key `key_cols`, and the lowest sort keys
    in each class go to the train set. The full rows are neither sorted nor shuffled: passes over
    a narrow projection find each class's two split boundaries, and every row's sort key is
    compared with them. Pass precomputed `class_sizes` as `class_counts` to avoid recounting.
    """
    if "split_name" in df.columns:
        raise ValueError(
            "the table already has a column 'split_name'; rename or drop it first"
        )
    spark = df.sparkSession
    row_hash = random_bits(seed, "split", *map(column, key_cols)).alias("_draw")
    sort_key = struct(row_hash, *map(column, key_cols))
    sort_keys_df = df.select(
        column(label_col).alias("_class"), sort_key.alias("ticket")
    )
    class_counts = class_counts or class_sizes(sort_keys_df, col("_class"))

    boundary_ranks = []
    for label, (n_train, n_val, _) in zip(
        class_counts, split_quotas(list(class_counts.values()))
    ):
        boundary_ranks += [(label, "train", n_train), (label, "val", n_train + n_val)]
    schema = (
        StructType([sort_keys_df.schema["_class"]])
        .add("split", "string")
        .add("rank", "long")
    )
    max_class_size = max(class_counts.values(), default=1)
    boundaries_df = _find_split_boundaries(
        sort_keys_df, create_local_df(spark, boundary_ranks, schema), max_class_size
    )

    def get_upper_bound(split: str) -> Column:
        return F.max(when(col("split") == split, col("ticket"))).alias(f"_last_{split}")

    class_bounds_df = boundaries_df.groupBy("_class").agg(
        get_upper_bound("train"), get_upper_bound("val")
    )
    class_bounds_df = broadcast(
        create_local_df(spark, class_bounds_df.collect(), class_bounds_df.schema)
    )
    split_name = (
        when(sort_key <= col("_last_train"), "train")
        .when(sort_key <= col("_last_val"), "val")
        .otherwise("test")
    )
    joined_df = df.join(class_bounds_df, column(label_col) == col("_class"), "left")
    return joined_df.withColumn("split_name", split_name).drop(*class_bounds_df.columns)


def stable_split(
    df: DataFrame, key_cols: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `split_name` by hashing each row's key, so assignments are stable as the data changes."""
    percentile = 100 * uniform(seed, "stable split", *map(column, key_cols))
    split_name = (
        when(percentile < TRAIN_PERCENT, "train")
        .when(percentile < (100 + TRAIN_PERCENT) / 2, "val")
        .otherwise("test")
    )
    return df.withColumn("split_name", split_name)


def stratified_folds(
    df: DataFrame,
    label_col: str,
    key_cols: Sequence[str],
    n_folds: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a 1-based `fold_no`, assigning each class's rows to folds round-robin in random order.

    The order depends on `seed` and the unique key `key_cols`. No task processes a whole class.
    """
    if "fold_no" in df.columns:
        raise ValueError(
            "the table already has a column 'fold_no'; rename or drop it first"
        )
    hashed_df = df.select(
        struct("*").alias("row"),
        column(label_col).alias("class"),
        random_bits(seed, "folds", *map(column, key_cols)).alias("draw"),
    )
    ranked_df = with_running_aggregate(
        hashed_df, ["class"], "draw", lit(1), F.sum, _FOLD_BLOCK_BITS
    )
    fold_no = (col("through") - 1) % n_folds + 1
    return ranked_df.select("row.*", fold_no.cast("int").alias("fold_no"))


def validation_fold(test_fold: int, n_folds: int) -> int:
    """Return the fold after `test_fold`, wrapping around to fold 1."""
    return test_fold % n_folds + 1


def split_by_fold(df: DataFrame, test_fold: int, n_folds: int) -> DataFrame:
    """Add `split_name`: 'test' for `test_fold`, 'val' for the next fold, and 'train' otherwise."""
    fold_no = col("fold_no")
    val_fold = validation_fold(test_fold, n_folds)
    holdout_split = when(fold_no == test_fold, "test").when(fold_no == val_fold, "val")
    return df.withColumn("split_name", holdout_split.otherwise("train"))


def summarize_splits(df: DataFrame) -> DataFrame:
    """Return each split's row count and feature mean per `label` and `feature_idx`."""
    exploded_df = df.select(
        "label", "split_name", posexplode("features").alias("feature_idx", "x")
    )
    split_values = {name: when(col("split_name") == name, col("x")) for name in SPLITS}
    return exploded_df.groupBy("label", "feature_idx").agg(
        *(F.count(split_values[name]).alias(f"n_{name}") for name in SPLITS),
        avg("x").alias("mean_all"),
        *(avg(split_values[name]).alias(f"mean_{name}") for name in SPLITS),
    )


def _apportion(total: int, sizes: Sequence[int]) -> list[int]:
    """Allocate `total` in proportion to `sizes` by largest remainder, breaking ties by index."""
    size_sum = sum(sizes) or 1
    quotas = [total * size // size_sum for size in sizes]
    by_remainder = sorted(
        range(len(sizes)), key=lambda i: -(total * sizes[i] % size_sum)
    )
    for i in by_remainder[: total - sum(quotas)]:
        quotas[i] += 1
    return quotas


def _find_split_boundaries(
    sort_keys_df: DataFrame, ranks_df: DataFrame, max_class_size: int
) -> DataFrame:
    """Return the sort key at each rank in `ranks_df`, broadcasting only two rows per class.

    Hashes are uniform, so their top bits partition a class of n rows into about sqrt(n) buckets of
    sqrt(n) rows. One window runs over the bucket counts, the other within a single bucket.
    """
    bucket_bits = max_class_size.bit_length() // 2 + 1
    bucketed_df = sort_keys_df.withColumn(
        "bucket", shiftright("ticket._draw", 64 - bucket_bits)
    )
    cumulative_window = Window.partitionBy("_class").orderBy("bucket")
    boundary_buckets_df = (
        bucketed_df.groupBy("_class", "bucket")
        .agg(F.count("*").alias("size"))
        .withColumn("below", F.sum("size").over(cumulative_window) - col("size"))
        .join(broadcast(ranks_df), "_class")
        .filter("rank - below BETWEEN 1 AND size")
    )
    offset = row_number().over(Window.partitionBy("_class", "split").orderBy("ticket"))
    return (
        bucketed_df.join(broadcast(boundary_buckets_df), ["_class", "bucket"])
        .withColumn("offset", offset)
        .filter("offset = rank - below")
    )
