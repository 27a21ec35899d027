"""Repartitioning and salting helpers that mitigate data skew, especially in joins on hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Maximum number of salt buckets, and therefore tasks, for the rows of a single key.
SALT_BUCKETS = 2**13


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def salt_bucket(spread_by: Column) -> Column:
    """Hash `spread_by` to a deterministic salt in [0, `SALT_BUCKETS`)."""
    # Unlike `pmod`, this is non-nullable, so joins add no null filter that hinders shuffle reuse.
    return xxhash64(spread_by).bitwiseAND(SALT_BUCKETS - 1)


def with_group_totals(
    df: DataFrame,
    by: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: Column,
    having: str = "true",
) -> DataFrame:
    """Add group aggregates to every row, using a salted join instead of a window to avoid skew.

    Rows are salted by `spread_by`, and a group's aggregates are replicated only to the buckets
    that contain its rows. Keys must not be null; if `by` is empty, the whole table is one group.
    Only groups whose aggregates satisfy the `having` condition are returned.
    """
    salted_df = df.withColumn("_lane", salt_bucket(spread_by))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    totals_df = salted_df.groupBy(*by).agg(
        *agg_exprs, collect_set("_lane").alias("_lane")
    )
    replicated_df = totals_df.filter(having).withColumn("_lane", explode("_lane"))
    return salted_df.join(replicated_df, [*by, "_lane"]).drop("_lane")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    frequency_col: str,
    spread_by: Column,
) -> DataFrame:
    """Left-join `df` to a lookup table that has one row per key and is too large to broadcast.

    `frequency_col` in `lookup_df` is the expected fraction of rows with each key. Salt buckets
    are allocated proportionally, so hot keys are split while the lookup table grows by fewer than
    `SALT_BUCKETS` rows. Both sides remain plain shuffles, so Spark's skew join optimization can
    still split any unexpectedly hot key.
    """
    # Safe to broadcast: frequencies sum to at most 1, leaving under SALT_BUCKETS two-integer rows.
    hot_keys_df = broadcast(
        lookup_df.filter(col(frequency_col) * SALT_BUCKETS > 1)
        .groupBy(xxhash64(join_key).alias("_hash"))
        .agg(ceil(F.max(frequency_col) * SALT_BUCKETS).alias("_lanes"))
    )

    def with_bucket_count(side_df: DataFrame) -> DataFrame:
        return side_df.withColumn("_hash", xxhash64(join_key)).join(
            hot_keys_df, "_hash", "left"
        )

    n_buckets = coalesce("_lanes", lit(1))
    salted_df = with_bucket_count(df).withColumn(
        "_lane", pmod(xxhash64(spread_by), n_buckets)
    )
    replicated_df = with_bucket_count(lookup_df).withColumn(
        "_lane", explode(sequence(lit(0), n_buckets - 1))
    )
    return (
        salted_df.drop("_hash", "_lanes")
        .join(
            replicated_df.drop("_hash", "_lanes", frequency_col),
            [join_key, "_lane"],
            "left",
        )
        .drop("_lane")
    )
