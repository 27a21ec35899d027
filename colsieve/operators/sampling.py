"""Fitness-proportional selection and stratified sampling over whole tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from colsieve.bounded import collect_bounded, create_local_df
from colsieve.functions.randomness import DEFAULT_SEED, uniform
from colsieve.operators.categories import MAX_CLASSES
from colsieve.operators.running import with_running_aggregate, with_position
from colsieve.operators.skew import salt_bucket


def with_probability(
    df: DataFrame, score_col: str, by: Sequence[str], spread_by: Column
) -> DataFrame:
    """Add `probability`: each score minus its group's minimum, normalized to sum to 1 per group.

    If all scores in a group are equal, its rows are equally likely. Groups are salted by
    `spread_by`, as in `with_group_totals`. Weights are summed relative to each salt bucket's
    minimum and then rebased to the group's minimum, because `sum - n * min` suffers catastrophic
    cancellation when scores are nearly equal.
    """
    salted_key = [*by, "_lane"]
    group_window = Window.partitionBy(*by)
    salted_df = df.withColumn("_lane", salt_bucket(spread_by))
    with_min_df = salted_df.withColumn(
        "_low", F.min(score_col).over(Window.partitionBy(*salted_key))
    )
    buckets_df = with_min_df.groupBy(*salted_key, "_low").agg(
        count("*").alias("_size"), F.sum(col(score_col) - col("_low")).alias("_leads")
    )
    rebased_sum = col("_leads") + col("_size") * (col("_low") - col("_lowest"))
    totals_df = buckets_df.withColumn(
        "_lowest", F.min("_low").over(group_window)
    ).withColumns(
        {
            "_leads": F.sum(rebased_sum).over(group_window),
            "_size": F.sum("_size").over(group_window),
        }
    )
    normalized_weight = try_divide(col(score_col) - col("_lowest"), "_leads")
    probability = coalesce(normalized_weight, 1 / col("_size"))
    return salted_df.join(totals_df, salted_key).select(
        *df.columns, probability.alias("probability")
    )


def roulette_sample(
    df: DataFrame,
    key_cols: Sequence[str],
    score_col: str,
    draws_df: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample rows with replacement, weighted as in `with_probability` over the whole table.

    Rows are ordered by the unique key `key_cols`. A draw in [0, 1) selects the first row whose
    cumulative probability is at least that value. `draws_df` has columns `draw_no` and `spin`,
    and defaults to one random draw per input row. Returns the draws with the selected rows' keys.

    Draws are unioned and sorted with the cumulative distribution (CDF) instead of joined to it.
    This avoids skew from a high-probability row or a long range of low-probability rows.
    """
    row_key = struct(*key_cols)
    spark = df.sparkSession
    indexed_df = with_position(df.select(*key_cols, score_col), key_cols, "_slot")
    n_rows, min_score, last_position = indexed_df.agg(
        count("*"), F.min(score_col), F.max("_slot")
    ).first()
    weight = col(score_col) - lit(min_score)
    total_weight = indexed_df.agg(F.sum(weight)).first()[0]
    probability = weight / total_weight if total_weight else lit(1 / max(n_rows, 1))
    # Force the last CDF value to 1, since rounding error may leave the sum slightly off.
    cdf = when(col("_slot") == last_position, 1.0).otherwise(col("through"))
    cdf_df = with_running_aggregate(indexed_df, [], "_slot", probability, F.sum).select(
        cdf.alias("spin"), row_key.alias("_row")
    )

    if draws_df is None:
        draw_ids_df = spark.range(1, n_rows + 1).toDF("draw_no")
        draws_df = draw_ids_df.withColumn("spin", uniform(seed, "spin", "draw_no"))
    # In descending order, the running minimum key identifies the first row with CDF >= the draw.
    order_by = [desc("spin"), asc_nulls_first("draw_no"), "_row"]
    merged_df = with_position(
        cdf_df.unionByName(draws_df, allowMissingColumns=True), order_by, "_place"
    )
    sampled_df = with_running_aggregate(
        merged_df, [], "_place", col("_row"), F.min
    ).filter(isnotnull("draw_no"))
    return sampled_df.select("draw_no", "spin", "through.*")


def stratified_sample(
    df: DataFrame,
    strata_cols: Sequence[str],
    key_cols: Sequence[str],
    fraction: float,
    at_least: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample about `fraction` of each stratum, or about `at_least` rows if that is more."""
    rate = greatest(lit(float(fraction)), at_least / count("*"))
    rates_df = df.groupBy(*strata_cols).agg(rate.alias("_rate"))
    rate_rows = collect_bounded(rates_df, MAX_CLASSES, "strata")
    local_rates_df = create_local_df(df.sparkSession, rate_rows, rates_df.schema)
    joined_df = df.join(broadcast(local_rates_df), list(strata_cols))
    return joined_df.filter(uniform(seed, "sample", *key_cols) < col("_rate")).select(
        df.columns
    )
