"""Exact medians and ranges of numeric columns, plus median imputation and min-max scaling.

Medians are computed by iterative histogram refinement. Raw values are never sorted, shuffled or
buffered: each pass counts them into buckets, and the next refines only the bucket containing the
median rank. Counts and codes take one pass, and any column of doubles takes at most five.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    log,
    posexplode,
    when,
)

from colsieve.functions.cells import as_number, scaled

# Buckets per factor of e in the first pass, and per interval in later passes.
_LOG_BUCKETS = 4096
_LINEAR_BUCKETS = 16384

# Strict lower bound on the natural logarithm of any positive double.
_MIN_LOG = -746


@dataclass(frozen=True)
class NumericStats:
    """The range and exact median of a column's non-null values."""

    minimum: float
    maximum: float
    median: float


def compute_numeric_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, NumericStats]:
    """Compute statistics for each column that has at least one numeric value."""
    if not columns:
        return {}
    numeric_cols = [as_number(df.schema[name]) for name in columns]
    value = F.col("value")
    magnitude = floor((log(F.abs(value)) - _MIN_LOG) * _LOG_BUCKETS)
    log_bucket = when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
    median_ranks = expr("array((total + 1) DIV 2, total DIV 2 + 1)")
    buckets = _find_rank_buckets(df, numeric_cols, log_bucket, median_ranks)
    rank_values = _resolve_rank_values(
        df, [numeric_cols[bucket.series] for bucket in buckets], buckets
    )
    return {
        columns[bucket.series]: NumericStats(
            bucket.minimum, bucket.maximum, _mean(lower, upper)
        )
        for bucket, lower, upper in zip(
            buckets[::2], rank_values[::2], rank_values[1::2]
        )
    }


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double and impute nulls with the exact median."""
    medians = {
        name: stats.median for name, stats in compute_numeric_stats(df, columns).items()
    }
    return df.withColumns(
        {
            name: coalesce(as_number(df.schema[name]), lit(medians.get(name)))
            for name in columns
        }
    )


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale the columns to [0, 1]. A constant column becomes 0, and nulls stay null."""
    numeric_cols = [as_number(df.schema[name]) for name in columns]
    ranges = df.agg(*(array(F.min(col), F.max(col)) for col in numeric_cols)).first()
    return df.withColumns(
        {
            name: col if low is None else scaled(col, low, high)
            for name, col, (low, high) in zip(columns, numeric_cols, ranges)
        }
    )


def _find_rank_buckets(
    df: DataFrame, numeric_cols: Sequence[Column], bucket: Column, ranks: Column
) -> list[Row]:
    """Find the bucket containing each of `ranks` for every column, in one histogram pass.

    Returns rows ordered by `series` (the column index) and rank, each with the bucket's `size`,
    its `low` and `high` values, and the 1-based `offset` of the rank within the bucket.
    """
    unpivoted_df = df.select(posexplode(array(*numeric_cols)).alias("series", "value"))
    histogram_df = (
        unpivoted_df.filter(isnotnull("value"))
        .groupBy("series", bucket.alias("bucket"))
        .agg(
            count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    running_window = Window.partitionBy("series").orderBy("bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = histogram_df.withColumns(
        {
            "below": F.sum("size").over(running_window) - F.col("size"),
            "total": F.sum("size").over(full_window),
            "minimum": F.min("low").over(full_window),
            "maximum": F.max("high").over(full_window),
        }
    )
    rank_buckets_df = (
        cumulative_df.withColumn("rank", explode(ranks))
        .withColumn("offset", expr("rank - below"))
        .filter("offset BETWEEN 1 AND size")
    )
    return sorted(rank_buckets_df.collect(), key=lambda row: (row.series, row.rank))


def _resolve_rank_values(
    df: DataFrame, numeric_cols: Sequence[Column], buckets: Sequence[Row]
) -> list[float]:
    """Return the value at each bucket's offset, recursing if its bounds do not determine it."""
    values = [bucket.low if bucket.offset == 1 else bucket.high for bucket in buckets]
    unresolved = {
        i: bucket
        for i, bucket in enumerate(buckets)
        if bucket.low < bucket.high and 1 < bucket.offset < bucket.size
    }
    if not unresolved:
        return values

    def get_bucket_field(name: str) -> Column:
        return get(lit([bucket[name] for bucket in unresolved.values()]), "series")

    in_range_cols = [
        when(numeric_cols[i].between(bucket.low, bucket.high), numeric_cols[i])
        for i, bucket in unresolved.items()
    ]
    fraction = (F.col("value") - get_bucket_field("low")) / (
        get_bucket_field("high") - get_bucket_field("low")
    )
    refined_buckets = _find_rank_buckets(
        df,
        in_range_cols,
        floor(fraction * _LINEAR_BUCKETS),
        array(get_bucket_field("offset")),
    )
    for i, value in zip(
        unresolved,
        _resolve_rank_values(
            df, [numeric_cols[i] for i in unresolved], refined_buckets
        ),
    ):
        values[i] = value
    return values


def _mean(lower: float, upper: float) -> float:
    return lower if lower == upper else lower / 2 + upper / 2
