"""Approximate preprocessing statistics, computed in one scan with fixed memory per column."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from colsieve.functions.cells import as_category, as_number, column
from colsieve.operators.profiling import aggregate_per_column


def estimate_distinct(value: Column, register_bits: int = 14) -> Column:
    """Count distinct integers or non-empty strings with HyperLogLog (standard error < 1%)."""
    return hll_sketch_estimate(hll_sketch_agg(value, register_bits))


def estimate_dictionary_sizes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact `n_values` and a `distinct_estimate` for each column."""

    def hash_non_null(field: StructField) -> Column:
        # Hashing supports every data type, as well as empty strings, which the sketch would skip.
        return when(isnotnull(column(field.name)), xxhash64(column(field.name)))

    return _sketch_columns(
        df, columns, hash_non_null, {"distinct_estimate": estimate_distinct}
    )


def estimate_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = 5000
) -> DataFrame:
    """Return each column's exact count and range, and a median with rank error <= 1/`accuracy`."""
    agg_funcs = {
        "min_value": F.min,
        "max_value": F.max,
        "median_estimate": lambda col: percentile_approx(col, 0.5, accuracy),
    }
    return _sketch_columns(df, columns, as_number, agg_funcs)


def estimate_modes(
    df: DataFrame, columns: Sequence[str], max_tracked: int = 10_000
) -> DataFrame:
    """Return the exact `n_values`, a `mode_estimate` and its `count_estimate` for each column.

    The frequent-items sketch tracks up to `max_tracked` items, so the count error is at most
    3.5 * `n_values` / `max_tracked`. If no count exceeds that bound, any value may be returned.
    """
    agg_funcs = {
        # Request the top two items: the sketch counts nulls separately and may rank null first.
        "leaders": lambda col: call_function(
            "approx_top_k", col, lit(2), lit(max_tracked)
        ),
        "smallest": F.min,
    }
    top_entry = get(F.filter("leaders", lambda entry: isnotnull(entry["item"])), 0)
    return _sketch_columns(df, columns, as_category, agg_funcs).select(
        "column_name",
        "n_values",
        coalesce(top_entry["item"], "smallest").alias("mode_estimate"),
        coalesce(top_entry["count"], when(F.col("n_values") > 0, 1)).alias(
            "count_estimate"
        ),
    )


def _sketch_columns(
    df: DataFrame,
    columns: Sequence[str],
    convert: Callable[[StructField], Column],
    agg_funcs: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Apply `convert` to each column, then compute `n_values` and each of `agg_funcs`."""
    # Sketches evaluate their argument in interpreted mode, so convert in a separate projection.
    converted_df = df.select([convert(df.schema[name]) for name in columns]).toDF(
        *columns
    )
    field_aggs = {
        name: lambda field, agg_func=agg_func: agg_func(column(field.name))
        for name, agg_func in {"n_values": count, **agg_funcs}.items()
    }
    return aggregate_per_column(converted_df, columns, field_aggs).drop("n_rows")
