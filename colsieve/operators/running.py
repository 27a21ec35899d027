"""Running sums, minima and maxima over groups too large for one window partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    isnotnull,
    monotonically_increasing_id,
    shiftright,
)

from colsieve.shared_folder import stage

# A block spans 2**16 consecutive positions.
BLOCK_BITS = 16


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a unique ID that increases with `order_by` but is not necessarily consecutive.

    The rows are sorted globally and materialized so that the IDs stay stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return stage(
        sorted_df.withColumn(output_col, monotonically_increasing_id()), "ordered"
    )


def with_running_aggregate(
    df: DataFrame,
    by: Sequence[str],
    position_col: str,
    value: Column,
    agg_func: Callable[[str], Column],
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add exclusive (`before`) and inclusive (`through`) running aggregates of `value`.

    `position_col` must hold integers that are unique within a group, and `agg_func` must be
    `F.sum`, `F.min` or `F.max`. Each group is split into blocks by position, and each block is
    seeded with a carry row holding the aggregate of all preceding blocks. A window partition
    therefore contains either one block or one row per block, rather than a whole group.
    """
    blocked_df = df.withColumns(
        {"_block": shiftright(position_col, block_bits), "_value": value}
    )
    preceding = (Window.unboundedPreceding, -1)
    carry_window = Window.partitionBy(*by).orderBy("_block").rowsBetween(*preceding)
    carry_df = (
        blocked_df.groupBy(*by, "_block")
        .agg(agg_func("_value").alias("_value"))
        .withColumn("_value", agg_func("_value").over(carry_window))
        .filter(isnotnull("_value"))
    )
    block_window = Window.partitionBy(*by, "_block").orderBy(
        asc_nulls_first(position_col)
    )
    running_aggs = {
        "before": agg_func("_value").over(block_window.rowsBetween(*preceding)),
        "through": agg_func("_value").over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    return (
        blocked_df.unionByName(carry_df, allowMissingColumns=True)
        .withColumns(running_aggs)
        .filter(isnotnull(position_col))
        .drop("_block", "_value")
    )
