"""Helpers for passing input rows through joins without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def nest_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns in a `row` struct and add `extra_cols` as top-level columns."""
    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    return df.select(struct("*").alias("row"), *aliased_cols)


def unnest_columns(nested_df: DataFrame, output: str, result: Column) -> DataFrame:
    """Restore the columns nested by `nest_columns` and append `result`, replacing any `output`."""
    names = nested_df.schema["row"].dataType.names
    original_cols = [
        col("row")[name].alias(name) for name in names if name.lower() != output.lower()
    ]
    return nested_df.select(*original_cols, result.alias(output))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def row_identity(id_col: str, text_col: str) -> Column:
    """Return a non-null key that sorts documents by ID (nulls last), then by text hash."""
    sort_id = coalesce(col(id_col).cast("long"), lit(2**63 - 1))
    return struct(sort_id.alias("id"), xxhash64(text_col).alias("content"))
