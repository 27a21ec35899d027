"""Single-scan table profiles: shape, class distribution, missing values and column kinds.

Functions that take `df` expect normalized nulls; those that take `raw_df` normalize them first.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    named_struct,
    nvl2,
    row_number,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructField

from colsieve.bounded import create_local_df
from colsieve.functions.cells import as_number, column, content_digest, to_group_key
from colsieve.functions.masks import is_selected
from colsieve.operators.cleaning import TableSpec, drop_columns, normalize_nulls

Measure = Callable[[StructField], Column]


def count_values(field: StructField) -> Column:
    """Count a column's non-null values."""
    return F.count(column(field.name))


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    measures: Mapping[str, Measure],
    by: str | None = None,
) -> DataFrame:
    """Aggregate each column into one row with `column_name`, `n_rows` and the given measures.

    With `by`, there is one row per column and `group`. The table is aggregated in wide format,
    so only the results are unpivoted.
    """

    def build_stats_struct(field: StructField) -> Column:
        exprs = {"column_name": lit(field.name)}
        exprs.update({name: measure(field) for name, measure in measures.items()})
        return named_struct(
            *(item for name in exprs for item in (lit(name), exprs[name]))
        )

    stats_array = array([build_stats_struct(df.schema[name]) for name in columns])
    group_keys = [to_group_key(df.schema[by]).alias("group")] if by else []
    totals_df = df.groupBy(group_keys).agg(
        F.count("*").alias("n_rows"), stats_array.alias("_entries")
    )
    return totals_df.select("*", inline("_entries")).drop("_entries")


def is_too_sparse(n_non_null: Column | int, n_rows: Column | int) -> Column | bool:
    """Return whether strictly more than half of a column's values are missing."""
    return 2 * n_non_null < n_rows


def missing_value_stats(
    df: DataFrame, columns: Sequence[str], by: str | None = None
) -> DataFrame:
    """Compute `n_rows`, `n_filled`, `n_missing`, `missing_pct` and `too_sparse` per column."""
    counts_df = aggregate_per_column(df, columns, {"n_filled": count_values}, by)
    n_rows = col("n_rows")
    n_missing = col("n_rows") - col("n_filled")
    return counts_df.withColumns(
        {
            "n_missing": n_missing,
            "missing_pct": try_divide(100.0 * n_missing, n_rows),
            "too_sparse": is_too_sparse(col("n_filled"), n_rows),
        }
    )


def drop_sparse_columns(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Drop any of `columns` that are too sparse; return the result and `missing_value_stats`."""
    stats_df = missing_value_stats(df, columns)
    stats_rows = stats_df.collect()
    sparse_cols = {row.column_name for row in stats_rows if row.too_sparse}
    return drop_columns(df, sparse_cols), create_local_df(
        df.sparkSession, stats_rows, stats_df.schema
    )


def missing_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List columns with nulls by descending null count, with percentages to one decimal place."""
    stats_df = missing_value_stats(df, columns).filter(col("n_missing") > 0)
    percentage = _percentage(col("n_missing"), col("n_rows"))
    profile_df = stats_df.select(
        "column_name", "n_missing", percentage.alias("missing_pct")
    )
    return profile_df.orderBy(desc("n_missing"), "column_name")


def column_kinds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_values`, `n_numeric` and `kind` per column (numeric if all values are numbers)."""
    measures = {
        "n_values": count_values,
        "n_numeric": lambda field: F.count(as_number(field)),
    }
    kind = when(col("n_values") == col("n_numeric"), "numeric").otherwise("categorical")
    return aggregate_per_column(df, columns, measures).select(
        "column_name", *measures, kind.alias("kind")
    )


def class_distribution(df: DataFrame, target: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_rows`, `share` and `rank_no` per group and class, including unlabelled rows."""
    group_keys = [to_group_key(df.schema[name]).alias(name) for name in (*by, target)]
    return with_class_shares(
        df.groupBy(group_keys).agg(F.count("*").alias("n_rows")), target, by
    )


def with_class_shares(
    counts_df: DataFrame, target: str, by: Sequence[str]
) -> DataFrame:
    """Add `share` and `rank_no` to class counts. Each window partition has one row per class."""
    window = Window.partitionBy(*map(column, by))
    return counts_df.withColumns(
        {
            "share": col("n_rows") / F.sum("n_rows").over(window),
            "rank_no": row_number().over(
                window.orderBy(desc("n_rows"), column(target))
            ),
        }
    )


def exploratory_report(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Profile a table before cleaning, with 'shape', 'class' and 'missing' sections.

    Returns `section`, `item`, the count `n`, `missing_pct` ('missing' section only) and `rank_no`.
    """
    spec.check(raw_df)
    columns = spec.data_columns(raw_df)
    stats_df = missing_value_stats(
        normalize_nulls(raw_df, spec.null_texts), columns, by=spec.target
    )

    def build_entry(section: str, item: Column, n: Column) -> Column:
        return struct(lit(section).alias("section"), item.alias("item"), n.alias("n"))

    # The class size is repeated for every column, so read it only from the target column's row.
    class_size = when(col("column_name") == spec.target, col("n_rows"))
    entries = array(
        build_entry("shape", lit("rows"), class_size),
        build_entry("class", col("group"), class_size),
        build_entry("missing", col("column_name"), col("n_missing")),
    )
    shape_rows = [("shape", "rows", 0, 0), ("shape", "columns", len(columns), 0)]
    entries_df = stats_df.select(inline(entries), "n_rows")
    totals_df = (
        entries_df.union(
            create_local_df(raw_df.sparkSession, shape_rows, entries_df.schema)
        )
        .groupBy("section", "item")
        .agg(F.sum("n").alias("n"), F.sum("n_rows").alias("n_rows"))
    )
    section, n = col("section"), col("n")
    shape_order = when(section == "shape", col("item")).desc()
    rank_window = Window.partitionBy("section").orderBy(shape_order, n.desc(), "item")
    return totals_df.filter((section == "shape") | (n > 0)).select(
        "section",
        "item",
        "n",
        when(section == "missing", _percentage(n, col("n_rows"))).alias("missing_pct"),
        row_number().over(rank_window).alias("rank_no"),
    )


def table_shape(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a one-row summary of the row, column and class counts after each cleaning step."""
    spec.check(raw_df)
    columns = spec.data_columns(raw_df)
    candidates = spec.candidates(raw_df)
    # Shuffle only the label, a digest, and a one-character non-null flag per candidate.
    non_null_flags = [nvl2(column(name), lit("1"), lit("0")) for name in candidates]
    distinct_df = (
        normalize_nulls(raw_df, spec.null_texts)
        .groupBy(column(spec.target), content_digest(columns), concat(*non_null_flags))
        .count()
        .toDF("label", "digest", "filled", "copies")
    )
    is_labelled = isnotnull("label")
    non_null_counts = [
        count_if(is_labelled & is_selected(col("filled"), i))
        for i in range(len(non_null_flags))
    ]
    totals_df = distinct_df.agg(
        coalesce(F.sum("copies"), lit(0)).alias("raw_rows"),
        lit(len(columns)).alias("raw_columns"),
        coalesce(F.sum(when(is_labelled, col("copies"))), lit(0)).alias(
            "labelled_rows"
        ),
        F.count("label").alias("clean_rows"),
        array(non_null_counts).alias("n_features"),
        count_distinct("label").cast("int").alias("n_classes"),
    )
    dense_counts = F.filter(
        "n_features", lambda n: ~is_too_sparse(n, col("clean_rows"))
    )
    return totals_df.withColumn("n_features", size(dense_counts))


def _percentage(count: Column, total: Column) -> Column:
    """Return 100 * count / total to one decimal place, using decimals for exact half-even rounding."""
    return bround(count.cast("decimal(19,0)") * 100 / total, 1).cast("double")
