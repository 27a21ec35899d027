"""Profiling jobs for the raw death records. Unless noted, all rows count, including duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from colsieve.operators import leakage, profiling, sketches
from colsieve.operators.cleaning import normalize_nulls
from colsieve.plans.catalog import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    RECORD_COLUMNS,
    RECORDS_SPEC,
    TARGET,
    table,
)


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the table's shape, class distribution and missing values before cleaning.

    Returns ranked items in the sections 'shape', 'class' and 'missing'.
    """
    return profiling.exploratory_report(
        table(spark, data_dir, "death_records"), RECORDS_SPEC
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns remaining after each cleaning step."""
    return profiling.table_shape(table(spark, data_dir, "death_records"), RECORDS_SPEC)


def infer_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column as numeric or categorical, which determines its imputation and encoding.

    A string column is numeric only if every non-missing value is a plain decimal.
    """
    return profiling.column_kinds(
        _load_normalized_records(spark, data_dir), list(RECORD_COLUMNS)
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per diagnosis, including unlabelled rows, in descending order of frequency."""
    return profiling.class_distribution(
        _load_normalized_records(spark, data_dir), TARGET
    ).orderBy("rank_no")


def class_distribution_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution per town to show deviations from the overall distribution.

    Returns one row per observed town and class pair. A missing town or class is reported as 'NULL'.
    """
    distribution_df = profiling.class_distribution(
        _load_normalized_records(spark, data_dir), TARGET, by=["municipio"]
    )
    return distribution_df.withColumnRenamed("share", "town_share")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with missing values, in descending order of missing count."""
    return profiling.missing_profile(
        _load_normalized_records(spark, data_dir), list(RECORD_COLUMNS)
    )


def missing_profile_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values by state to trace them to where the records are entered.

    Returns one row per state and column with at least one missing value.
    """
    missing_stats_df = profiling.missing_value_stats(
        _load_normalized_records(spark, data_dir), list(RECORD_COLUMNS), by="estado"
    )
    return missing_stats_df.filter(col("n_missing") > 0).select(
        col("group").alias("estado"),
        "column_name",
        "n_rows",
        "n_missing",
        "missing_pct",
    )


def find_leaking_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of the clean records by target leakage to validate the deny list.

    Returns one row per column, scoring how well it alone predicts the diagnosis. Before training,
    review any column that is not `deny_listed` and whose `accuracy` is far above `majority_share`.
    """
    return leakage.rank_leaking_columns(
        table(spark, data_dir, "death_records"), RECORDS_SPEC
    )


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians for imputation in a single scan; exact medians would need several.

    Returns one row per numeric feature with the estimate and the exact count and range.
    """
    return sketches.estimate_medians(
        _load_normalized_records(spark, data_dir), NUMERIC_FEATURES
    )


def approx_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate modes for imputation without counting every distinct value.

    Returns one row per categorical feature with its approximate mode.
    """
    return sketches.estimate_modes(
        _load_normalized_records(spark, data_dir), CATEGORICAL_FEATURES
    )


def approx_dictionary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality before building any encoding dictionary.

    Returns one row per column with its exact value count and approximate distinct count.
    """
    return sketches.estimate_dictionary_sizes(
        _load_normalized_records(spark, data_dir), list(RECORD_COLUMNS)
    )


def _load_normalized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_nulls(table(spark, data_dir, "death_records"))
