"""Jobs that load, upsert, clean and split the death records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from colsieve.operators import cleaning, profiling, splitting
from colsieve.plans.catalog import (
    DENY_LIST,
    RECORD_COLUMNS,
    RECORDS_SPEC,
    SCHEMAS,
    TARGET,
    table,
)
from colsieve.shared_folder import new_folder_path, stage
from colsieve.sources.delimited import read_csv, write_csv
from colsieve.sources.stores import RecordStore


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the records to CSV and read them back losslessly with an explicit schema.

    Null, the empty string, the string 'NULL' and NaN remain distinct after the round trip.
    """
    export_path = new_folder_path(spark, "export")
    write_csv(_load_raw_records(spark, data_dir), export_path)
    return read_csv(spark, export_path, SCHEMAS["death_records"], TARGET)


def merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each record's latest delivery into a stored copy of the records.

    The delivery with the latest `sent_at` replaces the whole record; the highest `delivery_id`
    breaks ties. Returns the merged table, where records with no delivery have a null `delivery_id`.
    """
    store = RecordStore(
        spark,
        new_folder_path(spark, "records"),
        SCHEMAS["record_deliveries"],
        key=["record_id"],
        version=["sent_at", "delivery_id"],
    )
    store.create(_load_raw_records(spark, data_dir))
    store.merge(table(spark, data_dir, "record_deliveries"))
    return store.read().select("record_id", "delivery_id", *RECORD_COLUMNS)


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert NaN and the string 'NULL' to null so that missing values have one representation."""
    return cleaning.normalize_nulls(_load_raw_records(spark, data_dir))


def drop_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records without a diagnosis, since imputing the target would add label noise."""
    return cleaning.drop_unlabelled(normalize_nulls(spark, data_dir), TARGET)


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the labelled records, keeping the lowest ID, to prevent leakage across splits."""
    return cleaning.clean_rows(
        _load_raw_records(spark, data_dir), RECORDS_SPEC, keep=list(RECORD_COLUMNS)
    )


def drop_leakage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the columns that leak the target from the raw records."""
    return cleaning.drop_columns(_load_raw_records(spark, data_dir), DENY_LIST)


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all row cleaning steps and count duplicates, leaving values unencoded.

    Returns the labelled records without the deny-listed columns. Each group of duplicates keeps
    its lowest ID, with the group size in `n_copies`.
    """
    return cleaning.clean_rows(
        _load_raw_records(spark, data_dir), RECORDS_SPEC, count_as="n_copies"
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that cleaning removes, with the reason and, for duplicates, the retained ID.

    The reason is 'unlabelled' or 'duplicate'. Every record is either here or in `clean_records`.
    """
    return cleaning.find_rejected_rows(_load_raw_records(spark, data_dir), RECORDS_SPEC)


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean rows without columns that are over 50% null, and report which were kept."""
    clean_df = stage(drop_duplicate_rows(spark, data_dir), "clean")
    dense_df, missing_stats_df = profiling.drop_sparse_columns(
        clean_df, list(RECORD_COLUMNS)
    )
    dense_df.write.parquet(new_folder_path(spark, "dense"))
    return missing_stats_df.select(
        "column_name", "n_rows", "n_filled", (~col("too_sparse")).alias("kept")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the clean records to train, validation and test splits with exact class proportions.

    Returns each record's `split_name`. The 70%/15%/15% split is deterministic across
    runs.
    """
    labels_df = stage(_load_clean_labels(spark, data_dir), "labels")
    return splitting.stratified_split(labels_df, TARGET, RECORDS_SPEC.key)


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the clean records to the three splits, keeping assignments stable as the table grows.

    A record's split depends only on its ID, so class proportions hold only in expectation.
    """
    return splitting.stable_split(_load_clean_labels(spark, data_dir), RECORDS_SPEC.key)


def _load_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "death_records")


def _load_clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_rows(
        _load_raw_records(spark, data_dir), RECORDS_SPEC, keep=[TARGET]
    )
