"""Streaming jobs, each of which runs until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from colsieve.plans.catalog import (
    N_CLASSES,
    N_FEATURES,
    RECORD_COLUMNS,
    RECORDS_SPEC,
    TARGET,
    class_names,
    feature_names,
    read_table_stream,
    sheet_schema,
    table,
)
from colsieve.plans.preparation import fit_on_records
from colsieve.plans.workbooks import upload_folder
from colsieve.shared_folder import new_folder_path
from colsieve.streaming import models, records

DELIVERY_KEY = ["delivery_id"]


def stream_ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the upload directory and ingest each workbook once.

    The final result matches `workbooks.ingest_workbooks`. Invalid files do not stop the stream.
    """
    source_path = upload_folder(spark, data_dir)
    return records.ingest_workbooks(
        spark, source_path, sheet_schema(), TARGET, _new_stream_path(spark)
    ).finish()


def stream_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the labelled deliveries that are not already in the death records.

    Deliveries are deduplicated by content, regardless of their IDs or arrival times.
    """
    deliveries_df = _read_delivery_stream(spark, data_dir)
    existing_df = table(spark, data_dir, "death_records")
    return records.clean_records(
        deliveries_df, existing_df, RECORDS_SPEC, _new_stream_path(spark)
    ).finish()


def stream_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily class distribution of deliveries to detect drift early.

    Returns one row per UTC day and class. Resent deliveries are deduplicated, and late arrivals
    count towards the day of their event time, `sent_at`.
    """
    deliveries_df = _read_delivery_stream(spark, data_dir)
    job = records.class_distribution(
        deliveries_df, RECORDS_SPEC, DELIVERY_KEY, "sent_at", _new_stream_path(spark)
    )
    return job.finish().drop("rank_no").toDF("sent_day", TARGET, "n_rows", "day_share")


def stream_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track missing values in deliveries and flag columns that have become too sparse to keep."""
    deliveries_df = _read_delivery_stream(spark, data_dir)
    job = records.missing_profile(
        deliveries_df, list(RECORD_COLUMNS), DELIVERY_KEY, _new_stream_path(spark)
    )
    return job.finish().select(
        "column_name", "n_rows", "n_missing", "missing_pct", "too_sparse"
    )


def stream_prepare_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform incoming deliveries into scaled features, fitting the preprocessor only once.

    The final result matches `preparation.apply_preparation`.
    """
    return records.prepare_records(
        _read_delivery_stream(spark, data_dir),
        lambda: fit_on_records(spark, data_dir),
        DELIVERY_KEY,
        keep=["record_id"],
        folder=_new_stream_path(spark),
    ).finish()


def stream_predict_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming feature rows with the saved networks.

    The final result matches `networks.predict_classes`.
    """
    features_df = read_table_stream(spark, data_dir, "feature_rows").select(
        "sample_id", "features"
    )
    networks_df = table(spark, data_dir, "stored_networks")
    classes = class_names(spark, data_dir)
    job = models.predict_classes(
        features_df, networks_df, N_FEATURES, classes, _new_stream_path(spark)
    )
    return job.finish().select("network_id", "sample_id", "prediction", "class_name")


def stream_macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each model's cumulative macro-F1 as its outputs arrive.

    The final result matches `evaluation.macro_f1`.
    """
    outputs_df = read_table_stream(spark, data_dir, "model_outputs")
    return models.macro_f1(outputs_df, N_CLASSES, _new_stream_path(spark)).finish()


def stream_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each study's feature ranking while its searches are still running.

    The final result matches `trials.write_ranking`. A superseded best trial no longer counts.
    """
    trials_df = read_table_stream(spark, data_dir, "subset_trials")
    features = feature_names(spark, data_dir)
    return models.feature_ranking(trials_df, features, _new_stream_path(spark)).finish()


def stream_plateau_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect active training and search runs that have plateaued and can be stopped early.

    The final result matches `progress.plateau_cutoff`, even if metrics arrive out of order.
    """
    return models.plateau_cutoff(
        read_table_stream(spark, data_dir, "metric_log"), _new_stream_path(spark)
    ).finish()


def _read_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "record_deliveries")


def _new_stream_path(spark: SparkSession) -> str:
    return new_folder_path(spark, "stream")
