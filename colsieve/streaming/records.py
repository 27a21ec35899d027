"""Streaming jobs that ingest, clean, profile and preprocess raw records.

Input rows with the same `dedup_key` are treated as redeliveries of the same record.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, to_date, when
from pyspark.sql.types import StructType

from colsieve.functions.cells import as_category, column, content_digest, to_group_key
from colsieve.operators.cleaning import TableSpec, drop_unlabelled, normalize_nulls
from colsieve.operators.preparation import Preparation
from colsieve.operators.profiling import missing_value_stats, with_class_shares
from colsieve.sources.commits import CommitLog
from colsieve.sources.workbooks import WorkbookTable, arriving_workbook_files
from colsieve.streaming.runner import (
    AVAILABLE_NOW,
    StreamJob,
    Trigger,
    append_rows,
    deduplicate_stream,
    upsert_aggregates,
    foreach_update_batch,
    read_parquet_stream,
)

_DIGEST_SCHEMA = "_digest binary"


def ingest_workbooks(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    target: str,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamJob:
    """Ingest new workbooks from `source_dir` into the `WorkbookTable` at `folder`/table."""
    table = WorkbookTable(spark, f"{folder}/table", schema, target)
    files = arriving_workbook_files(spark, source_dir)
    return StreamJob(
        foreach_update_batch(
            files, lambda batch_df, _: table.load(batch_df), folder, trigger
        ),
        table.rows,
    )


def clean_records(
    stream_df: DataFrame,
    existing_df: DataFrame,
    spec: TableSpec,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamJob:
    """Append labelled records, deduplicated by content, that are not in the raw `existing_df`.

    `existing_df` is read only on the first run. Its digests seed the deduplication state in the
    first micro-batch, so later batches do not need to join against it.
    """
    spec.check(existing_df)
    columns = spec.data_columns(existing_df)

    def clean_and_hash(raw_df: DataFrame) -> DataFrame:
        content_df = raw_df.select([column(name) for name in columns])
        labelled_df = drop_unlabelled(
            normalize_nulls(content_df, spec.null_texts), spec.target
        )
        return labelled_df.withColumn("_digest", content_digest(columns))

    spark = stream_df.sparkSession
    incoming_df = clean_and_hash(stream_df)
    seed_log = CommitLog(spark, f"{folder}/known")
    table = CommitLog(spark, f"{folder}/table")
    if not seed_log.folders():
        seed_log.append(clean_and_hash(existing_df).select("_digest"))
    seed_df = read_parquet_stream(
        spark, seed_log.latest(), _DIGEST_SCHEMA, bytes_per_batch=None
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = drop_unlabelled(batch_df, spec.target)
        if batch_id == 0:
            # Within a batch, an incoming record may be processed before its matching seed digest.
            digests_df = batch_df.sparkSession.read.schema(_DIGEST_SCHEMA).parquet(
                seed_log.latest()
            )
            new_df = new_df.join(digests_df.distinct(), "_digest", "left_anti")
        table.append(new_df.drop("_digest"), batch_id)

    deduped_df = deduplicate_stream(
        incoming_df.unionByName(seed_df, allowMissingColumns=True), ["_digest"]
    )
    query = foreach_update_batch(deduped_df, write_batch, folder, trigger)
    return StreamJob(query, lambda: table.read(incoming_df.drop("_digest").schema))


def class_distribution(
    stream_df: DataFrame,
    spec: TableSpec,
    dedup_key: Sequence[str],
    timestamp_col: str,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamJob:
    """Maintain `n_rows`, `share` and `rank_no` per UTC `day` and class, including unlabelled rows."""
    normalized_df = normalize_nulls(stream_df, spec.null_texts)
    labels_df = normalized_df.select(
        *dedup_key,
        to_date(as_category(normalized_df.schema[timestamp_col])).alias("day"),
        to_group_key(normalized_df.schema[spec.target]).alias("class_name"),
    )
    group_cols = ["day", "class_name"]
    counts_df = (
        deduplicate_stream(labels_df, dedup_key)
        .groupBy(group_cols)
        .agg(count("*").alias("n_rows"))
    )
    query, read_counts = upsert_aggregates(counts_df, group_cols, folder, trigger)
    return StreamJob(
        query, lambda: with_class_shares(read_counts(), "class_name", ["day"])
    )


def missing_profile(
    stream_df: DataFrame,
    columns: Sequence[str],
    dedup_key: Sequence[str],
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamJob:
    """Maintain running `missing_value_stats` over the deduplicated stream."""
    # Shuffle only non-null flags instead of the full values.
    non_null_flags = [when(isnotnull(column(name)), True) for name in columns]
    flags_df = (
        normalize_nulls(stream_df)
        .select(*dedup_key, *non_null_flags)
        .toDF(*dedup_key, *columns)
    )
    stats_df = missing_value_stats(deduplicate_stream(flags_df, dedup_key), columns)
    return upsert_aggregates(stats_df, ["column_name"], folder, trigger)


def prepare_records(
    stream_df: DataFrame,
    fit: Callable[[], Preparation],
    dedup_key: Sequence[str],
    keep: Sequence[str],
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamJob:
    """Deduplicate records and append their key, `keep` columns and preprocessed columns.

    `fit` is called only on the first run. Restarts load the saved `Preparation`, so all rows in
    the table are scaled consistently.
    """
    preparation_log = CommitLog(stream_df.sparkSession, f"{folder}/preparation")
    if not preparation_log.folders():
        with preparation_log.new() as version_dir:
            fit().save(version_dir)
    preparation = Preparation.load(stream_df.sparkSession, preparation_log.latest())
    required_cols = {*dedup_key, *keep, *preparation.features, preparation.spec.target}
    projected_df = stream_df.select(
        [column(name) for name in stream_df.columns if name in required_cols]
    )
    prepared_df = preparation.transform(
        deduplicate_stream(projected_df, dedup_key), [*dedup_key, *keep]
    )
    return append_rows(preparation.as_columns(prepared_df), folder, trigger)
