"""Streaming jobs match the batch result despite out-of-order data, restarts and replays."""

from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from colsieve.plans import (
    catalog,
    evaluation_sql,
    networks_sql,
    preparation_sql,
    progress_sql,
    streams_sql,
    trials_sql,
)
from colsieve.plans.catalog import (
    N_CLASSES,
    N_FEATURES,
    RECORD_COLUMNS,
    RECORDS_SPEC,
    SCHEMAS,
)
from colsieve.plans.preparation import fit_on_records
from colsieve.plans.streams import DELIVERY_KEY
from colsieve.sources import commits
from colsieve.streaming import models, records, runner
from tests.helpers import assert_same_table, run_sql, collect_sorted_tuples
from tests.spreadsheets import build_workbook


def simulate_crash_before_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit, as if the job crashed right after writing the batch."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def trickle(spark, data_dir, tmp_path):
    """Run a streaming job on a table delivered in random order as two overlapping batches.

    The job stops after each batch and must replay the first one on restart.
    """

    def run(table_name, start_job):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        table = table.take(np.random.default_rng(0).permutation(len(table)))
        midpoint = len(table) // 2
        overlap = 0 if table_name == "feature_rows" else 40
        input_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        input_dir.mkdir()
        for batch_id, batch in enumerate(
            [table[:midpoint], table[midpoint - overlap :]]
        ):
            if batch_id:
                simulate_crash_before_commit(job_dir)
            pq.write_table(batch, input_dir / f"{batch_id}.parquet")
            result_df = start_job(
                runner.read_parquet_stream(spark, str(input_dir), SCHEMAS[table_name]),
                str(job_dir),
            ).finish()
        return result_df

    return run


def assert_matches_sql(result_df, data_dir, query):
    expected = run_sql(data_dir, query)
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)


def test_clean_records_reads_registry_only_in_first_batch(spark, data_dir, trickle):
    registry_df = catalog.table(spark, data_dir, "death_records")
    jobs = []

    def start_job(stream_df, job_dir):
        unreadable_df = registry_df.filter("raise_error('read again') IS NULL")
        jobs.append(
            records.clean_records(
                stream_df, unreadable_df if jobs else registry_df, RECORDS_SPEC, job_dir
            )
        )
        return jobs[-1]

    result_df = trickle("record_deliveries", start_job)
    assert_matches_sql(result_df, data_dir, streams_sql.NEW_CLEAN_RECORDS)
    deliveries_source, registry_source = jobs[-1].query.lastProgress.sources
    assert deliveries_source.numInputRows > 0 == registry_source.numInputRows


def test_class_distribution(data_dir, trickle):
    def start_job(stream_df, job_dir):
        return records.class_distribution(
            stream_df, RECORDS_SPEC, DELIVERY_KEY, "sent_at", job_dir
        )

    column_mapping = {
        "day": "sent_day",
        "class_name": "label_cid",
        "share": "day_share",
    }
    result_df = trickle("record_deliveries", start_job).withColumnsRenamed(
        column_mapping
    )
    assert_matches_sql(result_df, data_dir, streams_sql.DAILY_CLASS_DISTRIBUTION)


def test_missing_profile(data_dir, trickle):
    def start_job(stream_df, job_dir):
        return records.missing_profile(
            stream_df, list(RECORD_COLUMNS), DELIVERY_KEY, job_dir
        )

    result_df = trickle("record_deliveries", start_job)
    assert_matches_sql(result_df, data_dir, streams_sql.DELIVERY_MISSING_PROFILE)


def test_preparation_is_not_refitted_on_restart(spark, data_dir, trickle):
    fit_calls = count()

    def fit():
        assert next(fit_calls) == 0
        return fit_on_records(spark, data_dir)

    def start_job(stream_df, job_dir):
        return records.prepare_records(
            stream_df, fit, DELIVERY_KEY, ["record_id"], job_dir
        )

    result_df = trickle("record_deliveries", start_job)
    assert_matches_sql(result_df, data_dir, preparation_sql.PREPARED_DELIVERIES)


def test_predictions(spark, data_dir, trickle):
    networks_df = catalog.table(spark, data_dir, "stored_networks")
    class_names = catalog.class_names(spark, data_dir)

    def start_job(stream_df, job_dir):
        return models.predict_classes(
            stream_df, networks_df, N_FEATURES, class_names, job_dir
        )

    assert_matches_sql(
        trickle("feature_rows", start_job), data_dir, networks_sql.PREDICTED_CLASSES
    )


def test_macro_f1(data_dir, trickle):
    result_df = trickle(
        "model_outputs",
        lambda stream_df, job_dir: models.macro_f1(stream_df, N_CLASSES, job_dir),
    )
    assert_matches_sql(result_df, data_dir, evaluation_sql.MACRO_F1)


def test_plateau_cutoff(data_dir, trickle):
    result_df = trickle("metric_log", models.plateau_cutoff)
    assert_matches_sql(result_df, data_dir, progress_sql.PLATEAU_CUTOFF)


def test_ranking_recovers_from_crash_between_table_commits(
    spark, data_dir, trickle, monkeypatch
):
    feature_names = catalog.feature_names(spark, data_dir)
    write_text = commits.write_text

    def fail_on_ranking(spark, path, text):
        if "/table/" in path:
            raise ConnectionError
        write_text(spark, path, text)

    def start_job(stream_df, job_dir):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(commits, "write_text", fail_on_ranking)
            models.feature_ranking(stream_df, feature_names, job_dir).finish()
        return models.feature_ranking(stream_df, feature_names, job_dir)

    assert_matches_sql(
        trickle("subset_trials", start_job), data_dir, trials_sql.STUDY_RANKINGS
    )


def test_running_ingestion_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    schema = StructType.fromDDL("class string")
    input_dir.mkdir()
    trigger = {"processingTime": "200 milliseconds"}
    job = records.ingest_workbooks(
        spark, str(input_dir), schema, "class", str(tmp_path / "job"), trigger
    )
    try:
        for file_number in (1, 2):
            (tmp_path / "upload").write_bytes(build_workbook([["class"], ["A"]]))
            (tmp_path / "upload").rename(input_dir / f"{file_number}.xlsx")
            # The first call may return after a trigger whose listing predates the new file.
            job.query.processAllAvailable()
            job.query.processAllAvailable()
            assert job.result().count() == file_number
    finally:
        job.query.stop()


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(pa.table({"id": [0] * 50_000 + [1, 2]}), input_dir / "flood.parquet")
    original_conf = dict(spark.conf.getAll)
    deduplicated_stream = runner.deduplicate_stream(
        runner.read_parquet_stream(spark, str(input_dir), "id long"), ["id"]
    )
    job = runner.append_rows(
        deduplicated_stream, str(tmp_path / "job"), runner.AVAILABLE_NOW
    )
    assert collect_sorted_tuples(job.finish()) == [(0,), (1,), (2,)]
    (dedup_operator,) = job.query.recentProgress[0].stateOperators
    assert dedup_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert dict(spark.conf.getAll) == original_conf
