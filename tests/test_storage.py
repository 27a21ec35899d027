"""Tests for CSV round trips, atomic writes and the stores built on them."""

from datetime import date, datetime
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from colsieve import shared_folder
from colsieve.bounded import create_local_df
from colsieve.session import run_concurrently
from colsieve.sources.commits import CommitLog
from colsieve.sources.delimited import read_csv, write_csv
from colsieve.sources.stores import StreamingUpsertTable, RecordStore, ScoreStore
from tests.helpers import assert_same_table, collect_sorted_tuples

SCORES_SCHEMA = "study_id long, mask_key string, f1 double"
REVISIONS_SCHEMA = "id long, sent int, delivery int, value string"


def inject_task_failure(df, col_name):
    """Return the DataFrame with a column that raises in one partition when evaluated."""
    should_fail = spark_partition_id() == 1
    failing_col = when(should_fail, raise_error(lit("lost"))).otherwise(col(col_name))
    return df.repartition(2).withColumn(col_name, failing_col)


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    fragments = ["", " ", "\t", '"', ",", "\\", "\n", "\r", "a", "#", "\0", "﻿", "é"]
    texts = [None, "NULL", "NaN", "\\N", "007", "long " * 10_000]
    texts += ["".join(parts) for parts in product(fragments, repeat=3)]
    rows = [(text, i, text, text) for i, text in enumerate(texts)]
    df = create_local_df(
        spark, rows, "first string, id int, middle string, last string"
    )
    write_csv(df, str(tmp_path / "csv"))
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "csv"), df.schema)
    ) == collect_sorted_tuples(df)


def test_csv_round_trip_preserves_non_string_types(spark, tmp_path):
    rows = [
        (
            1,
            float("nan"),
            True,
            date(1999, 12, 31),
            datetime(2020, 1, 2, 3, 4, 5, 678901),
        ),
        (2, 0.1 + 0.2, False, date(1500, 1, 1), datetime(1970, 1, 1)),
        (3, float("-inf"), None, None, None),
        (None, None, None, None, None),
    ]
    df = create_local_df(
        spark, rows, "id int, x double, flag boolean, day date, at timestamp_ntz"
    )
    write_csv(df, str(tmp_path / "csv"))
    assert_same_table(
        read_csv(spark, str(tmp_path / "csv"), df.schema).toArrow(), df.toArrow()
    )


def test_csv_without_target_column_raises(spark, tmp_path):
    path = str(tmp_path / "csv")
    write_csv(create_local_df(spark, [(1, "a")], "id int, other string"), path)
    with pytest.raises(ValueError, match="class"):
        read_csv(spark, path, None, target="class")
    with pytest.raises(ValueError, match="class"):
        read_csv(spark, path, "id int, class string", target="class")


def test_commit_log_ignores_uncommitted_and_replayed_writes(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    assert commit_log.read("id long").count() == 0
    with pytest.raises(FileNotFoundError):
        commit_log.latest()
    with pytest.raises(KeyboardInterrupt), commit_log.new() as commit_dir:
        spark.range(5).write.parquet(commit_dir)
        raise KeyboardInterrupt
    commit_log.append(spark.range(2), number=0)
    commit_log.append(spark.range(2), number=0)
    commit_log.append(spark.range(10, 11))
    assert collect_sorted_tuples(commit_log.read("id long")) == [(0,), (1,), (10,)]


def test_first_score_is_preserved_across_repeated_and_failed_merges(spark, tmp_path):
    store = ScoreStore(spark, str(tmp_path))
    store.merge(
        create_local_df(spark, [(1, "10", 0.5)], SCORES_SCHEMA), origin="stored"
    )
    incoming_df = create_local_df(
        spark, [(1, "10", 0.9), (2, "10", 0.7), (1, "11", 0.1)], SCORES_SCHEMA
    )
    with pytest.raises(PySparkException, match="lost"):
        store.merge(inject_task_failure(incoming_df.coalesce(1), "f1"))
    assert store.read().count() == 1
    store.merge(incoming_df)
    store.compact()
    assert len(store.read().inputFiles()) == 1
    store.merge(incoming_df)
    assert collect_sorted_tuples(store.read()) == [
        (1, "10", 0.5, "stored"),
        (1, "11", 0.1, "added"),
        (2, "10", 0.7, "added"),
    ]


@pytest.mark.parametrize(
    "batches", [[[0, 1, 2, 3, 4]], [[4, 2], [1], [0, 3, 2]], [[0], [1, 1], [2, 3], [4]]]
)
def test_merge_keeps_latest_revision_regardless_of_arrival_order(
    spark, tmp_path, batches
):
    revisions = [(1, 5, 90, "old"), (1, 7, 10, "tied"), (1, 7, 11, None)]
    revisions += [(3, 1, 12, "new"), (3, 2, 3, "NULL")]
    store = RecordStore(
        spark, str(tmp_path), REVISIONS_SCHEMA, key=["id"], version=["sent", "delivery"]
    )
    for batch in batches:
        store.create(
            create_local_df(spark, [(1, "base"), (2, "base")], "id long, value string")
        )
        store.merge(
            create_local_df(spark, [revisions[i] for i in batch], REVISIONS_SCHEMA)
        )
    expected = [(1, 7, 11, None), (2, None, None, "base"), (3, 2, 3, "NULL")]
    assert collect_sorted_tuples(store.read()) == expected
    store.compact()
    store.merge(create_local_df(spark, revisions, REVISIONS_SCHEMA))
    assert collect_sorted_tuples(store.read()) == expected


def test_upsert_table_reads_only_latest_snapshot_and_later_changes(spark, tmp_path):
    def make_batch(batch_id):
        return create_local_df(
            spark, [(-1, batch_id), (batch_id, batch_id)], "key int, value int"
        )

    table = StreamingUpsertTable(
        spark, str(tmp_path), make_batch(0).schema, ["key"], snapshot_every=2
    )
    for batch_id in (0, 1, 2, 2, 3):
        table.update(make_batch(batch_id), batch_id)
        assert collect_sorted_tuples(table.changes(batch_id)) == collect_sorted_tuples(
            make_batch(batch_id)
        )
        assert collect_sorted_tuples(table.read()) == [
            (-1, batch_id),
            *((n, n) for n in range(batch_id + 1)),
        ]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_stage_writes_to_shared_folder(spark):
    staged_df = shared_folder.stage(spark.range(3), "test")
    root = shared_folder.shared_folder(spark).removeprefix("file:")
    assert staged_df.count() == 3 and all(
        root in path for path in staged_df.inputFiles()
    )


def test_scratch_deletes_only_its_own_tables_on_exit(spark):
    with pytest.raises(ConnectionError), shared_folder.scratch(
        spark, "test"
    ) as stage_scratch:
        scratch_df = stage_scratch(spark.range(3))
        staged_df = shared_folder.stage(scratch_df, "test")
        raise ConnectionError
    assert (
        shared_folder.list_names(spark, scratch_df.inputFiles()[0].rpartition("/")[0])
        == []
    )
    assert staged_df.count() == 3


def test_releasing_stages_deletes_files_from_main_and_worker_threads(spark):
    def stage_file():
        return shared_folder.stage(spark.range(1).coalesce(1), "test").inputFiles()[0]

    with shared_folder.releasing_stages(spark):
        staged_paths = [stage_file(), *run_concurrently(spark, stage_file)]
    assert not any(shared_folder.list_names(spark, path) for path in staged_paths)
    assert shared_folder.list_names(spark, stage_file())


def test_cluster_without_shared_folder_raises():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder.shared_folder(SimpleNamespace(conf={}, sparkContext=fake_context))
