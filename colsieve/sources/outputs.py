"""Versioned outputs. Each run publishes a new version that supersedes the last for all readers."""

import fnmatch
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyarrow import fs
from pyspark.sql import DataFrame, Row

from colsieve.bounded import create_local_df
from colsieve.session import run_concurrently
from colsieve.shared_folder import (
    new_folder_path,
    qualify_path,
    list_names,
    write_and_read,
)
from colsieve.sources.commits import CommitLog
from colsieve.sources.delimited import read_csv, write_csv
from colsieve.sources.folders import open_location


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write tables concurrently to subfolders named after them, and read them back.

    Tables whose names end in `.csv` are written as CSV, and all others as Parquet.
    """
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> DataFrame:
        path = f"{folder}/{name}"
        if not name.endswith(".csv"):
            return write_and_read(tables[name], path)
        write_csv(tables[name], path)
        return read_csv(spark, path, tables[name].schema)

    return dict(
        zip(
            tables,
            run_concurrently(spark, *(partial(write_table, name) for name in tables)),
        )
    )


def publish(path: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Commit the tables as a new version under `path`. Use `CommitLog.latest` to locate it."""
    with CommitLog(next(iter(tables.values())).sparkSession, path).new() as folder:
        return write_tables(folder, tables)


def publish_in_place(
    path: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish a new version, then copy it to stable paths with `mirror_version`."""
    published = publish(path, tables)
    mirror_version(path, published)
    return published


def mirror_version(path: str, published: Mapping[str, DataFrame]) -> None:
    """Copy each published table, as read back, to `path`/NAME so that any tool can read it.

    Spark tasks copy the data to numbered files, overwriting the previous version's. Nothing is
    deleted: stale files from a larger version are overwritten with zero-row files. Unlike a commit,
    the copy is not atomic, but a rerun completes it.
    """
    spark = next(iter(published.values())).sparkSession
    copies = []
    for name, df in published.items():
        folder = qualify_path(spark, f"{path}/{name}")
        extension = "csv" if name.endswith(".csv") else "parquet"
        existing_names = fnmatch.filter(
            list_names(spark, folder), f"rows-{'[0-9]' * 6}.{extension}"
        )
        sources = sorted(df.inputFiles())
        files = {
            f"rows-{index:06d}.{extension}": source
            for index, source in enumerate(sources)
        }
        if stale_names := set(existing_names) - set(files):
            (empty_df,) = write_tables(
                new_folder_path(spark, "blank"), {name: df.limit(0)}
            ).values()
            files |= dict.fromkeys(stale_names, empty_df.inputFiles()[0])
        copies += [
            (qualify_path(spark, unquote(source)), folder, dest_name)
            for dest_name, source in files.items()
        ]
    create_local_df(spark, copies, "source string, folder string, name string").foreach(
        _copy_file
    )


def publish_training_table(
    path: str, df: DataFrame, dictionaries: Mapping[str, DataFrame]
) -> DataFrame:
    """Publish prepared training data with its dictionaries, and return the data as read back.

    The data is partitioned by `split_name` if that column is present.
    """
    spark = df.sparkSession
    partition_cols = [name for name in df.columns if name == "split_name"]
    with CommitLog(spark, path).new() as folder:
        run_concurrently(
            spark,
            lambda: df.write.parquet(f"{folder}/rows", partitionBy=partition_cols),
            lambda: write_tables(folder, dictionaries),
        )
    return spark.read.schema(df.schema).parquet(f"{folder}/rows").select(df.columns)


def sort_by_rank(ranking_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Repartition and sort so that each group's ranking is written to one file in rank order."""
    partitioned_df = (
        ranking_df.repartition(*group_cols) if group_cols else ranking_df.repartition(1)
    )
    return partitioned_df.sortWithinPartitions(*group_cols, "rank_no")


def _copy_file(file: Row) -> None:
    (source_fs, source_path), (dest_fs, dest_folder) = map(
        open_location, (file.source, file.folder)
    )
    dest_fs.create_dir(dest_folder)
    dest_path = f"{dest_folder}/{file.name}"
    fs.copy_files(source_path, dest_path, source_fs, dest_fs, use_threads=False)
