"""Helpers for shared cluster storage and small-file I/O on any Hadoop file system."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Spark local properties are inherited by the threads that `run_concurrently` starts.
_STAGING_SCOPE_KEY = "colsieve.staging.scope"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may go without one."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="colsieve-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark).rstrip('/')}/colsieve/{app_id}/{purpose}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, job_name: str) -> str:
    """Return a job's default output path, which is stable across runs."""
    return f"{shared_folder(spark).rstrip('/')}/colsieve/outputs/{job_name}"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss, and enables column pruning in
    later scans. The table is retained unless it is staged within `releasing_stages`.
    """
    spark = df.sparkSession
    staging_dir = spark.sparkContext.getLocalProperty(_STAGING_SCOPE_KEY)
    path = (
        f"{staging_dir}/{purpose}-{uuid.uuid4().hex}"
        if staging_dir
        else new_folder_path(spark, purpose)
    )
    return write_and_read(df, path)


@contextmanager
def releasing_stages(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged in the block on exit. The block must write its results before then."""
    sc = spark.sparkContext
    previous_scope = sc.getLocalProperty(_STAGING_SCOPE_KEY)
    with _temporary_folder(spark, "staged") as folder:
        sc.setLocalProperty(_STAGING_SCOPE_KEY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_STAGING_SCOPE_KEY, previous_scope)


@contextmanager
def scratch(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `stage` whose tables are deleted when the block exits."""
    with _temporary_folder(spark, purpose) as folder:
        yield lambda df: write_and_read(df, f"{folder}/{uuid.uuid4().hex}")


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority, as Spark resolves it."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the full contents of a small text file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


@contextmanager
def _temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder and delete it on exit. The library deletes nothing else."""
    folder = new_folder_path(spark, purpose)
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
