"""Shared streaming utilities: sources, deduplication and exactly-once sinks.

Each job stores its checkpoint and tables under one `folder` and resumes from that checkpoint on
restart. No job sets a watermark, because late data must never be dropped.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from colsieve.bounded import create_local_df
from colsieve.sources.stores import StreamingUpsertTable

# Keyword arguments for `DataStreamWriter.trigger`.
Trigger = Mapping[str, object]

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# State grows with the input, so store it off-heap in RocksDB unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(NamedTuple):
    """A running query and a function that reads its result as of the last completed batch."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the result."""
        self.query.awaitTermination()
        return self.result()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    bytes_per_batch: int | None = 64 * 2**30,
) -> DataFrame:
    """Read the Parquet files under `path` as a stream, regardless of file age."""
    rate_limit = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    return (
        spark.readStream.options(**rate_limit, maxFileAge="36500d")
        .schema(schema)
        .parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit one row per key, however late its duplicates arrive. State holds only the keys.

    Spark's streaming deduplication shuffles every duplicate to its key's partition, so each Arrow
    batch is first deduplicated map-side to reduce the shuffle.
    """
    key_cols = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key_cols)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_cols
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query with its checkpoint under `folder`, leaving the session config unchanged."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_DEFAULTS[key])
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def append_rows(stream_df: DataFrame, folder: str, trigger: Trigger) -> StreamJob:
    """Append a stream to a Parquet table."""
    spark = stream_df.sparkSession
    table_path = f"{folder}/table"
    writer = stream_df.writeStream.format("parquet").option("path", table_path)
    query = start(spark, writer, folder, trigger)
    return StreamJob(
        query, lambda: spark.read.schema(stream_df.schema).parquet(table_path)
    )


def foreach_update_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Call `write_batch` with the new or updated rows of each micro-batch."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return start(stream_df.sparkSession, writer, folder, trigger)


def upsert_aggregates(
    agg_df: DataFrame,
    key_cols: Sequence[str],
    folder: str,
    trigger: Trigger,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Upsert a streaming aggregate's updated rows into a table, applying `transform` first."""
    spark = agg_df.sparkSession
    schema = transform(create_local_df(spark, [], agg_df.schema)).schema
    table = StreamingUpsertTable(spark, f"{folder}/table", schema, key_cols)
    query = foreach_update_batch(
        agg_df,
        lambda df, batch_id: table.update(transform(df), batch_id),
        folder,
        trigger,
    )
    return StreamJob(query, table.read)
