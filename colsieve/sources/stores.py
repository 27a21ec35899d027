"""Tables maintained by incremental merges.

Each merge appends only the changed rows in a single commit, so retrying or interrupting it never
loses or duplicates data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from colsieve.functions.cells import column
from colsieve.sources.commits import CommitLog


def latest_per_key(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `version` per key, using map-side partial aggregation."""
    row_struct = struct([column(name) for name in df.columns])
    latest = max_by(row_struct, struct(*version)).alias("_latest")
    return df.groupBy(*key).agg(latest).select("_latest.*")


class ScoreStore:
    """A cache of one F1 score per study and mask, so that a study need not score a mask twice."""

    KEY = ("study_id", "mask_key")
    SCHEMA = "study_id bigint, mask_key string, f1 double, origin string"

    def __init__(self, spark: SparkSession, path: str):
        self._merges = CommitLog(spark, path)

    def read(self) -> DataFrame:
        """Return all stored scores."""
        return self._merges.read(self.SCHEMA)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Look up scores by key. For a small key set, the store is scanned but not shuffled."""
        return self.read().join(keys_df, list(self.KEY), "left_semi")

    def merge(
        self, scores_df: DataFrame, origin: str = "added", few: bool = False
    ) -> None:
        """Insert scores for new keys, keeping existing ones. The input must be unique per key.

        Set `few` when the input is small relative to the store, so prefiltering with `lookup` helps.
        """
        incoming_df = scores_df.select(
            col("study_id").cast("long"), "mask_key", "f1", lit(origin).alias("origin")
        )
        existing_df = self.lookup(incoming_df) if few else self.read()
        self._merges.append(incoming_df.join(existing_df, list(self.KEY), "left_anti"))

    def compact(self) -> None:
        """Compact all commits into one snapshot to reduce the number of files read."""
        self._merges.replace(self.read())


class RecordStore:
    """An upsert table made of a write-once base and a log of later revisions.

    Revisions follow `schema`. For each `key`, the highest `version` wins regardless of arrival
    order. Base rows have the same columns but no version, and any revision supersedes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        version: Sequence[str],
    ):
        self._base = CommitLog(spark, f"{path}/base")
        self._revisions = CommitLog(spark, f"{path}/revisions")
        self._schema = schema
        self._key = list(key)
        self._version = list(version)

    def create(self, records_df: DataFrame) -> None:
        """Write the base table if it does not exist. The input must be unique per key."""
        if not self._base.folders():
            self._base.append(records_df)

    def merge(self, revisions_df: DataFrame) -> None:
        """Upsert revisions, skipping stale and duplicate ones."""
        incoming_df = latest_per_key(revisions_df, self._key, self._version).alias(
            "offered"
        )
        existing_df = self._revisions.read(self._schema).alias("stored")

        def version_struct(alias: str) -> Column:
            return struct([f"{alias}.{name}" for name in self._version])

        key_conditions = [
            col(f"stored.{name}") == col(f"offered.{name}") for name in self._key
        ]
        stale_conditions = [
            *key_conditions,
            version_struct("stored") >= version_struct("offered"),
        ]
        self._revisions.append(
            incoming_df.join(existing_df, stale_conditions, "left_anti")
        )

    def read(self) -> DataFrame:
        """Return the current version of each record."""
        revisions_df = self._revisions.read(self._schema)
        unchanged_df = self._base.read(self._schema).join(
            revisions_df, self._key, "left_anti"
        )
        return latest_per_key(revisions_df, self._key, self._version).unionByName(
            unchanged_df
        )

    def compact(self) -> None:
        """Compact the revision log into one snapshot, dropping superseded revisions."""
        revisions_df = self._revisions.read(self._schema)
        self._revisions.replace(latest_per_key(revisions_df, self._key, self._version))


class StreamingUpsertTable:
    """A table that upserts each streaming micro-batch by key.

    Batches write only their changes, with a full snapshot every `snapshot_every` batches. Reads
    start from the latest snapshot, so they do not slow down as the stream's history grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        snapshot_every: int = 32,
    ):
        self._batches = CommitLog(spark, path)
        self._schema = StructType([*schema]).add("_batch", "long")
        self._key = key
        self._snapshot_every = snapshot_every

    def update(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Batch IDs must be sequential from 0; replays are idempotent."""
        df = updates_df.withColumn("_batch", lit(batch_id).cast("long"))
        if batch_id > 0 and batch_id % self._snapshot_every == 0:
            df = latest_per_key(self._versions().unionByName(df), self._key, ["_batch"])
        self._batches.append(df, batch_id)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows changed by `batch_id`, which must be the latest batch."""
        df = self._batches.read(self._schema, since=batch_id)
        return df.filter(col("_batch") == batch_id).drop("_batch")

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a semi join with `filter_df`."""
        df = self._versions()
        if filter_df is not None:
            df = df.join(filter_df, filter_df.columns, "left_semi")
        return latest_per_key(df, self._key, ["_batch"]).drop("_batch")

    def _versions(self) -> DataFrame:
        last_batch = self._batches.last_number()
        return self._batches.read(
            self._schema, since=last_batch - last_batch % self._snapshot_every
        )
