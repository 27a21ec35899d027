"""Atomic commits on plain files.

Each write goes to a new numbered folder and is committed only once its marker file exists. Nothing
is renamed, overwritten or deleted, so an interrupted job cannot corrupt committed data, even on an
object store. Each path supports only one writer at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colsieve.bounded import create_local_df
from colsieve.shared_folder import list_names, write_text

_SNAPSHOT_SUFFIX = "-all"


class CommitLog:
    """A log of the commits under one path: table appends or output versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def last_number(self) -> int:
        """Return the latest commit number, or -1 if there are no commits."""
        return max(self._finished(), default=-1)

    def folders(self, since: int = 0) -> list[str]:
        """Return the folders of commits numbered `since` or higher, oldest first.

        Commits superseded by a later snapshot are excluded.
        """
        commits = self._finished()
        since = max(
            [
                since,
                *(n for n, name in commits.items() if name.endswith(_SNAPSHOT_SUFFIX)),
            ]
        )
        return [
            f"{self.path}/{commits[number]}" for number in commits if number >= since
        ]

    def latest(self) -> str:
        """Return the folder of the latest commit, which supersedes all earlier output versions."""
        folders = self.folders()
        if not folders:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return folders[-1]

    @contextmanager
    def new(self, number: int | None = None, replacing: bool = False) -> Iterator[str]:
        """Yield a folder to write to, and commit it if the block exits without an error.

        Only one commit per `number` is visible, so micro-batch replays are idempotent. With
        `replacing`, the commit is a snapshot superseding all earlier ones, which may then expire.
        """
        if number is None:
            number = self.last_number() + 1
        name = f"{number:010d}-{uuid.uuid4().hex[:12]}{_SNAPSHOT_SUFFIX if replacing else ''}"
        yield f"{self.path}/{name}"
        write_text(self.spark, f"{self.path}/_finished/{name}", "")

    def append(self, rows: DataFrame, number: int | None = None) -> None:
        """Append rows to the Parquet table that `read` returns."""
        with self.new(number) as folder:
            rows.write.parquet(folder)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with `rows`, rebalanced into reasonably sized files."""
        with self.new(replacing=True) as folder:
            rows.hint("rebalance").write.parquet(folder)

    def read(
        self, schema: StructType | str, subfolder: str = "", since: int = 0
    ) -> DataFrame:
        """Read the Parquet data in the committed `folders`, or in `subfolder` of each."""
        paths = [f"{folder}/{subfolder}" for folder in self.folders(since)]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _finished(self) -> dict[int, str]:
        markers = list_names(self.spark, f"{self.path}/_finished")
        return {
            int(name.partition("-")[0]): name for name in markers if name[0].isdigit()
        }
